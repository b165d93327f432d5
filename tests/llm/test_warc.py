"""Archives: exact round trips, whatever the ranges, and the choice of revisits."""

import hashlib
import io

from symseries.llm.warc import encode_record, mark_revisits, read_archives, records_from, write_archives
from symseries.session import new_output_dir

LONG = "<p>ä</p>" * 40

ROWS = [
    (3, "http://a.example/\r\nx%0A", LONG, 1), (1, "http://b.example", LONG, 1), (2, None, LONG, 1), (None, "http://c.example", LONG, 1),
    (4, "u", None, 1), (5, "u", "", 1), (6, "u", "short", 1), (7, "u", "short", 1), (8, "u", "\r\n\r\nWARC/1.1\r\n" + "z" * 200_000, 1),
    (9, "u", "twice" * 30, 1), (9, "u", "twice" * 30, 1),
    (2**60 + 1, "u", "large id" * 30, 1), (2**60 + 3, "u", "large id" * 30, 1),
]


def test_round_trip_for_any_range(spark):
    df = spark.createDataFrame(ROWS, "page_id long, url string, html string, payload long").repartition(3)
    folder = new_output_dir(spark, "warc-test")
    manifest = write_archives(mark_revisits(df), folder)
    assert manifest.agg({"records": "sum"}).first()[0] == len(ROWS)
    for size in (97, 1000, 1 << 20):
        found = read_archives(manifest, folder, range_bytes=size).collect()
        assert len(found) == len(ROWS)
        assert sorted(((r.page_id, r.url) for r in found), key=str) == sorted((r[:2] for r in ROWS), key=str)
        for r in found:
            html = next(x[2] or "" for x in ROWS if x[0] == r.page_id)
            assert r.payload_bytes == len(html.encode()) and r.payload_digest == hashlib.sha256(html.encode()).hexdigest()
            refers_to = {2: 1, 3: 1, None: 1, 2**60 + 3: 2**60 + 1}.get(r.page_id)
            revisit = refers_to is not None
            assert (r.record_type, r.refers_to) == ("revisit" if revisit else "response", refers_to)
            assert r.payload == (None if revisit else html.encode())


def test_magic_inside_a_record_is_no_start():
    # Made up for the test: a payload whose stored bytes contain the gzip magic.
    payload = b"\x1f\x8b\x08" * 50
    members = [encode_record(i, "u", len(payload), payload, hashlib.sha256(payload).hexdigest(), None, "2020-01-01T00:00:00Z", level=0) for i in range(5)]
    data = b"".join(members)
    whole = list(records_from(io.BytesIO(data), 0, len(data)))
    assert len(whole) == 5
    for cut in range(0, len(data), 13):
        assert [*records_from(io.BytesIO(data), 0, cut), *records_from(io.BytesIO(data), cut, len(data))] == whole


def test_empty_table(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_output_dir(spark, "warc-test")
    assert read_archives(write_archives(mark_revisits(df), folder), folder).count() == 0
