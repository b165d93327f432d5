"""WARC archives: written in parallel, and read in parallel from any byte range.

Every record is a gzip member of its own.  A reading task takes a range of a
file, looks for the gzip magic, and accepts a place as a record's start only if
the bytes there decode to a WARC header.  It owns the records that start in
its range and reads the last of them past the range's end, so each record is
read exactly once, wherever the cuts fall.  A task holds a few copies of one record's
payload at a time, so payloads may have some hundred megabytes at most.

Equal payloads are stored once: the others are ``revisit`` records, which
repeat the response's HTTP header and refer to the record that has the payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symseries.llm.columns import read_table, stored
from symseries.session import new_output_dir

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
CHUNK = 1 << 20
#: A file is closed and the next one begun after so many bytes.
FILE_BYTES = 1 << 30
#: Records in a batch that goes back to Spark, and payload bytes after which one goes early.
BATCH_ROWS, BATCH_BYTES = 2000, 32 << 20

MANIFEST = "path string, bytes long, records long"
#: Ids are text in Python, as pandas would round large numbers in a column with nulls.
RECORDS = ("page_id string, url string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def mark_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least_bytes: int = 100) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: the payload is null where another record has it.

    Of rows with equal payloads of ``least_bytes`` or more, the smallest id
    keeps the payload (all of them, if rows repeat that id) and the others
    refer to it.  Null payloads are empty ones; a null id never is the smallest.
    Ids are whole numbers, or text that spells them; other text stops the job.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
             .where((F.col("copies") > 1) & F.col("first_id").isNotNull()).drop("copies"))
    again = ~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull()
    return rows.join(first, "digest", "left").select(
        "page_id", "url", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"), "digest", F.when(again, F.col("first_id")).alias("refers_to"))


def _urn(page_id: str | None) -> str:
    return f"<urn:page:{page_id or ''}>"


def _id(urn: str | None) -> str | None:
    return (urn or "").removeprefix("<urn:page:").removesuffix(">") or None


def encode_record(page_id, url, payload_bytes, payload, digest, refers_to, date: str, level: int = 6) -> bytes:
    """One record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC-Type: " + ("revisit" if refers_to else "response"), f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if isinstance(url, str):
        head.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to:
        head += [f"WARC-Refers-To: {_urn(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(level, wbits=31)
    record = VERSION + "\r\n".join([*head, "", ""]).encode("utf-8", "replace")
    return packer.compress(record + block + b"\r\n\r\n") + packer.flush()


def decode_record(record: bytes) -> tuple:
    """The columns of ``RECORDS`` from an unpacked record; a response's payload is hashed anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    url = fields.get("WARC-Target-URI")
    url = url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        length, payload = int(http.rpartition(b"Content-Length: ")[2]), None
    elif hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    else:
        length = len(payload)
    return _id(fields["WARC-Record-ID"]), url, fields["WARC-Type"], _id(fields.get("WARC-Refers-To")), digest, length, payload


def write_archives(marked: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write the rows of ``mark_revisits`` to files in ``folder``; returns ``path, bytes, records`` of each.

    Each attempt of a task writes files with names of its own, and only those
    of the attempt that Spark kept are in the result.  Readers go by the
    result, so what a lost executor left behind is never read.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, size, records = None, "", 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = encode_record(row.page_id, row.url, row.payload_bytes, row.payload, row.digest, row.refers_to, date)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [name], "bytes": [size], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [name], "bytes": [size], "records": [records]})

    ids = {name: F.col(name).cast("string") for name in ("page_id", "refers_to")}
    return stored(marked.withColumns(ids).mapInPandas(write, MANIFEST), "warc-manifest")


def header_at(source, start: int) -> bool:
    """Whether the gzip member that may begin at ``start`` holds a WARC record."""
    source.seek(start)
    try:
        return zlib.decompressobj(wbits=31).decompress(source.read(4096), 64).startswith(b"WARC/1.")
    except zlib.error:
        return False


def first_record(source, start: int, end: int) -> int | None:
    """The first place in ``[start, end)`` where a record begins."""
    while start < end:
        source.seek(start)
        chunk = source.read(min(CHUNK, end - start) + len(MAGIC) - 1)
        at = chunk.find(MAGIC)
        while at >= 0:
            if header_at(source, start + at):
                return start + at
            at = chunk.find(MAGIC, at + 1)
        start += CHUNK
    return None


def records_from(source, start: int, end: int) -> Iterator[bytes]:
    """The unpacked records that begin in ``[start, end)``."""
    position = first_record(source, start, end)
    if position is None:
        return
    source.seek(position)
    held = b""
    while position < end:
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            held = held or source.read(CHUNK)
            if not held:
                if parts or unpack.unconsumed_tail:
                    raise EOFError("the file ends inside a record")
                return
            parts.append(unpack.decompress(held))
            position += len(held) - len(unpack.unused_data)
            held = unpack.unused_data
        yield b"".join(parts)


def read_archives(manifest: DataFrame, folder: str, range_bytes: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """The records of all files in ``manifest`` (columns of ``RECORDS``), by ranges of ``range_bytes``.

    ``payloads=False`` leaves the payload null, after checking it.
    """
    ranges = manifest.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    count = ranges.count()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in RECORDS.split(", ")]

        rows, held = [], 0
        for batch in batches:
            for path, start in batch.itertuples(index=False):
                with store.open_input_file(f"{root}/{path}") as source:
                    for record in records_from(source, start, start + range_bytes):
                        row = decode_record(record)
                        held += payloads and len(row[-1] or b"")
                        rows.append(row if payloads else (*row[:-1], None))
                        if len(rows) >= BATCH_ROWS or held >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    ids = {name: F.col(name).cast("long") for name in ("page_id", "refers_to")}
    return ranges.repartition(max(1, min(count, 100_000))).mapInPandas(read, RECORDS).withColumns(ids)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in the shared folder, then list what the archives hold.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``, one row a page.
    """
    folder = new_output_dir(spark, "warc")
    manifest = write_archives(mark_revisits(read_table(spark, tables_dir, "pages")), folder)
    return read_archives(manifest, folder, range_bytes=8 << 20, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
