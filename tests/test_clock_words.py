"""Words by clock time, and their correction, against independent SQL and plain Python."""

import datetime as dt

from symseries.plans import clock_words
from symseries.session import new_output_dir
from symseries.sources import tables

from .frames import duck
from .test_sensor_words import sax_word


def by_quarter(df):
    return {(r.device_id, r.channel, r.start_ts): tuple(r[3:]) for r in df.collect()}


def test_words_of_quarter_hours(spark, sf001):
    rows, _ = duck(sf001, clock_words.CLOCK_QUARTERS_SQL)
    wanted = {(d, c, start.replace(tzinfo=None)): (n, sax_word(minutes, 5, "ABCD")) for d, c, start, n, minutes in rows}
    assert wanted and by_quarter(clock_words.encode_by_clock(spark, sf001)) == wanted


def test_stored_words_are_corrected_once(spark, sf001):
    out = new_output_dir(spark, "restate-test")
    changed = by_quarter(clock_words.restate_late_words(spark, sf001, out))
    final = by_quarter(clock_words.encode_by_clock(spark, sf001))
    readings = clock_words.finite_readings(spark, sf001)
    first = by_quarter(clock_words.clock_words(readings.where("NOT late")))
    late = {(r.device_id, r.channel, r.start_ts): r["count"] for r in readings.where("late").groupBy(*clock_words.QUARTER).count().collect()}
    words = {key: (first.get(key, (0, None))[1], word) for key, (_, word) in final.items()}
    assert changed == {key: (a, b, late[key]) for key, (a, b) in words.items() if a != b}
    assert by_quarter(clock_words.read_words(spark, f"{out}/words").drop("day")) == final
    assert clock_words.correct_words(readings, f"{out}/words").count() == 0
    assert by_quarter(clock_words.read_words(spark, f"{out}/words").drop("day")) == final


def test_a_late_reading_fills_a_quarter_hour(spark, tmp_path):
    # Readings made up for the test: one a minute, the eighth an hour late, and a second channel without late ones.
    start = dt.datetime(2026, 3, 10, 23, 45)
    rows = [(100 * n + i, 1, name, start + dt.timedelta(minutes=i), float(i), start + dt.timedelta(minutes=i + (60 if i == 7 and n == 0 else 0)))
            for n, name in enumerate(["flow", "temp"]) for i in range(15)]
    for name, part in (("some", rows), ("none", [])):
        spark.createDataFrame(part, tables.SCHEMAS["readings"]).write.parquet(f"{tmp_path}/{name}/readings.parquet")
    assert [tuple(r) for r in clock_words.restate_late_words(spark, f"{tmp_path}/some").collect()] == [
        (1, "flow", start, None, sax_word(range(15), 5, "ABCD"), 1)]
    assert clock_words.restate_late_words(spark, f"{tmp_path}/none").count() == 0
