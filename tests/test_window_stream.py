"""Window words of a stream equal those of the whole table, however its readings are dealt into batches."""

import datetime as dt
import random
import tempfile

import pytest

from symseries.sources import tables
from symseries.streaming import window_words

from .test_sensor_words import sax_word


def made_up_readings(n=900):
    """Readings made up for the test: equal times, repeats, a quiet day, late and bad ones."""
    rng, start, rows = random.Random(3), dt.datetime(2026, 3, 10, 22), []
    for i in range(n):
        ts = start + dt.timedelta(minutes=i // 2, days=2 * (i >= 700))
        value = None if i % 41 == 0 else float("nan") if i % 43 == 0 else rng.gauss(0, 1)
        rows.append((i, i % 2 if i % 5 else 0, "temp", ts, value, ts + dt.timedelta(minutes=11 if i % 37 == 0 else 1)))
    return rows


def expected_words(rows):
    kept = {}
    for i, device, channel, ts, value, received in sorted(rows, key=lambda r: (r[3], r[0])):
        if received - ts <= dt.timedelta(minutes=10) and value is not None and value == value:
            kept.setdefault((device, channel), []).append((ts, value))
    return {(*key, n): (points[16 * n][0], points[16 * n + 15][0], sax_word([v for _, v in points[16 * n:16 * n + 16]], 4, "ABCD"))
            for key, points in kept.items() for n in range(len(points) // 16)}


@pytest.mark.parametrize("batches", [1, 4])
def test_words_do_not_depend_on_batches(spark, monkeypatch, batches):
    monkeypatch.setattr(window_words, "MARK_EVERY", 4)
    rows = made_up_readings()
    dealt = list(rows)
    if batches > 1:
        random.Random(5).shuffle(dealt)  # far more out of order than real arrivals
    # The last batch holds the earliest readings and repeats.
    dealt = [r for r in dealt if r[0] >= 20] + rows[:40]
    base, size = tempfile.mkdtemp(prefix="window-stream-"), -(-len(dealt) // batches)
    for n in range(batches):
        part = spark.createDataFrame(dealt[n * size:(n + 1) * size], tables.SCHEMAS["readings"])
        part.coalesce(1).write.parquet(f"{base}/src/readings{n}.parquet")
        window_words.start_window_words(spark, f"{base}/src", f"{base}/out", f"{base}/checkpoint").awaitTermination()
    found = window_words.read_words(spark, f"{base}/out").collect()
    assert len(found) == len({r[:3] for r in found})
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected_words(rows)


def test_a_batch_without_usable_readings_changes_nothing(spark):
    base = tempfile.mkdtemp(prefix="window-stream-")
    for n, rows in enumerate([[], [r for r in made_up_readings() if r[4] is None], made_up_readings(100)]):
        spark.createDataFrame(rows, tables.SCHEMAS["readings"]).coalesce(1).write.parquet(f"{base}/src/readings{n}.parquet")
        window_words.start_window_words(spark, f"{base}/src", f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert {tuple(r[:3]): tuple(r[3:]) for r in window_words.read_words(spark, f"{base}/out").collect()} == expected_words(made_up_readings(100))
