import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from symseries.operators import ordered
from symseries.sources import tables
from symseries.streaming import ingest

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    return spark.createDataFrame(rows, tables.SCHEMAS["readings"])


def _made_up_readings(n=400, seed=1):
    """Made-up sensor rows: two channels, hour-spanning clock, repeats, nulls, NaN, infinity, a late row."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        ch = "vib_x" if i % 2 == 0 else "temp"
        ts = T0 + dt.timedelta(seconds=int(i // 2) * 37)
        v = float(np.round(rng.normal(), 3))
        if i % 23 == 0:
            v = None
        elif i % 29 == 0:
            v = float("nan")
        elif i % 31 == 0:
            v = float("inf")
        late = dt.timedelta(hours=2) if i % 50 == 7 else dt.timedelta(seconds=2)
        rows.append((1000 + i, 7, ch, ts, v, ts + late))
    rows += rows[:5]  # exact repeated deliveries
    return rows


def test_row_positions_match_plain_window(spark):
    r = _readings(spark, _made_up_readings()).dropDuplicates(["reading_id"])
    got = ordered.row_positions(r, ["device_id", "channel"], ["ts", "reading_id"], ordered.time_bucket(F.col("ts"), 600))
    pdf = got.toPandas().sort_values(["channel", "ts", "reading_id"])
    expect = pdf.groupby("channel").cumcount()
    assert (pdf["pos"].to_numpy() == expect.to_numpy()).all()


def test_forward_fill_matches_pandas(spark):
    rows = _made_up_readings()
    r = _readings(spark, rows).dropDuplicates(["reading_id"])
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    got = ordered.forward_fill(r, ["device_id", "channel"], ["ts", "reading_id"], "value", usable,
                               ordered.time_bucket(F.col("ts"), 600), "fv").toPandas()
    pdf = pd.DataFrame(rows, columns=["reading_id", "device_id", "channel", "ts", "value", "received_at"])
    pdf = pdf.drop_duplicates("reading_id").sort_values(["channel", "ts", "reading_id"])
    pdf["fv"] = pdf.groupby("channel")["value"].transform(lambda s: s.where(~s.isna()).ffill())
    m = pdf.merge(got[["reading_id", "fv"]], on="reading_id", suffixes=("_e", "_g"))
    assert ((m["fv_e"] == m["fv_g"]) | (m["fv_e"].isna() & m["fv_g"].isna())).all()


def test_running_sum_and_previous_value(spark):
    rows = [(i, "k", T0 + dt.timedelta(minutes=7 * i), float(i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, key string, ts timestamp, v double")
    b = ordered.time_bucket(F.col("ts"), 1800)
    cum = ordered.running_sum(df, ["key"], ["ts"], "v", b).orderBy("ts").toPandas()
    assert np.allclose(cum["cum"].to_numpy(), np.cumsum([r[3] for r in rows]))
    prev = ordered.previous_value(df, ["key"], "ts", "id", b).orderBy("ts").toPandas()
    assert prev["prev"].isna().iloc[0] and (prev["prev"].iloc[1:].to_numpy() == np.arange(59)).all()


def test_ingest_stream_survives_restart(spark):
    rows = _made_up_readings()
    base = tempfile.mkdtemp(prefix="ingest-test-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    pdf = pd.DataFrame(rows, columns=["reading_id", "device_id", "channel", "ts", "value", "received_at"])
    first, second = pdf.iloc[:250], pdf.iloc[200:]  # overlapping halves: repeats across batches
    first.to_parquet(os.path.join(src, "readings1.parquet"), index=False, coerce_timestamps="us")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    ingest.start_ingest(spark, src, out, ckpt).awaitTermination()
    # A second file arrives after a stop; the query resumes from its checkpoint.
    second.to_parquet(os.path.join(src, "readings2.parquet"), index=False, coerce_timestamps="us")
    ingest.start_ingest(spark, src, out, ckpt).awaitTermination()
    clean = ingest.read_output(spark, out, "clean").toPandas()
    dedup = pdf.drop_duplicates("reading_id")
    late = (dedup["received_at"] - dedup["ts"]) > pd.Timedelta(minutes=10)
    finite = np.isfinite(dedup["value"].astype(float))
    expect = set(dedup[~late & finite]["reading_id"])
    assert len(clean) == len(set(clean["reading_id"]))
    assert set(clean["reading_id"]) == expect
    q = ingest.read_output(spark, out, "quarantine").toPandas()
    assert set(q["reason"]) <= {"null", "nan", "infinite"}


def test_ingest_keeps_old_readings_and_reads_part_files(spark):
    # Made-up readings in three batches; the last one is days older, and repeats come with each.
    start = dt.datetime(2026, 3, 10, 12)
    rows = {i: (i, i % 3, "temp", start - dt.timedelta(days=5 * (i >= 200), seconds=i), [1.0, None, math.nan, math.inf][i % 4 if i % 7 == 0 else 0],
                start - dt.timedelta(days=5 * (i >= 200), seconds=i - (3600 if i % 10 == 0 else 1))) for i in range(300)}
    base = tempfile.mkdtemp(prefix="ingest-old-")
    src, out = f"{base}/src", f"file:{base}/out"
    for n, ids in enumerate([range(100), range(50, 200), [*range(200, 300), *range(20)]]):
        part = spark.createDataFrame([rows[i] for i in ids], tables.SCHEMAS["readings"])
        part.repartition(3).write.mode("append").parquet(f"{src}/readings.parquet")
        ingest.start_ingest(spark, src, out, f"{base}/ckpt", files_per_batch=2).awaitTermination()
    found = {name: [r.reading_id for r in ingest.read_output(spark, out, name).collect()] for name in ("clean", "late", "quarantine")}
    late = {i for i in rows if i % 10 == 0}
    bad = {i for i in rows if i % 7 == 0 and i % 4} - late
    assert {name: sorted(ids) for name, ids in found.items()} == {"clean": sorted(set(rows) - late - bad), "late": sorted(late), "quarantine": sorted(bad)}
    assert ingest.read_output(spark, f"file:{base}/none").count() == 0


def test_ingest_job_reads_a_single_file(spark, sf0001):
    from symseries.functions import sax
    rows = tables.read(spark, sf0001, "readings").dropDuplicates(["reading_id"])
    wanted = rows.where(~ingest.is_late() & sax.is_finite(F.col("value")))
    found = ingest.ingest_readings_stream(spark, sf0001)
    assert found.count() == wanted.count() > 0 and found.exceptAll(wanted.select(found.columns)).isEmpty()


def test_window_word_stream_resumes_without_loss_or_repeats(spark):
    from symseries.streaming import window_words

    from .test_sensor_words import sax_word

    rows = _made_up_readings(n=600, seed=4)
    base = tempfile.mkdtemp(prefix="words-stream-test-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    pdf = pd.DataFrame(rows, columns=["reading_id", "device_id", "channel", "ts", "value", "received_at"])
    pdf.iloc[:330].to_parquet(os.path.join(src, "readings1.parquet"), index=False, coerce_timestamps="us")
    out, ckpt = os.path.join(base, "words"), os.path.join(base, "ckpt")
    window_words.start_window_words(spark, src, out, ckpt).awaitTermination()
    # More readings arrive (with repeats of earlier ones) after a stop; the stream resumes.
    pdf.iloc[300:].to_parquet(os.path.join(src, "readings2.parquet"), index=False, coerce_timestamps="us")
    window_words.start_window_words(spark, src, out, ckpt).awaitTermination()
    got = window_words.read_words(spark, out).toPandas()
    assert not got.duplicated(["device_id", "channel", "word_idx"]).any()
    clean = pdf.drop_duplicates("reading_id")
    clean = clean[((clean["received_at"] - clean["ts"]) <= pd.Timedelta(minutes=10))
                  & np.isfinite(clean["value"].astype(float))]
    expect = {}
    for (dev, ch), g in clean.sort_values(["ts", "reading_id"]).groupby(["device_id", "channel"]):
        v = g["value"].to_numpy(dtype=float)
        for i in range(len(v) // 16):
            expect[(dev, ch, i)] = sax_word(v[i * 16:(i + 1) * 16], 4, "ABCD")
    assert {(r.device_id, r.channel, r.word_idx): r.word for r in got.itertuples()} == expect
