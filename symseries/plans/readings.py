"""Jobs over sensor readings: series assembly, cleaning, gaps, quality and symbolic words.

Readings arrive out of order and some arrive twice; every job first keeps one
row per ``reading_id`` (repeats are exact copies).  Per-channel order is
``(ts, reading_id)``; ordered steps use the bucketed scans of
:mod:`symseries.operators.ordered` so one busy device never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import SaxConfig
from ..functions import sax, sax_arrays
from ..operators import features as feat
from ..operators import neighbors, ordered, stretches
from ..session import cut_lineage, stored
from ..sources import tables

CHANNEL = ["device_id", "channel"]
#: Readings per word and the word setting used on sensor channels.
SENSOR_CFG = SaxConfig(window=16, nbins=4, alphabet="ABCD")
#: Readings of a channel that one row holds while they are encoded; a multiple of the window.
BLOCK = 1024
#: A gap is a step more than this many times the channel's base step.
GAP_FACTOR = 5
#: A reading received more than this many minutes after its event time is late.
LATE_MINUTES = 10


def distinct_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per ``reading_id`` (repeated deliveries are exact copies)."""
    return tables.read(spark, sf_dir, "readings").dropDuplicates(["reading_id"])


def shared_readings(spark: SparkSession, sf_dir: str, columns: list[str]) -> DataFrame:
    """Distinct readings projected to ``columns`` and checkpointed once.

    Jobs whose plans branch over the readings several times read this
    checkpoint instead of repeating the scan and the de-duplication shuffle
    in every branch.
    """
    return cut_lineage(distinct_readings(spark, sf_dir).select(*columns))


def _bucket() -> F.Column:
    return ordered.time_bucket(F.col("ts"))


def series_from_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each device channel's values ordered by event time, with count and time span.

    Values are sorted in hour chunks first, so the final per-channel row only
    concatenates already-sorted chunks.
    """
    r = distinct_readings(spark, sf_dir).withColumn("_bk", _bucket())
    chunks = r.groupBy(*CHANNEL, "_bk").agg(
        F.array_sort(F.collect_list(F.struct("ts", "reading_id", "value"))).alias("_c"),
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_t0"), F.max("ts").alias("_t1"),
    )
    whole = chunks.groupBy(*CHANNEL).agg(
        F.array_sort(F.collect_list(F.struct("_bk", F.col("_c.value").alias("_v")))).alias("_cs"),
        F.sum("_n").alias("n_points"), F.min("_t0").alias("first_ts"), F.max("_t1").alias("last_ts"),
    )
    return whole.select(*CHANNEL, F.col("n_points").cast("long"), "first_ts", "last_ts",
                        F.flatten(F.col("_cs._v")).alias("values"))


def _missing(v: F.Column) -> F.Column:
    return v.isNull() | F.isnan(v)


def drop_null_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time steps at which every channel of the device has a reading and none is null or NaN."""
    r = distinct_readings(spark, sf_dir)
    nch = r.select(*CHANNEL).distinct().groupBy("device_id").agg(F.count(F.lit(1)).cast("int").alias("n_channels"))
    steps = r.groupBy("device_id", "ts").agg(
        F.countDistinct("channel").alias("_have"),
        F.max(_missing(F.col("value")).cast("int")).alias("_bad"),
    )
    return (
        steps.join(nch, "device_id")
        .where((F.col("_have") == F.col("n_channels")) & (F.col("_bad") == 0))
        .select("device_id", "ts", "n_channels")
    )


def drop_null_channels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Device channels none of whose readings is null or NaN, with their reading count."""
    r = distinct_readings(spark, sf_dir)
    return (
        r.groupBy(*CHANNEL).agg(
            F.count(F.lit(1)).alias("n_points"), F.max(_missing(F.col("value")).cast("int")).alias("_bad")
        )
        .where(F.col("_bad") == 0)
        .select(*CHANNEL, "n_points")
    )


def forward_fill_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each reading with its value, or the latest earlier usable value of its channel when missing."""
    r = shared_readings(spark, sf_dir, ["reading_id", *CHANNEL, "ts", "value"])
    usable = ~_missing(F.col("value"))
    filled = ordered.forward_fill(r, CHANNEL, ["ts", "reading_id"], "value", usable, _bucket(), "_fv")
    return filled.select(
        "reading_id", *CHANNEL, "ts", F.col("_fv").alias("value"),
        (_missing(F.col("value")) & F.col("_fv").isNotNull()).alias("filled"),
    )


def channel_steps(r: DataFrame) -> DataFrame:
    """Distinct ``(device_id, channel, ts)`` with reading counts, previous ts and gap flags.

    The base step is the lower median of consecutive differences, found from
    counts per distinct difference (a small table), not by sorting the channel.
    """
    ts = r.groupBy(*CHANNEL, "ts").agg(F.count(F.lit(1)).alias("n"))
    ts = ordered.previous_value(ts, CHANNEL, "ts", "ts", _bucket(), "prev_ts")
    ts = ts.withColumn("diff", F.unix_micros("ts") - F.unix_micros("prev_ts"))
    diffs = ts.where(F.col("diff").isNotNull()).groupBy(*CHANNEL, "diff").agg(F.count(F.lit(1)).alias("_c"))
    cum = diffs.withColumn("_cum", F.sum("_c").over(Window.partitionBy(*CHANNEL).orderBy("diff")))
    cum = cum.withColumn("_tot", F.sum("_c").over(Window.partitionBy(*CHANNEL)))
    base = (
        cum.where(F.col("_cum") >= F.ceil(F.col("_tot") / 2))
        .groupBy(*CHANNEL).agg(F.min("diff").alias("base_step"))
    )
    out = ts.join(base, CHANNEL, "left")
    return out.withColumn(
        "gap", F.coalesce(F.col("diff") > F.lit(GAP_FACTOR) * F.col("base_step"), F.lit(False))
    )


def segment_on_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gapless segments of every device channel, cut where readings stop for over 5 base steps."""
    steps = channel_steps(shared_readings(spark, sf_dir, ["reading_id", *CHANNEL, "ts"]))
    steps = steps.withColumn("_g", F.col("gap").cast("long"))
    seg = ordered.running_sum(steps, CHANNEL, ["ts"], "_g", _bucket(), "segment")
    return seg.groupBy(*CHANNEL, "segment").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("n").cast("long").alias("n_points")
    ).withColumn("segment", F.col("segment").cast("int"))


def reading_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device channel: repeats, missing and non-finite values, late arrivals and gaps."""
    raw = tables.read(spark, sf_dir, "readings")
    rows = raw.groupBy(*CHANNEL).agg(F.count(F.lit(1)).alias("rows"))
    r = cut_lineage(raw.dropDuplicates(["reading_id"]))
    v = F.col("value")
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(LATE_MINUTES * 60 * 1_000_000)
    stats = r.groupBy(*CHANNEL).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(F.isnan(v), 1)).alias("nans"),
        F.count(F.when(F.abs(v) == F.lit(float("inf")), 1)).alias("infinities"),
        F.count(F.when(late, 1)).alias("late"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    gaps = channel_steps(r).groupBy(*CHANNEL).agg(F.count(F.when(F.col("gap"), 1)).alias("gaps"))
    return rows.join(stats, CHANNEL).join(gaps, CHANNEL, "left").select(
        *CHANNEL, "rows", "readings", (F.col("rows") - F.col("readings")).alias("repeats"),
        "nulls", "nans", "infinities", "late", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        "first_ts", "last_ts",
    )


def packed_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stretches of every channel's readings by ``(ts, reading_id)``, with ``ts`` in microseconds."""
    readings = tables.read(spark, sf_dir, "readings").withColumn("ts", F.unix_micros("ts"))
    return stretches.packed(readings, CHANNEL, ["ts", "reading_id"], ["value"])


def points_to_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every reading with the index and word of its window of sixteen readings.

    A channel with a null, NaN or infinite value inside any full window gets no words.
    """
    cfg, packed = SENSOR_CFG, packed_readings(spark, sf_dir)
    bad = F.array_position(F.transform("value", lambda v: ~sax.is_finite(v)), True)
    first_bad = packed.select("stretch", F.when(bad > 0, bad - 1).alias("bad"))
    placed = stretches.offsets(packed, CHANNEL).join(first_bad, "stretch")
    whole = Window.partitionBy(*CHANNEL)
    in_windows = F.sum("n").over(whole) - F.sum("n").over(whole) % cfg.window
    placed = placed.select("stretch", "offset", F.coalesce(F.min(F.col("offset") + F.col("bad")).over(whole) >= in_windows, F.lit(True)).alias("usable"))
    found = stretches.blocks(packed.join(placed, "stretch"), [*CHANNEL, "usable"], ["reading_id", "value"], BLOCK)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["value"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            pos = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row] + batch["block"].to_numpy()[row] * BLOCK
            rows, places, windows = sax_arrays.side_by_side(batch["value"], cfg.window)
            usable = batch["usable"].to_numpy(zero_copy_only=False)[rows]
            own = np.full(len(row), -1)
            own[places[usable][:, None] + np.arange(cfg.window)] = np.arange(usable.sum())[:, None]
            words = sax_arrays.window_words(windows[usable], cfg.nbins, cfg.cuts, cfg.alphabet)
            yield pa.RecordBatch.from_arrays(
                [batch["reading_id"].flatten(), *(batch[c].take(pa.array(row)) for c in CHANNEL), pa.array(pos), pa.array(pos // cfg.window),
                 words.take(pa.array(own, mask=own < 0))], ["reading_id", *CHANNEL, "pos", "word_idx", "word"])

    return found.mapInArrow(encode, "reading_id long, device_id long, channel string, pos long, word_idx long, word string")


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each channel's values at the steps where all ``n_channels`` of the device have one finite reading."""
    for batch in batches:
        sizes = batch["ts"].value_lengths().to_numpy(zero_copy_only=False)
        ts, channel, value = (batch[c].flatten() for c in ("ts", "channel", "value"))
        row, names = np.repeat(np.arange(len(sizes)), sizes), channel.dictionary_encode()
        code = names.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        new = (np.diff(row, prepend=-1) != 0) | (np.diff(ts.to_numpy(), prepend=0) != 0)
        step = np.cumsum(new) - 1
        fits = np.isfinite(value.to_numpy(zero_copy_only=False)) & (code >= 0) & (new | (np.diff(code, prepend=-1) != 0))
        wanted = batch["n_channels"].to_numpy()[row[new]]
        kept = np.flatnonzero(((np.bincount(step) == wanted) & (np.bincount(step, fits) == wanted))[step])
        kept = kept[np.lexsort((kept, code[kept], row[kept]))]
        starts = np.flatnonzero((np.diff(row[kept], prepend=-1) != 0) | (np.diff(code[kept], prepend=-1) != 0))
        ends, at = pa.array(np.append(starts, len(kept)), pa.int32()), pa.array(kept[starts])
        yield pa.RecordBatch.from_arrays(
            [batch["device_id"].take(pa.array(row[kept[starts]])), channel.take(at), *(pa.ListArray.from_arrays(ends, c.take(pa.array(kept))) for c in (ts, value))],
            [*CHANNEL, "ts", "value"])


def aligned_stretches(r: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``device_id, channel, offset, n, value``: values at aligned steps in order, device summary).

    A step is a distinct ``ts`` of a device kept only when every channel of
    the device has exactly one finite reading there.  Repeats of a reading count once.
    """
    nch = cut_lineage(r.select(*CHANNEL).distinct().groupBy("device_id").agg(F.count("channel").cast("int").alias("n_channels")))
    steps = stretches.packed(r.withColumn("ts", F.unix_micros("ts")), ["device_id"], ["ts", "channel", "reading_id"], ["value"], whole=True)
    found = steps.join(nch, "device_id").select("device_id", "ts", "channel", "value", "n_channels").mapInArrow(
        _aligned, "device_id long, channel string, ts array<long>, value array<double>")
    found = stored(stretches.numbered(found, ["ts"]))
    n_steps = found.groupBy(*CHANNEL).agg(F.sum("n").alias("n")).groupBy("device_id").agg(F.max("n").alias("n_steps"))
    summary = nch.join(n_steps, "device_id", "left").select("device_id", "n_channels", F.coalesce("n_steps", F.lit(0)).cast("long").alias("n_steps"))
    return found.select("stretch", "value").join(stretches.offsets(found, CHANNEL), "stretch").select(*CHANNEL, "offset", "n", "value"), summary


def aligned_points(r: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings at aligned steps as ``device_id, channel, pos, value``, device summary); see ``aligned_stretches``."""
    found, summary = aligned_stretches(r)
    return found.select(*CHANNEL, "offset", F.posexplode("value").alias("pos", "value")).select(
        *CHANNEL, (F.col("offset") + F.col("pos")).alias("pos"), "value"), summary


def multichannel_words(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """(``device_id, channel, block, words``: words of each channel on aligned steps, in blocks; device summary)."""
    cfg = SENSOR_CFG
    found, summary = aligned_stretches(tables.read(spark, sf_dir, "readings"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in (*CHANNEL, "block")), sax_arrays.lists_of_words(batch["value"], cfg.window, cfg.nbins, cfg.cuts, cfg.alphabet)],
                [*CHANNEL, "block", "words"])

    return stretches.blocks(found, CHANNEL, ["value"], BLOCK).mapInArrow(
        encode, "device_id long, channel string, block long, words array<string>"), summary


def multichannel_terms(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """(``device_id, term, tf``: how often each ``channel:word`` occurs on aligned steps, device summary)."""
    words, summary = multichannel_words(spark, sf_dir)
    terms = words.select("device_id", "channel", F.explode("words").alias("word")).select("device_id", F.concat_ws(":", "channel", "word").alias("term"))
    return cut_lineage(feat.bag_of_words(terms, ["device_id"], "term")), cut_lineage(summary)


def sax_multichannel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per device: words of each channel on aligned steps, concatenated in channel-name order."""
    words, summary = multichannel_words(spark, sf_dir)
    per_dev = words.groupBy("device_id").agg(F.array_sort(F.collect_list(F.struct("channel", "block", "words"))).alias("_w"))
    return summary.join(per_dev, "device_id", "left").select(
        "device_id", "n_channels", "n_steps",
        F.coalesce(F.flatten(F.col("_w.words")), F.array().cast("array<string>")).alias("words"),
    )


def device_condition_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Condition of unlabelled devices from the nearest labelled device of the same model.

    Terms are ``channel:word`` from the aligned multichannel words; TF-IDF is
    fitted over all devices with readings.
    """
    bags, summary = multichannel_terms(spark, sf_dir)
    devices = tables.read(spark, sf_dir, "devices").select("device_id", "model", "condition")
    docs = summary.select("device_id").join(devices, "device_id", "inner").withColumn("_all", F.lit(1))
    bags = bags.withColumn("_all", F.lit(1))
    counts = feat.document_counts(summary.select("device_id").withColumn("_all", F.lit(1)), ["_all"])
    idf = feat.word_idf(bags, counts, ["_all"], "term")
    vecs = cut_lineage(feat.tfidf(bags, idf, ["_all"], ["device_id"], "term").join(
        devices.select("device_id", "model"), "device_id"))
    labelled = docs.where(F.col("condition").isNotNull())
    unlabelled = docs.where(F.col("condition").isNull())
    nn = neighbors.knn_sparse(
        unlabelled.select("model", F.col("device_id").alias("query_id")),
        vecs.select("model", F.col("device_id").alias("query_id"), "term", "weight"),
        labelled.select("model", F.col("device_id").alias("neighbor_id")),
        vecs.select("model", F.col("device_id").alias("neighbor_id"), "term", "weight"),
        ["model"], 1, feature="term",
    )
    return nn.join(devices.select(F.col("device_id").alias("neighbor_id"), F.col("condition").alias("prediction")),
                   "neighbor_id").select(
        F.col("query_id").alias("device_id"), F.col("neighbor_id").alias("neighbor_device_id"),
        "distance", "prediction",
    )


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) stating what each job returns; the tests compare
# ---------------------------------------------------------------------------

_DISTINCT = "SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1"

SERIES_FROM_READINGS_SQL = f"""
SELECT device_id, channel, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts,
       list(value ORDER BY ts, reading_id) AS "values"
FROM ({_DISTINCT}) GROUP BY device_id, channel
"""

DROP_NULL_CHANNELS_SQL = f"""
SELECT device_id, channel, count(*) AS n_points FROM ({_DISTINCT})
GROUP BY device_id, channel HAVING count(*) FILTER (WHERE value IS NULL OR isnan(value)) = 0
"""

DROP_NULL_STEPS_SQL = f"""
WITH r AS ({_DISTINCT}),
c AS (SELECT device_id, CAST(count(DISTINCT channel) AS INTEGER) AS n_channels FROM r GROUP BY device_id)
SELECT r.device_id, r.ts, any_value(c.n_channels) AS n_channels
FROM r JOIN c USING (device_id)
GROUP BY r.device_id, r.ts
HAVING count(DISTINCT r.channel) = any_value(c.n_channels)
   AND count(*) FILTER (WHERE r.value IS NULL OR isnan(r.value)) = 0
"""

FORWARD_FILL_READINGS_SQL = f"""
SELECT reading_id, device_id, channel, ts,
       last_value(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END IGNORE NULLS)
         OVER (PARTITION BY device_id, channel ORDER BY ts, reading_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       (value IS NULL OR isnan(value)) AND
       last_value(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END IGNORE NULLS)
         OVER (PARTITION BY device_id, channel ORDER BY ts, reading_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NOT NULL AS filled
FROM ({_DISTINCT})
"""

_STEPS = f"""
WITH t AS (SELECT device_id, channel, ts, count(*) AS n FROM ({_DISTINCT}) GROUP BY ALL),
d AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY device_id, channel ORDER BY ts)) AS diff FROM t),
b AS (SELECT device_id, channel, quantile_disc(diff, 0.5) AS base FROM d WHERE diff IS NOT NULL GROUP BY ALL)
SELECT d.*, COALESCE(d.diff > {GAP_FACTOR} * b.base, false) AS gap
FROM d LEFT JOIN b USING (device_id, channel)
"""

SEGMENT_ON_GAPS_SQL = f"""
WITH g AS (SELECT *, sum(CAST(gap AS INTEGER)) OVER (PARTITION BY device_id, channel ORDER BY ts
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
           FROM ({_STEPS}))
SELECT device_id, channel, CAST(segment AS INTEGER) AS segment, min(ts) AS start_ts, max(ts) AS end_ts,
       CAST(sum(n) AS BIGINT) AS n_points
FROM g GROUP BY ALL
"""

READING_QUALITY_REPORT_SQL = f"""
WITH raw AS (SELECT device_id, channel, count(*) AS rows FROM readings GROUP BY ALL),
r AS (SELECT device_id, channel, count(*) AS readings,
             count(*) FILTER (WHERE value IS NULL) AS nulls, count(*) FILTER (WHERE isnan(value)) AS nans,
             count(*) FILTER (WHERE isinf(value)) AS infinities,
             count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > {LATE_MINUTES * 60 * 1_000_000}) AS late,
             min(ts) AS first_ts, max(ts) AS last_ts
      FROM ({_DISTINCT}) GROUP BY ALL),
g AS (SELECT device_id, channel, count(*) FILTER (WHERE gap) AS gaps FROM ({_STEPS}) GROUP BY ALL)
SELECT device_id, channel, rows, readings, rows - readings AS repeats, nulls, nans, infinities, late,
       COALESCE(gaps, 0) AS gaps, first_ts, last_ts
FROM raw JOIN r USING (device_id, channel) LEFT JOIN g USING (device_id, channel)
"""
