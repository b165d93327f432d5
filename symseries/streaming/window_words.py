"""Streaming SAX words of sensor channels, and streaming classification of those windows.

Each micro-batch is ingested first (see :mod:`symseries.streaming.ingest`), so
repeats, late readings and bad values are set aside.  A channel's clean readings,
ordered by ``(ts, reading_id)``, are cut into windows of 16.  A reading that
arrives behind readings of a later time moves every window after it, so a batch cuts each channel anew
from its earliest new reading on, and stores the windows that changed as a new version.

However readings are dealt into batches, the latest versions equal the
windows of the whole table.  Every 256th window is a mark with its first reading.
A batch counts on from the last mark before its new readings, so it reads
little of a channel's past.  Busy channels are spread over many tasks, so none has to fit into one.

A batch writes one folder named by its id, with overwrite, and reads versions of
smaller ids only.  With the checkpoint, a restart neither loses nor repeats a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sax
from ..operators import features as feat
from ..operators import stretches
from ..plans import readings as R
from ..session import cut_lineage, new_output_dir
from ..sources import sinks, tables
from . import ingest

CFG = R.SENSOR_CFG
WINDOW_KEY = [*R.CHANNEL, "word_idx"]
#: Stored versions of windows.  The last window of a channel may still lack readings; it has no word then.
VERSIONS = ("device_id long, channel string, word_idx long, start_ts timestamp, start_id long, end_ts timestamp, "
            "word string, batch long, mark boolean")
#: Windows from one mark to the next.
MARK_EVERY = 256


def stored_versions(spark: SparkSession, windows_dir: str) -> DataFrame:
    """Every version of every window that the batches have stored so far."""
    if not sinks.exists(spark, windows_dir):
        return spark.createDataFrame([], VERSIONS)
    return spark.read.schema(VERSIONS).parquet(windows_dir)


def latest(versions: DataFrame, key: list[str]) -> DataFrame:
    """The rows of the last batch for each ``key``."""
    rest = [c for c in versions.columns if c not in key]
    return versions.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch").alias("_v")).select(*key, "_v.*")


def cut_batch(spark: SparkSession, readings_dir: str, windows_dir: str, batch_id: int) -> DataFrame:
    """Store the windows that the readings of batch ``batch_id`` complete or change, and return the complete ones."""
    clean = ingest.stored_readings(spark, readings_dir).where((F.col("kind") == "clean") & (F.col("batch") <= batch_id))
    place = F.struct("ts", "reading_id")
    first = clean.where(F.col("batch") == batch_id).groupBy(*R.CHANNEL).agg(F.min(place).alias("first"))
    marks = latest(stored_versions(spark, windows_dir).where(F.col("mark") & (F.col("batch") < batch_id)), WINDOW_KEY).select(
        *WINDOW_KEY, F.struct(F.col("start_ts").alias("ts"), F.col("start_id").alias("reading_id")).alias("start"))
    before = marks.join(first, R.CHANNEL).where("start <= first").groupBy(*R.CHANNEL).agg(F.max(F.struct("word_idx", "start")).alias("m"))
    # Without a mark before it, the first new reading is the first of its channel.
    cuts = cut_lineage(first.join(before, R.CHANNEL, "left").select(
        *R.CHANNEL, "first", F.coalesce("m.start", "first").alias("since"), F.coalesce("m.word_idx", F.lit(0)).alias("base")))
    oldest = cuts.agg(F.min(F.to_date("since.ts"))).first()[0]
    changed = clean.where(F.col("day") >= F.lit(oldest)).join(cuts, R.CHANNEL).where(place >= F.col("since"))
    packed = stretches.packed(changed.withColumn("ts", F.unix_micros("ts")), R.CHANNEL, ["ts", "reading_id"], ["value"])
    placed = packed.select("stretch", "ts", "reading_id", "value").join(stretches.offsets(packed, R.CHANNEL), "stretch")
    blocks = stretches.blocks(placed, R.CHANNEL, ["ts", "reading_id", "value"], R.BLOCK).join(cuts, R.CHANNEL)
    windows = blocks.select("*", F.explode(F.expr(f"sequence(0, (size(ts) - 1) div {CFG.window})")).alias("i")).select(
        *R.CHANNEL, "first", (F.col("base") + F.col("block") * (R.BLOCK // CFG.window) + F.col("i")).alias("word_idx"),
        *[F.slice(name, (F.col("i") * CFG.window + 1).cast("int"), CFG.window).alias(name) for name in ("ts", "reading_id")],
        F.slice("value", (F.col("i") * CFG.window + 1).cast("int"), CFG.window).alias("values"))
    start, end = (F.timestamp_micros(F.element_at("ts", i)) for i in (1, -1))
    last = F.struct(end.alias("ts"), F.element_at("reading_id", -1).alias("reading_id"))
    word = sax.window_word("values", CFG.window, CFG.nbins, CFG.cuts, CFG.alphabet)
    (windows.where(last >= F.col("first")).select(
        *WINDOW_KEY, start.alias("start_ts"), F.col("reading_id")[0].alias("start_id"), end.alias("end_ts"),
        F.when(F.size("values") == CFG.window, word).alias("word"), (F.col("word_idx") % MARK_EVERY == 0).alias("mark"))
     .write.mode("overwrite").partitionBy("mark").parquet(f"{windows_dir}/batch={batch_id}"))
    return stored_versions(spark, windows_dir).where((F.col("batch") == batch_id) & F.col("word").isNotNull())


def start_window_words(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, pattern: str = "readings*.parquet",
                       files_per_batch: int | None = None, then=None):
    """Start (or resume) the window-word stream; it stores ``readings`` and ``windows`` in ``out_dir``.

    ``then(windows, batch_id)`` is called with the new and changed windows of each batch.
    """
    def cut(batch: DataFrame, batch_id: int) -> None:
        ingest.store_batch(batch, batch_id, f"{out_dir}/readings")
        windows = cut_batch(batch.sparkSession, f"{out_dir}/readings", f"{out_dir}/windows", batch_id)
        if then:
            then(windows, batch_id)

    return (
        ingest.readings_stream(spark, source_dir, pattern, files_per_batch)
        .writeStream.foreachBatch(cut).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def read_words(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every complete window in its latest version."""
    return latest(stored_versions(spark, f"{out_dir}/windows"), WINDOW_KEY).where("word IS NOT NULL").select(
        *WINDOW_KEY, "start_ts", "end_ts", "word")


def streaming_window_words(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the window-word stream over the readings table and return every complete window."""
    out = out_dir or new_output_dir(spark, "window_words")
    start_window_words(spark, sf_dir, out, f"{out}/_checkpoint", pattern="readings.parquet").awaitTermination()
    return read_words(spark, out)


# ---------------------------------------------------------------------------
# Classifying windows as they arrive
# ---------------------------------------------------------------------------

def build_training_bags(spark: SparkSession, sf_dir: str, path: str) -> DataFrame:
    """Write unit TF-IDF bags of ``channel:word`` terms of labelled devices, by model.

    Rerunning this job refreshes the table the stream reads on every batch.
    """
    bags, summary = R.multichannel_terms(spark, sf_dir)
    devices = tables.read(spark, sf_dir, "devices").select("device_id", "model", "condition")
    bags = bags.withColumn("_all", F.lit(1))
    all_docs = summary.select("device_id").withColumn("_all", F.lit(1))
    idf = feat.word_idf(bags, feat.document_counts(all_docs, ["_all"]), ["_all"], "term")
    vecs = feat.tfidf(bags, idf, ["_all"], ["device_id"], "term")
    labelled = vecs.join(devices.where(F.col("condition").isNotNull()), "device_id")
    labelled.select("model", "device_id", "condition", "term", "weight").write.mode("overwrite") \
        .partitionBy("model").parquet(path)
    return spark.read.parquet(path)


def classify_windows(windows: DataFrame, bags: DataFrame, devices: DataFrame) -> DataFrame:
    """Nearest labelled device of the same model for each window's single ``channel:word`` term.

    A one-term unit query is at ``d^2 = 2 - 2 w`` from a device holding the
    term with weight ``w`` and at ``d^2 = 2`` from the others, so the nearest is
    the largest weight, else the smallest labelled device id of the model.
    """
    q = windows.join(devices.select("device_id", "model"), "device_id").withColumn(
        "term", F.concat_ws(":", "channel", "word"))
    # The nearest device with a term is the same for all windows, so it is found once for each model and term.
    d2 = F.lit(2.0) - 2 * F.col("weight")
    best_hit = bags.groupBy("model", "term").agg(F.min_by(
        F.struct(F.col("device_id").alias("_nd"), "condition", d2.alias("_d2")), F.struct(F.round(d2, 9), "device_id")).alias("_b"))
    fallback = bags.groupBy("model").agg(F.min_by(F.struct("device_id", "condition"), "device_id").alias("_f"))
    keys = ["device_id", "channel", "word_idx"]
    base = q.join(best_hit, ["model", "term"], "left").join(fallback, "model", "left")
    use_hit = F.col("_b").isNotNull() & (F.col("_b._d2") < 2.0)
    return base.where(F.col("_b").isNotNull() | F.col("_f").isNotNull()).select(
        *keys, "word",
        F.when(use_hit, F.col("_b._nd")).otherwise(F.col("_f.device_id")).alias("neighbor_device_id"),
        F.sqrt(F.when(use_hit, F.col("_b._d2")).otherwise(F.lit(2.0))).alias("distance"),
        F.when(use_hit, F.col("_b.condition")).otherwise(F.col("_f.condition")).alias("prediction"),
    )


def start_knn_stream(spark: SparkSession, source_dir: str, bags_path: str, devices: DataFrame, out_dir: str,
                     checkpoint: str, pattern: str = "readings*.parquet", files_per_batch: int | None = None):
    """Classify the new and changed windows of each micro-batch against the current training bag table."""
    def classify_batch(windows: DataFrame, batch_id: int) -> None:
        bags = windows.sparkSession.read.parquet(bags_path)  # re-read: picks up refreshed bags
        classify_windows(windows, bags, devices).write.mode("overwrite").parquet(f"{out_dir}/classified/batch={batch_id}")

    return start_window_words(spark, source_dir, out_dir, checkpoint, pattern, files_per_batch, classify_batch)


def streaming_knn_classify(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the training bags, stream the readings' windows and classify each as it arrives."""
    out = out_dir or new_output_dir(spark, "streaming_knn")
    build_training_bags(spark, sf_dir, f"{out}/train_bags")
    devices = tables.read(spark, sf_dir, "devices")
    start_knn_stream(spark, sf_dir, f"{out}/train_bags", devices, out, f"{out}/_checkpoint", pattern="readings.parquet").awaitTermination()
    return latest(spark.read.parquet(f"{out}/classified"), WINDOW_KEY).select(
        *WINDOW_KEY, "word", "neighbor_device_id", "distance", "prediction")
