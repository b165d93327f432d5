"""What sets some series or devices apart: the patterns that tell a class from the others, and devices with unlikely patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sax
from ..operators import encode, ordered
from ..session import cut_lineage
from ..sources import tables
from .readings import CHANNEL, SENSOR_CFG
from .recordings import piece_words, read_pieces

#: Patterns listed for each class, and decimal places in which gains and surprises are compared.
TOP_PATTERNS, DIGITS = 5, 9
#: Words that the setting can give.
POSSIBLE_WORDS = len(SENSOR_CFG.alphabet) ** SENSOR_CFG.nbins
SERIES = ["dataset", "label", "row_idx"]


def first_places(series: DataFrame) -> DataFrame:
    """``dataset, label, row_idx, word, start_pos``: where each word of a series first occurs, over all windows of finite values."""
    windows = encode.sliding_windows(series, SENSOR_CFG.window, 1, SERIES).where(sax.all_finite(F.col("values")))
    return encode.window_words(windows, SENSOR_CFG, SERIES).groupBy(*SERIES, "word").agg(F.min("start_pos").alias("start_pos"))


def _bits(part: Column, whole: Column) -> Column:
    """Entropy of a yes-or-no question with ``part`` yeses in ``whole`` answers, times ``whole``."""
    def term(n: Column) -> Column:
        return F.when(n > 0, -n * F.log2(n / whole)).otherwise(0.0)
    return term(part) + term(whole - part)


def telling_words(series: DataFrame) -> DataFrame:
    """``dataset, label, word, gain, share_in, share_out, row_idx, start_pos`` of words more common in a class than outside it.

    ``series`` has ``dataset, label, row_idx, length, values``.  Datasets with a single class have no rows.
    """
    sizes = series.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("n_in"))
    totals = sizes.groupBy("dataset").agg(F.sum("n_in").alias("n"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    inside = first_places(series).groupBy("dataset", "label", "word").agg(
        F.count(F.lit(1)).alias("has_in"), F.min(F.struct("row_idx", "start_pos")).alias("first"))
    inside = cut_lineage(inside)
    everywhere = inside.groupBy("dataset", "word").agg(F.sum("has_in").alias("has"))
    counted = inside.join(everywhere, ["dataset", "word"]).join(sizes, ["dataset", "label"]).join(totals, "dataset")
    n, has, n_in, has_in = (F.col(c) for c in ("n", "has", "n_in", "has_in"))
    gain = (_bits(n_in, n) - _bits(has_in, has) - _bits(n_in - has_in, n - has)) / n
    return counted.select("dataset", "label", "word", gain.alias("gain"), (has_in / n_in).alias("share_in"),
                          ((has - has_in) / (n - n_in)).alias("share_out"), "first.*").where("share_in > share_out")


def class_signatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five patterns that best tell each class of each numeric dataset from the others, and where they first occur."""
    labels = tables.read_labels(spark, sf_dir).where("split = 'train'")
    series = tables.read_series(spark, sf_dir).join(labels, ["dataset", "split", "row_idx"])
    # A class has at most as many words as the setting can give, so ranking one is a small task.
    order = Window.partitionBy("dataset", "label").orderBy(F.desc(F.round("gain", DIGITS)), "word")
    ranked = telling_words(series.select(*SERIES, "length", "values")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= TOP_PATTERNS).select(
        "dataset", "label", "rank", "word", "gain", "share_in", "share_out", "row_idx", "start_pos")


def device_surprise(counts: DataFrame, devices: DataFrame) -> DataFrame:
    """``device_id, model, words, surprise``: the mean bits of a device's words under the normal devices of its model.

    ``counts`` has ``device_id, channel, word, n``.  A normal device's own words
    don't count towards what it is compared with.
    """
    known = cut_lineage(counts.join(devices.select("device_id", "model", F.coalesce(F.col("condition") == "normal", F.lit(False)).alias("normal")), "device_id"))
    kind = ["model", "channel"]
    usual = known.where("normal").groupBy(*kind, "word").agg(F.sum("n").alias("c"))
    totals = usual.groupBy(*kind).agg(F.sum("c").alias("t"))
    own = known.groupBy(*CHANNEL).agg(F.sum("n").alias("own"))
    compared = known.join(usual, [*kind, "word"], "left").join(totals, kind, "left").join(own, CHANNEL)

    def others(baseline: str, mine: str) -> Column:
        return F.coalesce(baseline, F.lit(0)) - F.when(F.col("normal"), F.col(mine)).otherwise(0)

    bits = -F.log2((others("c", "n") + 1) / (others("t", "own") + POSSIBLE_WORDS))
    return compared.groupBy("device_id", "model").agg(F.sum("n").alias("words"), (F.sum(F.col("n") * bits) / F.sum("n")).alias("surprise"))


def unusual_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The devices of each model, from the one whose patterns are least likely among the model's normal devices."""
    words = piece_words(read_pieces(spark, sf_dir)).select(*CHANNEL, F.explode("words").alias("word"))
    counts = words.groupBy(*CHANNEL, "word").agg(F.count(F.lit(1)).alias("n"))
    found = cut_lineage(device_surprise(counts, tables.read(spark, sf_dir, "devices")).withColumn("order", -F.round("surprise", DIGITS)))
    # Ranked by bands of a hundredth of a bit, so that no task holds all devices of a model.
    placed = ordered.row_positions(found, ["model"], ["order", "device_id"], F.floor(F.col("order") * 100), "place")
    return placed.select("device_id", "model", "words", "surprise", (F.col("place") + 1).cast("int").alias("rank"))
