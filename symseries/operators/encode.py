"""Series → windows → words, as DataFrame-to-DataFrame operators.

Every operator here is row-local: a series row is cut, normalized and
quantized inside its own row (``posexplode`` or higher-order functions), so
encoding never shuffles.  Rejection of series with bad values is a row
predicate, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import SHIPPED, SaxConfig
from ..functions import sax

SERIES_KEY = ["dataset", "split", "row_idx"]


def _lit_setting(cfg: SaxConfig) -> list[Column]:
    return [
        F.lit(cfg.window).alias("_w"),
        F.lit(cfg.stride).alias("_s"),
        F.lit(cfg.nbins).alias("_n"),
        F.array(*[F.lit(float(c)) for c in cfg.cuts]).alias("_cuts"),
        F.lit(cfg.alphabet).alias("_alpha"),
    ]


def reject_bad_series(series: DataFrame, window: int = SHIPPED.window, stride: int = SHIPPED.stride,
                      keys: list[str] = SERIES_KEY) -> DataFrame:
    """Series that cannot be encoded: a null, NaN or infinity inside some full window.

    Returns ``keys + [first_bad_pos, reason]``; positions after the last full
    window are never read, and series shorter than the window are never rejected.
    """
    pos = sax.first_bad_windowed_pos("values", "length", "_w", "_s")
    return (
        series.withColumn("_w", F.lit(window)).withColumn("_s", F.lit(stride))
        .select(*keys, "values", pos.alias("first_bad_pos"))
        .where(F.col("first_bad_pos").isNotNull())
        .select(*keys, "first_bad_pos", sax.bad_value_reason(F.element_at("values", F.col("first_bad_pos") + 1)).alias("reason"))
    )


def accepted_series(series: DataFrame, window: int = SHIPPED.window, stride: int = SHIPPED.stride) -> DataFrame:
    """Series without a bad value inside any full window (a row filter, no join)."""
    pos = sax.first_bad_windowed_pos("values", "length", "_w", "_s")
    return (
        series.withColumn("_w", F.lit(window)).withColumn("_s", F.lit(stride))
        .where(pos.isNull())
        .drop("_w", "_s")
    )


def sliding_windows(series: DataFrame, window: int, stride: int, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Full windows of ``window`` points every ``stride`` points; the tail is dropped.

    One row per window: ``word_idx``, ``start_pos = word_idx * stride`` and the
    raw ``values`` (nulls, NaN and infinities kept).
    """
    starts = sax.window_starts(F.col("length"), F.lit(window), F.lit(stride))
    return (
        series.select(*keys, "values", F.posexplode(starts).alias("_p", "word_idx"))
        .select(
            *keys,
            F.col("word_idx").cast("int").alias("word_idx"),
            (F.col("word_idx") * stride).cast("int").alias("start_pos"),
            F.slice("values", F.col("word_idx") * stride + 1, window).alias("values"),
        )
    )


def window_znorm(windows: DataFrame, window: int, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Per window: mean, population deviation and z-normalized values (0 when flat)."""
    mean, sd, z = sax.window_znorm(F.col("values"), window)
    return windows.select(*keys, "word_idx", mean.alias("mean"), sd.alias("sd"), z.alias("z"))


def window_paa(windows: DataFrame, window: int, nbins: int, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Per window: the ``nbins`` piecewise averages of its z-normalized values."""
    return windows.select(*keys, "word_idx", sax.window_paa(F.col("values"), window, nbins).alias("paa"))


def window_words(windows: DataFrame, cfg: SaxConfig, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Per window: its SAX word, with literal settings compiled into scalar expressions."""
    word = sax.window_word("values", cfg.window, cfg.nbins, cfg.cuts, cfg.alphabet)
    return windows.select(*keys, "word_idx", "start_pos", word.alias("word"))


def sax_words(series: DataFrame, cfg: SaxConfig = SHIPPED, keys: list[str] = SERIES_KEY) -> DataFrame:
    """One row per window of every accepted series: ``word_idx``, ``start_pos``, ``word``."""
    ok = accepted_series(series, cfg.window, cfg.stride)
    return window_words(sliding_windows(ok, cfg.window, cfg.stride, keys), cfg, keys)


def series_words(series: DataFrame, cfg: SaxConfig = SHIPPED, keys: list[str] = SERIES_KEY) -> DataFrame:
    """One row per accepted series with ``words``, its array of words in window order.

    Runs the column-driven encoder inside each row, so it needs no shuffle.
    """
    ok = accepted_series(series, cfg.window, cfg.stride)
    return (
        ok.select(*keys, "values", "length", *_lit_setting(cfg))
        .select(*keys, sax.words_expr("values", "length", "_w", "_s", "_n", "_cuts", "_alpha").alias("words"))
    )


def sentence(words: Column) -> Column:
    """Space-joined words; null when there is none."""
    return F.when(F.size(words) > 0, F.array_join(words, " "))
