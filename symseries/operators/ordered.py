"""Ordered scans (row numbers, lags, running sums, forward fill) without one task per key.

A window partitioned by a key puts the whole key in one task, and one sensor
can hold a large share of all rows.  These helpers split each key's order
into time buckets that are monotone in the order (``bucket = floor(ts / width)``):

1. the window runs within ``(key, bucket)``, which is bounded by the bucket width;
2. a per-bucket summary (count, last value, ...) is small, so a window over
   the summaries of one key is cheap;
3. the summary's prefix is joined back as the carry into each bucket.

The result equals the plain window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default bucket width in seconds (one hour).
BUCKET_SECONDS = 3600


def time_bucket(ts: Column, seconds: int = BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def row_positions(df: DataFrame, keys: list[str], order: list[str], bucket: Column, out: str = "pos") -> DataFrame:
    """0-based position of each row within ``keys`` ordered by ``order`` (bucket monotone in order)."""
    b = df.withColumn("_bk", bucket)
    inner = b.withColumn("_in", F.row_number().over(Window.partitionBy(*keys, "_bk").orderBy(*order)) - 1)
    sizes = b.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("_sz"))
    prior = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_sz").over(Window.partitionBy(*keys).orderBy("_bk")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_sz")
    return inner.join(prior, keys + ["_bk"], "inner").withColumn(
        out, (F.col("_off") + F.col("_in")).cast("long")
    ).drop("_bk", "_in", "_off")


def previous_value(df: DataFrame, keys: list[str], order: str, value: str, bucket: Column,
                   out: str = "prev") -> DataFrame:
    """``value`` of the previous row within ``keys`` ordered by ``order`` (null for the first)."""
    b = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(order)
    inner = b.withColumn("_lag", F.lag(value).over(w))
    last = b.groupBy(*keys, "_bk").agg(F.max_by(value, order).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bk"))).drop("_last")
    return inner.join(carry, keys + ["_bk"], "inner").withColumn(
        out, F.coalesce(F.col("_lag"), F.col("_carry"))
    ).drop("_bk", "_lag", "_carry")


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column,
                out: str = "cum") -> DataFrame:
    """Inclusive running sum of ``value`` within ``keys`` ordered by ``order``."""
    b = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.withColumn("_in", F.sum(value).over(w))
    tot = b.groupBy(*keys, "_bk").agg(F.sum(value).alias("_tot"))
    prior = tot.withColumn(
        "_off",
        F.coalesce(F.sum("_tot").over(Window.partitionBy(*keys).orderBy("_bk")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_tot")
    return inner.join(prior, keys + ["_bk"], "inner").withColumn(out, F.col("_off") + F.col("_in")).drop(
        "_bk", "_in", "_off"
    )


def forward_fill(df: DataFrame, keys: list[str], order: list[str], value: str, usable: Column, bucket: Column,
                 out: str = "filled_value") -> DataFrame:
    """Latest usable ``value`` at or before each row within ``keys`` (null when none yet)."""
    b = df.withColumn("_bk", bucket).withColumn("_u", F.when(usable, F.col(value)))
    order_struct = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.withColumn("_in", F.last("_u", ignorenulls=True).over(w))
    last = (
        b.where(F.col("_u").isNotNull())
        .groupBy(*keys, "_bk").agg(F.max_by("_u", order_struct).alias("_last"))
    )
    all_buckets = b.select(*keys, "_bk").distinct().join(last, keys + ["_bk"], "left")
    carry = all_buckets.withColumn(
        "_carry",
        F.last("_last", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_last")
    return inner.join(carry, keys + ["_bk"], "inner").withColumn(
        out, F.coalesce(F.col("_in"), F.col("_carry"))
    ).drop("_bk", "_u", "_in", "_carry")
