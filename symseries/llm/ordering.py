"""A total order over a table of any size, kept as a column, without a task that sees a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from symseries.llm.columns import stored

#: ``at`` holds the slice of a row above this many bits, and its place in the slice below.
PLACE_BITS = 33


def in_order(df: DataFrame, by: list[str], name: str) -> DataFrame:
    """``df`` written in the order of ``by``, with a long ``at`` that ascends in this order.

    Rows are dealt into ranges and sorted there.  Numbers are gapless within a
    range, and the next range starts higher.  Nulls come first.
    """
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    return stored(placed, name)


def ranked(placed: DataFrame, group: str) -> DataFrame:
    """The result of ``in_order`` (by ``group`` first) with ``rank`` in the group from 0, and the group's ``size``.

    ``group`` must not be null.  A group of any size is numbered slice by slice, from the
    sizes of the slices before.
    """
    rows = placed.withColumn("slice", F.shiftright("at", PLACE_BITS))
    slices = rows.groupBy(group, "slice").agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("in_slice"))
    earlier = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(group, "slice", "first_at", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"),
                           F.sum("in_slice").over(Window.partitionBy(group)).alias("size"))
    return (rows.join(starts, [group, "slice"])
            .withColumn("rank", F.col("at") - F.col("first_at") + F.col("before")).drop("slice", "first_at", "before", "at"))
