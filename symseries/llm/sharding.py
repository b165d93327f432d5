"""Shards by jump consistent hashing (Lamping and Veach, 2014).

A row's key and the number of shards decide its shard; there is no table of
ring positions to keep.  When a shard is added, one row in ``shards + 1``
moves, and only into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from symseries.llm.columns import read_table, stored

#: Rows of a shard are numbered in this many slices, so no task orders a whole shard.
SLICES = 256


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, from 0 to ``shards - 1``."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))  # keys whose next jump may still lie inside the range
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        target = np.floor((shard[moving] + 1) * (2.0**31 / step))
        inside = target < shards
        moving = moving[inside]
        shard[moving] = target[inside].astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null is a key like any other."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return jump(F.xxhash64(key))


def number_within(df: DataFrame, group: str, out: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in ``SLICES`` parts a group.

    ``df`` needs a column ``slice`` that spreads rows evenly and doesn't change
    when it is read again; the column is dropped.  What is broadcast has at
    most ``SLICES`` rows a group.
    """
    sizes = df.groupBy(group, "slice").agg(F.count(F.lit(1)).alias("size_of_slice"))
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "slice", F.coalesce(F.sum("size_of_slice").over(before), F.lit(0)).alias("start_of_slice"))
    inside = F.row_number().over(Window.partitionBy(group, "slice").orderBy("doc_id")) - 1
    numbered = df.withColumn("place_in_slice", inside).join(F.broadcast(starts), [group, "slice"])
    return (numbered.withColumn(out, (F.col("start_of_slice") + F.col("place_in_slice")).cast("long"))
            .drop("slice", "start_of_slice", "place_in_slice"))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` of every row of ``docs``.

    * ``size``: UTF-8 bytes of the text plus 16 for its header, and
      ``text_crc32`` its checksum; a null text counts as an empty one.
    * ``law`` is ``key``: the id and the number of shards decide the shard.
    * ``slot``: the row's place in its shard, from 0 without gaps.
    * ``grown_shard``: the shard if there were one more.

    Rows with equal or null ids share a shard and take separate slots.  Other
    columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(id_col), shards).alias("shard"),
        shard_of(F.col(id_col), shards + 1).alias("grown_shard"),
        F.pmod(F.monotonically_increasing_id(), F.lit(SLICES)).cast("int").alias("slice"),
    )
    return number_within(stored(placed, "shards"), "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards, and its shard if there were 41."""
    return assign_shards(read_table(spark, tables_dir, "documents"), 40)
