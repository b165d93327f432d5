"""Pattern mining over words: close word pairs, motifs, rules, clusters and shape search."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored

#: Item lists that a task searches at once, and sets that it counts at once.
LISTS, SETS = 4096, 16384


def mindist_pairs(words: DataFrame, alphabet: str, cuts: list[float], nbins: int, radius: float) -> DataFrame:
    """Unordered pairs of distinct words whose symbolic lower-bound distance is at most ``radius``.

    Instead of comparing every pair, each word grows the set of words within
    ``radius`` of it one letter at a time: a prefix is dropped as soon as its
    summed squared gap exceeds ``radius^2``.  The surviving candidates are
    then equi-joined with the observed words, so the work follows the size of
    the neighbourhoods, not the square of the vocabulary.
    """
    size = len(alphabet)
    cut_arr = F.array(*[F.lit(float(c)) for c in cuts])
    r2 = radius * radius
    def level(col, k):
        return F.instr(F.lit(alphabet), F.substring(col, k, 1)) - 1

    cand = words.select(F.col("word").alias("word1"), F.lit("").alias("_prefix"), F.lit(0.0).alias("_acc"))
    for k in range(1, nbins + 1):
        step = cand.select("*", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_l"))
        p = level(F.col("word1"), k)
        lo, hi = F.least(p, F.col("_l")), F.greatest(p, F.col("_l"))
        gap = F.when(hi - lo <= 1, F.lit(0.0)).otherwise(F.element_at(cut_arr, hi) - F.element_at(cut_arr, lo + 1))
        cand = step.select(
            "word1",
            F.concat(F.col("_prefix"), F.lit(alphabet).substr(F.col("_l") + 1, F.lit(1))).alias("_prefix"),
            (F.col("_acc") + gap * gap).alias("_acc"),
        ).where(F.col("_acc") <= F.lit(r2))
    pairs = cand.where(F.col("word1") < F.col("_prefix")).join(
        words.select(F.col("word").alias("_prefix")), "_prefix", "inner"
    )
    return pairs.select("word1", F.col("_prefix").alias("word2"), F.sqrt("_acc").alias("mindist"))


def _members(lists: pa.ChunkedArray) -> tuple[pd.Index, np.ndarray]:
    """(distinct items, a row of bits for each that tells which lists have it, and an empty row at the end)."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    codes, items = pd.factorize(lists.flatten().to_pandas(), sort=True)
    inside = np.zeros((len(items) + 1, -(-len(sizes) // 64) * 64), dtype=bool)
    inside[codes, np.repeat(np.arange(len(sizes)), sizes)] = True
    return pd.Index(items), np.packbits(inside, axis=1).view(np.uint64)


def _common_sets(rows: np.ndarray, bits: np.ndarray, least: int) -> Iterator[list[int]]:
    """Every set of ``rows`` whose ``bits`` have at least ``least`` ones in common, given that each row has as many."""
    for at, row in enumerate(rows):
        yield [row]
        both = bits[at + 1 :] & bits[at]
        often = np.bitwise_count(both).sum(axis=1) >= least
        for more in _common_sets(rows[at + 1 :][often], both[often], least):
            yield [row, *more]


def frequent_sets(lists: DataFrame, least: DataFrame, group: list[str]) -> DataFrame:
    """``group + [items, freq]``: every set of items that at least ``least`` lists of its group have in common.

    ``lists`` has ``group + [id, items]`` with distinct items, ``least`` has ``group + [n, least]`` with the number of lists.
    Lists are dealt into blocks.  A set that is frequent in its group is as frequent in one of the blocks or more,
    so the sets found in blocks are all that need to be counted.  A task never holds more than a block of lists.
    """
    blocks = F.ceil(F.col("n") / LISTS).cast("int")
    dealt = stored(lists.join(least, group).select(*group, "n", "least", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), "items"))
    key = T.StructType([lists.schema[c] for c in group])
    items = lists.schema["items"].dataType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        names, bits = _members(block["items"])
        wanted = -(-block["least"][0].as_py() * len(block) // block["n"][0].as_py())
        often = np.flatnonzero(np.bitwise_count(bits).sum(axis=1) >= wanted)
        for found in itertools.batched(_common_sets(often, bits[often], wanted), SETS):
            same = [block[c].combine_chunks().take(pa.array(np.zeros(len(found), int))) for c in group]
            yield pa.RecordBatch.from_arrays([*same, pa.array([names[s].tolist() for s in found], block["items"].type)], [*group, "items"])

    sets = stored(dealt.groupBy(*group, "block").applyInArrow(search, T.StructType([*key, T.StructField("items", items)])).distinct())
    parts = sets.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / SETS).cast("int").alias("parts"))
    # Every block of lists meets every part of its group's sets.
    left = dealt.join(parts, group).select(*group, "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "items")
    right = sets.join(parts, group).join(least, group).select(
        *group, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.pmod(F.xxhash64("items"), F.col("parts")).cast("int").alias("part"), "items")

    def count(block: pa.Table, wanted: pa.Table) -> pa.Table:
        wanted = wanted.select([*group, "items"])
        if not len(block) or not len(wanted):
            return wanted.slice(0, 0).append_column("freq", pa.array([], pa.int64()))
        names, bits = _members(block["items"])
        lists = wanted["items"].combine_chunks()
        codes, ends = names.get_indexer(lists.flatten().to_pandas()), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        freq = [int(np.bitwise_count(np.bitwise_and.reduce(bits[own])).sum()) for own in np.split(codes, ends[:-1])]
        return wanted.append_column("freq", pa.array(freq, pa.int64()))

    keys = [*group, "block", "part"]
    counted = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        count, T.StructType([*key, T.StructField("items", items), T.StructField("freq", T.LongType())]))
    return counted.groupBy(*group, "items").agg(F.sum("freq").alias("freq")).join(least, group).where("freq >= least").select(*group, "items", "freq")
