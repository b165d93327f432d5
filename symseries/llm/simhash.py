"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits.  Cut into six blocks, two fingerprints that differ in
at most three bits agree in at least three whole blocks.  Each fingerprint is
therefore listed under the twenty choices of three blocks, and only those
listed together are compared by their Hamming distance.

A list of up to ``LISTED`` fingerprints is compared in one call.  Larger lists
are dealt out anew by the same principle: the bits that may still differ are cut
into pieces of at most four bits, and lists that agree in all but three pieces
cannot hold more than 4,096 fingerprints.  From each list come only enough links
to connect what is connected in it, never all pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from symseries.llm.columns import read_table, stored
from symseries.llm.components import connected_components

BITS = 64
BLOCKS = 6
LISTED = 4096
#: Hashes whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 if it has no word.

    Words are split at ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle has one shingle of all its words.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes know ASCII only, as is wanted
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(42)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, COUNTED):
        bits = np.unpackbits(hashes[i : i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def agreeing_masks(bits: list[int], pieces: int, distance: int) -> list[int]:
    """Masks of what must agree: all 64 bits, except each choice of ``distance`` out of ``pieces`` pieces of ``bits``."""
    cut = [sum(1 << b for b in piece) for piece in np.array_split(bits, pieces)]
    return [_signed((1 << BITS) - 1 - sum(free)) for free in combinations([int(c) for c in cut], distance)]


def tree_links(found: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect exactly the fingerprints which steps of at most ``distance`` bits connect."""
    if len(found) == 2:
        a, b = int(found[0]), int(found[1])
        return [(a, b)] if ((a ^ b) & ((1 << BITS) - 1)).bit_count() <= distance else []
    links, rest = [], found
    while len(rest) > 1:
        first, rest = int(rest[0]), rest[1:]
        reached = [first]
        while reached and len(rest):
            near = np.bitwise_count((rest ^ np.int64(reached.pop())).view(np.uint64)) <= distance
            if near.any():
                members = rest[near].tolist()
                links += [(first, x) for x in members]
                reached += members
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints ``print`` that differ in at most ``distance`` bits.

    Two fingerprints are connected by links if and only if steps of at most
    ``distance`` bits lead from one to the other.
    """
    if not 1 <= distance < BLOCKS:
        raise ValueError(f"the distance must be from 1 to {BLOCKS - 1}")

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def connect(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in tree_links(np.asarray(x, np.int64), distance)] for x in lists])

    def links(lists: DataFrame) -> DataFrame:
        return lists.where(F.size("members") > 1).select(F.explode(connect("members")).alias("link")).select("link.a", "link.b")

    masks = agreeing_masks(list(range(BITS)), BLOCKS, distance)
    under = F.explode(F.array(*[F.struct(F.lit(m).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for m in masks]))
    listed = prints.select("print", under.alias("at")).select("print", "at.mask", "at.key")
    sizes = listed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("listed")).where("listed > 1")
    listed = listed.join(sizes, ["mask", "key"])
    small = listed.where(F.col("listed") <= LISTED).groupBy("mask", "key").agg(F.collect_list("print").alias("members"))

    finer = []
    for m in masks:
        free = [b for b in range(BITS) if not m >> b & 1]
        for fine in agreeing_masks(free, -(-len(free) // 4), distance):
            finer.append((m, fine))
    finer = prints.sparkSession.createDataFrame(finer, "mask long, fine long")  # a fixed table of some thousand rows
    large = (listed.where(F.col("listed") > LISTED).join(F.broadcast(finer), "mask")
             .groupBy("fine", F.col("print").bitwiseAND(F.col("fine")).alias("key")).agg(F.collect_set("print").alias("members")))
    return links(small).union(links(large))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``distance`` bits
    reach, the row itself included.  Null and empty texts have fingerprint
    zero and are linked like any other.  Null ids never are the smallest; the
    component is null where no row has an id.  Repeated rows stay.  Other
    columns are ignored, whatever their names.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    rows = stored(docs.select(F.col(id_col).alias("doc_id"), prints_of(F.col(text_col)).alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(near_links(prints.select("print"), distance)).withColumnRenamed("node", "print")
    rooted = prints.join(linked, "print", "left").withColumn("root", F.coalesce("component", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return rows.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller id.

    Near duplicates may be linked through others.  Rows with the same id are
    one document, and rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    gone = found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
