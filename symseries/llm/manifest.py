"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

Rows are the leaves of one hash tree a group (a language, say), and the groups'
roots are the leaves of a tree above them.  Every node is labelled with
the interval of leaf ranks that it covers.  Labels replace pointers:

* a node's ancestor is the node one level up whose interval contains its own.
  At a given level all intervals are equally wide, so the two meet
  in a bucket of that width, and the join is an equality join;
* a node's siblings are what its parent's interval holds beside its own.

A proof lists the siblings on the way up.  Whoever has a row, its proof and the
root can check the row without the rest of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from symseries.llm.columns import read_table, stored
from symseries.llm.ordering import in_order, ranked

#: Children of a node.
FAN = 8
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "array<struct<before:string,after:string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of some values in order: each its UTF-8 length, a colon and the value, or ``-`` for null.

    The lengths keep ``("ab", "c")`` apart from ``("a", "bc")``.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The leaves and all levels of nodes above them, written one by one.

    ``leaves`` has ``tree, size, low, high, digest``.  Nodes also have their
    ``children``.  A tree ends at the level where one node is left.
    """
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while FAN ** (len(levels) - 1) < largest:
        below, width = levels[-1], FAN ** (len(levels) - 1)
        runs = (below.where(F.col("size") > width).groupBy("tree", "size", F.expr(f"low div {width * FAN}").alias("bucket"))
                .agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children")))
        levels.append(stored(runs.select(
            "tree", "size", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"), f"{name}-{len(levels)}"))
    return levels


def with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the proofs of their ways up, followed by the ``proof`` of their tree's top in ``tops``.

    ``tops`` has one row a tree; its other columns are handed down.
    """
    handed = [c for c in tops.columns if c not in ("tree", "proof")]
    above = None
    for level in reversed(range(len(levels))):
        nodes, width = levels[level], FAN ** (level + 1)
        found = nodes.where(F.col("size") <= FAN**level).join(tops, "tree")
        if above is not None:
            parent = above.select(F.struct("tree", "low", "high", "children", "proof", *handed).alias("up"), F.expr(f"low div {width}").alias("bucket"))
            contained = ((F.col("tree") == F.col("up.tree")) & (F.expr(f"low div {width}") == F.col("bucket"))
                         & (F.col("low") >= F.col("up.low")) & (F.col("high") <= F.col("up.high")))
            siblings = F.struct(
                F.array_join(F.filter("up.children", lambda c: c["high"] < F.col("low"))["digest"], "").alias("before"),
                F.array_join(F.filter("up.children", lambda c: c["low"] > F.col("high"))["digest"], "").alias("after"))
            inner = nodes.join(parent, contained).select(
                *nodes.columns, F.concat(F.array(siblings), "up.proof").alias("proof"), *[F.col(f"up.{c}") for c in handed])
            found = inner.unionByName(found)
        above = found
    return above


def build_manifest(digests: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """``digests`` with the ``subroot`` of each row's group, the ``root`` of all, and the row's ``proof``.

    In each group, leaves ascend by ``order`` and then by digest, nulls first.
    Groups ascend by their text in UTF-8 bytes, and null is the first group.  Equal rows take
    places side by side, each with a proof of its own.  A lone leaf is its group's
    subroot, and a lone subroot is the root.  Columns already named ``subroot``,
    ``root`` or ``proof`` are replaced.
    """
    kept = [c for c in digests.columns if c.lower() not in ("subroot", "root", "proof")]
    name = F.col(group).cast("string")
    rows = digests.select(F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"), F.col(order).alias("place"),
                          F.col(digest).alias("digest"), F.struct(*kept).alias("row"))
    leaves = ranked(in_order(stored(rows, "manifest-leaves"), ["tree", "place", "digest"], "manifest-order"), "tree").drop("place")
    leaves = stored(leaves.withColumnsRenamed({"rank": "low"}).withColumn("high", F.col("low")), "manifest-ranks")
    levels = levels_above(leaves, "manifest-level")

    subroots = levels[0].where("size = 1").select("tree", "digest")
    for level in range(1, len(levels)):
        subroots = subroots.union(levels[level].where(F.col("size") <= FAN**level).select("tree", "digest"))
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    forest = ranked(in_order(subroots, ["tree", "group"], "manifest-subroots"), "tree").withColumnRenamed("rank", "low").withColumn("high", F.col("low"))
    upper = levels_above(stored(forest, "manifest-groups"), "manifest-upper")
    top = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = with_proofs(upper, top).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return with_proofs(levels, stored(tops, "manifest-tops")).select("row.*", "subroot", "root", "proof")


def proof_digest(proof: str) -> Column:
    """SHA-256 of all siblings' digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def folded(leaf: str, proof: str) -> Column:
    """The root that a leaf's digest and the siblings of its proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def check_rows(docs: DataFrame, found_text: str, columns: list[str] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check, row by row, a later copy of its texts in column ``found_text``.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    ``folded_root`` comes from the row with its found text and the proof
    of the original row.  ``verified`` tells whether it is the root.  Null values are part of a row
    and differ from empty ones.  An empty table has no root and gives no rows.
    """
    columns = columns or COLUMNS
    digests = docs.select("doc_id", "lang", row_digest([F.col(c) for c in columns]).alias("leaf"),
                          row_digest([F.col(found_text if c == "text" else c) for c in columns]).alias("found"))
    proven = build_manifest(digests, "lang", "doc_id")
    return (proven.select("doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), folded("found", "proof").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, subroot, root and proof of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return build_manifest(docs.select("doc_id", "lang", row_digest([F.col(c) for c in COLUMNS]).alias("leaf")), "lang", "doc_id")
