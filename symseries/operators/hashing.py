"""Approximate nearest neighbours of sparse vectors by random hyperplanes.

A plane through the middle of a group's candidates splits them into two
halves, and near vectors mostly lie on the same side.  ``PLANES`` sides make a
signature.  It is cut into bands, and only vectors that agree on a whole
band are compared, exactly, by :func:`symseries.operators.neighbors.knn_sparse`.

Wide bands compare few pairs and miss more neighbours.  How many depends on the data, so the
width is measured: up to ``TRIAL_QUERIES`` queries of each group are answered
exactly, and the widest band that finds ``MIN_RECALL`` of their neighbours is
used for the group.  Where no width does, as in groups without near pairs, all pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .neighbors import DIST_DIGITS, knn_sparse

PLANES = 64
#: Bits of a band, widest first.  Narrower ones would compare as many pairs as there are.
BAND_BITS = [16, 12, 8, 6]
#: Queries of a group that are answered exactly to choose its bands, and the share of neighbours to find.
TRIAL_QUERIES, MIN_RECALL = 500, 0.95


def _projections(vecs: DataFrame, keys: list[str], feature: str, value: str) -> DataFrame:
    """``keys + [p0, p1, ...]``: each vector's product with planes whose entries are the bits of a feature's hash, as 1 or -1."""
    sides = [F.sum(F.when(F.shiftright("_h", j).bitwiseAND(F.lit(1)) == 1, F.col(value)).otherwise(-F.col(value))).alias(f"p{j}") for j in range(PLANES)]
    return vecs.withColumn("_h", F.xxhash64(F.col(feature).cast("string"))).groupBy(*keys).agg(*sides)


def signatures(query_vecs: DataFrame, cand_vecs: DataFrame, group: list[str], feature: str, value: str) -> tuple[DataFrame, DataFrame]:
    """``group + [id, signature]`` of all vectors with features; the candidates' means are on neither side of a plane."""
    cands = cut_lineage(_projections(cand_vecs, [*group, "neighbor_id"], feature, value))
    middle = cands.groupBy(*group).agg(*[F.avg(f"p{j}").alias(f"m{j}") for j in range(PLANES)])

    def signed(projected: DataFrame, id_col: str) -> DataFrame:
        bits = [F.shiftleft((F.col(f"p{j}") > F.col(f"m{j}")).cast("long"), j) for j in range(PLANES)]
        total = bits[0]
        for bit in bits[1:]:
            total = total.bitwiseOR(bit)
        return projected.join(middle, group).select(*group, id_col, total.alias("signature"))

    return signed(_projections(query_vecs, [*group, "query_id"], feature, value), "query_id"), signed(cands, "neighbor_id")


def _bands(signature: str, bits: int) -> F.Column:
    """The bands of a signature, each with its place above its value."""
    return F.array(*[F.shiftrightunsigned(signature, i * bits).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(i << bits) for i in range(PLANES // bits)])


def _in_bands(signed: DataFrame, widths: DataFrame, group: list[str], id_col: str) -> DataFrame:
    """``group + [id, bits, band]``; a width of 0 has one band for all."""
    bands = F.array(F.lit(0).cast("long"))
    for bits in BAND_BITS:
        bands = F.when(F.col("bits") == bits, _bands("signature", bits)).otherwise(bands)
    return signed.join(widths, group).select(*group, id_col, "bits", F.explode(bands).alias("band"))


def choose_bands(queries: DataFrame, cands: DataFrame, exact: DataFrame, group: list[str]) -> DataFrame:
    """``group + [bits]``: the widest bands that hold ``MIN_RECALL`` of the pairs in ``exact`` together, or 0."""
    pairs = exact.join(queries.withColumnRenamed("signature", "_q"), [*group, "query_id"]).join(
        cands.withColumnRenamed("signature", "_c"), [*group, "neighbor_id"])
    found = {bits: F.avg(F.arrays_overlap(_bands("_q", bits), _bands("_c", bits)).cast("double")) for bits in BAND_BITS}
    shares = pairs.groupBy(*group).agg(*[share.alias(f"share{bits}") for bits, share in found.items()])
    chosen = F.lit(0)
    for bits in reversed(BAND_BITS):
        chosen = F.when(F.col(f"share{bits}") >= MIN_RECALL, bits).otherwise(chosen)
    return shares.select(*group, chosen.alias("bits"))


def nearest_by_bands(query_ids: DataFrame, query_vecs: DataFrame, cand_ids: DataFrame, cand_vecs: DataFrame, group: list[str],
                     feature: str = "word", value: str = "weight") -> DataFrame:
    """One near candidate of every query with the true distance: ``group + [query_id, neighbor_id, distance]``.

    Arguments are those of ``knn_sparse``, with vectors of length 1.  A candidate without features is at
    distance 1 from every vector (0 from another empty one), so the first of them is
    an answer for all queries, and only nearer ones must be found in bands.
    """
    query_vecs, cand_vecs = cut_lineage(query_vecs), cut_lineage(cand_vecs)
    queries, cands = signatures(query_vecs, cand_vecs, group, feature, value)
    queries, cands = cut_lineage(queries), cut_lineage(cands)
    blank = cand_ids.join(cands, [*group, "neighbor_id"], "left_anti").groupBy(*group).agg(F.min("neighbor_id").alias("neighbor_id"))
    answers = query_ids.select(*group, "query_id").distinct().join(blank, group).join(queries, [*group, "query_id"], "left").select(
        *group, "query_id", "neighbor_id", F.when(F.col("signature").isNull(), 0.0).otherwise(1.0).alias("distance"))

    trial_order = Window.partitionBy(*group, F.pmod(F.xxhash64("query_id"), F.lit(64))).orderBy(F.xxhash64("query_id", F.lit(1)))
    trial = queries.withColumn("_n", F.row_number().over(trial_order)).where(F.col("_n") <= -(-TRIAL_QUERIES // 64)).select(*group, "query_id")
    exact = knn_sparse(trial, query_vecs.join(trial, [*group, "query_id"], "left_semi"), cands.select(*group, "neighbor_id"), cand_vecs, group, 1,
                       feature=feature, value=value)
    exact = exact.join(blank.select(*group, F.lit(1.0).alias("_blank")), group, "left").where(F.col("_blank").isNull() | (F.col("distance") < 1))
    widths = choose_bands(queries, cands, exact, group)
    # Where an empty candidate is nearest to every trial query, the widest bands will do.
    widths = cut_lineage(queries.select(*group).distinct().join(widths, group, "left").select(*group, F.coalesce("bits", F.lit(BAND_BITS[0])).alias("bits")))

    keys = [*group, "bits", "band"]
    near_q, near_c = _in_bands(queries, widths, group, "query_id"), _in_bands(cands, widths, group, "neighbor_id")
    near = knn_sparse(near_q, near_q.join(query_vecs, [*group, "query_id"]), near_c, near_c.join(cand_vecs, [*group, "neighbor_id"]), keys, 1,
                      feature=feature, value=value)
    answers = cut_lineage(answers.unionByName(near.select(*answers.columns)))
    alone_ids = query_ids.select(*group, "query_id").distinct().join(answers, [*group, "query_id"], "left_anti")
    alone = knn_sparse(alone_ids, query_vecs.join(alone_ids, [*group, "query_id"], "left_semi"), cand_ids, cand_vecs, group, 1, feature=feature, value=value)
    best = F.min_by(F.struct("neighbor_id", "distance"), F.struct(F.round(F.col("distance") ** 2, DIST_DIGITS), "neighbor_id"))
    return answers.unionByName(alone.select(*answers.columns)).groupBy(*group, "query_id").agg(best.alias("_b")).select(*group, "query_id", "_b.*")
