"""Exact nearest-neighbour joins, blocked so no task holds a whole side.

Exact k-nearest-neighbour search compares every query with every candidate
of its group.  Instead of joining sparse vectors on a shared word (which
emits every pair of documents sharing a word and still misses pairs sharing
none), both sides are cut into hash blocks of bounded size.  Each query block
meets each candidate block of the same group in one ``cogroup`` task, which
computes all distances of the block pair with NumPy and keeps only the top
``k`` per query.  A final window keeps the top ``k`` across blocks.

* shuffle volume is each vector times the number of blocks on the other side;
* memory per task is bounded by the block size, whatever the group size, so a
  group holding a third of all rows is spread over many tasks;
* pairs sharing nothing are compared too, so negative weights (hashed
  features) and empty vectors are exact.

Ties: distances are ordered by ``round(d^2, 9)``, then candidate id ascending.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Default number of documents per block (per side).  Copies of a side fall as the blocks grow; a task
#: holds about 32 MB for the distances of a pair of blocks, and as much for a slice of each side's features.
BLOCK_SIZE = 2048
#: Series per block for dense distances, and values that are compared at once.
DENSE_BLOCK_SIZE, DENSE_VALUES = 512, 1 << 22
#: Series per block for DTW, as larger blocks have nearer neighbours, which rule out more pairs; and how many get
#: their lower bounds at once, so that these stay in a processor's cache.
DTW_BLOCK_SIZE, BOUNDED = 1024, 256
#: Decimal places of squared distances when ordering neighbours.
DIST_DIGITS = 9


def _blocks(ids: DataFrame, group: list[str], id_col: str, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Block number of every id (hash of the id), and block counts per group."""
    counts = ids.groupBy(*group).agg(F.count(F.lit(1)).alias("_cnt"))
    counts = counts.select(*group, F.ceil(F.col("_cnt") / F.lit(block_size)).cast("int").alias("_nblk"))
    blocked = ids.join(counts, group, "inner").select(
        *group, id_col, F.pmod(F.xxhash64(id_col), F.col("_nblk")).cast("int").alias("_blk")
    )
    return blocked, counts


def _sparse_side(ids: DataFrame, vecs: DataFrame, group: list[str], id_col: str, feature: str, value: str,
                 block_size: int):
    """Rows ``group, id, block, features, values``, one for each document, with 64-bit hashes of its features."""
    blocked, counts = _blocks(ids, group, id_col, block_size)
    entry = F.struct(F.xxhash64(F.col(feature).cast("string")).alias("f"), F.col(value).cast("double").alias("v"))
    v = vecs.where(F.col(feature).isNotNull()).groupBy(*group, id_col).agg(F.collect_list(entry).alias("_e"))
    rows = blocked.join(v, group + [id_col], "left").select(
        *blocked.columns, F.coalesce("_e.f", F.array().cast("array<long>")).alias("_f"), F.coalesce("_e.v", F.array().cast("array<double>")).alias("_v"))
    return rows, counts


def knn_sparse(query_ids: DataFrame, query_vecs: DataFrame, cand_ids: DataFrame, cand_vecs: DataFrame,
               group: list[str], k: int, *, query_id: str = "query_id", cand_id: str = "neighbor_id",
               feature: str = "word", value: str = "weight", unit_norm: bool = True,
               exclude_self: bool = False, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Exact ``k`` nearest candidates of every query, per group, by Euclidean distance.

    ``*_ids`` list every document (also those without features); ``*_vecs``
    hold sparse entries ``group + [id, feature, value]``.  With ``unit_norm``
    each non-empty vector counts as length 1 and an empty one as 0, so
    ``d^2 = |q|^2 + |t|^2 - 2 q.t``; otherwise norms are computed.
    ``exclude_self`` drops pairs with equal ids.  Returns
    ``group + [query_id, neighbor_id, distance, rank]``.
    """
    q_ids = query_ids.select(*group, F.col(query_id).alias("_id")).distinct()
    c_ids = cand_ids.select(*group, F.col(cand_id).alias("_id")).distinct()
    q_vecs = query_vecs.select(*group, F.col(query_id).alias("_id"), feature, value)
    c_vecs = cand_vecs.select(*group, F.col(cand_id).alias("_id"), feature, value)
    q_rows, q_counts = _sparse_side(q_ids, q_vecs, group, "_id", feature, value, block_size)
    c_rows, c_counts = _sparse_side(c_ids, c_vecs, group, "_id", feature, value, block_size)

    # Each query block meets every candidate block of its group, and vice versa.
    q_rep = q_rows.join(c_counts.withColumnRenamed("_nblk", "_ncb"), group, "inner").select(
        *group, F.col("_blk").alias("_qb"), F.explode(F.sequence(F.lit(0), F.col("_ncb") - 1)).alias("_cb"),
        "_id", "_f", "_v",
    )
    c_rep = c_rows.join(q_counts.withColumnRenamed("_nblk", "_nqb"), group, "inner").select(
        *group, F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1)).alias("_qb"), F.col("_blk").alias("_cb"),
        "_id", "_f", "_v",
    )

    schema = T.StructType([
        T.StructField("_qid", T.LongType()), T.StructField("_cid", T.LongType()),
        T.StructField("_d2", T.DoubleType()),
    ])

    def block_pair(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or cdf.empty:
            return pd.DataFrame({"_qid": [], "_cid": [], "_d2": []})
        return _block_topk(qdf, cdf, k, unit_norm, exclude_self)

    keys = group + ["_qb", "_cb"]
    q_rep, c_rep = _fresh(q_rep), _fresh(c_rep)
    pairs = (
        q_rep.groupBy(*keys)
        .cogroup(c_rep.groupBy(*keys))
        .applyInPandas(lambda a, b: _with_keys(a, b, block_pair, keys), _out_schema(q_rep, keys, schema))
    )
    order = Window.partitionBy(*group, "_qid").orderBy(F.round("_d2", DIST_DIGITS), "_cid")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            *group,
            F.col("_qid").alias(query_id),
            F.col("_cid").alias(cand_id),
            F.sqrt(F.greatest(F.lit(0.0), F.col("_d2"))).alias("distance"),
            F.col("rank").cast("int"),
        )
    )


def _fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column so two sides derived from one input do not share attribute ids."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _out_schema(df: DataFrame, keys: list[str], extra: T.StructType) -> T.StructType:
    fields = [df.schema[c] for c in keys if not c.startswith("_")]
    return T.StructType(fields + list(extra.fields))


def _with_keys(a: pd.DataFrame, b: pd.DataFrame, fn, keys: list[str]) -> pd.DataFrame:
    res = fn(a, b)
    src = a if not a.empty else b
    for c in [c for c in keys if not c.startswith("_")][::-1]:
        res.insert(0, c, src[c].iloc[0] if not src.empty else None)
    return res


def _entries(docs: pd.DataFrame) -> tuple[np.ndarray, pd.DataFrame]:
    """(ids in order, ``_id, _f, _v`` of every feature of every document)."""
    ids = docs["_id"].to_numpy(dtype=np.int64)
    return np.unique(ids), pd.DataFrame({
        "_id": np.repeat(ids, docs["_f"].map(len)), "_f": np.concatenate([np.empty(0, np.int64), *docs["_f"]]), "_v": np.concatenate([np.empty(0), *docs["_v"]])})


def _block_topk(qdf: pd.DataFrame, cdf: pd.DataFrame, k: int, unit_norm: bool, exclude_self: bool) -> pd.DataFrame:
    qids, qe = _entries(qdf)
    cids, ce = _entries(cdf)
    qpos = pd.Series(np.arange(len(qids)), index=qids)
    cpos = pd.Series(np.arange(len(cids)), index=cids)
    dots = _dot_products(qe, ce, qpos, cpos)
    qn = _norms(qe, qpos, len(qids), unit_norm)
    cn = _norms(ce, cpos, len(cids), unit_norm)
    d2 = qn[:, None] + cn[None, :] - 2.0 * dots
    return _topk_frame(d2, qids, cids, k, exclude_self)


def _dot_products(qe: pd.DataFrame, ce: pd.DataFrame, qpos: pd.Series, cpos: pd.Series) -> np.ndarray:
    """Products of all pairs, as matrix products over slices of the features that both sides have."""
    dots = np.zeros((len(qpos), len(cpos)))
    codes, names = pd.factorize(pd.concat([qe["_f"], ce["_f"]], ignore_index=True))
    sides = []
    for entries, pos, own in ((qe, qpos, codes[: len(qe)]), (ce, cpos, codes[len(qe):])):
        sides.append((pos.reindex(entries["_id"].to_numpy()).to_numpy(), own, entries["_v"].to_numpy(dtype=float), len(pos)))
    common = np.intersect1d(sides[0][1], sides[1][1])
    column = np.full(len(names), -1)
    column[common] = np.arange(len(common))
    for start in range(0, len(common), BLOCK_SIZE):
        width = min(BLOCK_SIZE, len(common) - start)
        dense = []
        for rows, own, values, n in sides:
            at = column[own] - start
            inside = (at >= 0) & (at < width)
            dense.append(np.bincount(rows[inside] * width + at[inside], values[inside], n * width).reshape(n, width))
        dots += dense[0] @ dense[1].T
    return dots


def _norms(entries: pd.DataFrame, pos: pd.Series, n: int, unit_norm: bool) -> np.ndarray:
    out = np.zeros(n)
    if entries.empty:
        return out
    idx = pos[entries["_id"].to_numpy()].to_numpy()
    if unit_norm:
        out[idx] = 1.0
    else:
        v = entries["_v"].to_numpy(dtype=float)
        np.add.at(out, idx, v * v)
    return out


def _topk_frame(d2: np.ndarray, qids: np.ndarray, cids: np.ndarray, k: int, exclude_self: bool) -> pd.DataFrame:
    """Top ``k`` per row of a distance matrix whose columns are sorted by id (stable ties)."""
    key = np.round(d2, DIST_DIGITS)
    if exclude_self:
        same = qids[:, None] == cids[None, :]
        key = np.where(same, np.inf, key)
    kk = min(k, len(cids))
    order = key.argmin(axis=1)[:, None] if kk == 1 else np.argsort(key, axis=1, kind="stable")[:, :kk]
    rows = np.repeat(np.arange(len(qids)), kk)
    cols = order.reshape(-1)
    keep = np.isfinite(key[rows, cols])
    return pd.DataFrame({
        "_qid": qids[rows][keep],
        "_cid": cids[cols][keep],
        "_d2": d2[rows, cols][keep],
    })


def knn_dense(queries: DataFrame, cands: DataFrame, group: list[str], k: int, *, query_id: str = "query_id",
              cand_id: str = "neighbor_id", values: str = "values", metric: str = "euclidean", band: int = 10,
              block_size: int = DENSE_BLOCK_SIZE) -> DataFrame:
    """Exact ``k`` nearest candidates of dense series per group, blocked as :func:`knn_sparse`.

    ``metric`` is ``"euclidean"`` (equal lengths only; put the length in
    ``group``) or ``"dtw"`` (banded dynamic time warping; pairs whose lengths
    differ by more than ``band`` are not candidates).  Returns
    ``group + [query_id, neighbor_id, distance, rank]``.
    """
    block_size = block_size or (DTW_BLOCK_SIZE if metric == "dtw" else DENSE_BLOCK_SIZE)
    q_ids = queries.select(*group, F.col(query_id).alias("_id"), F.col(values).alias("_x"))
    c_ids = cands.select(*group, F.col(cand_id).alias("_id"), F.col(values).alias("_x"))
    qb, q_counts = _blocks(q_ids.select(*group, "_id"), group, "_id", block_size)
    cb, c_counts = _blocks(c_ids.select(*group, "_id"), group, "_id", block_size)
    q_rows = qb.join(q_ids, group + ["_id"])
    c_rows = cb.join(c_ids, group + ["_id"])
    q_rep = q_rows.join(c_counts.withColumnRenamed("_nblk", "_ncb"), group).select(
        *group, F.col("_blk").alias("_qb"), F.explode(F.sequence(F.lit(0), F.col("_ncb") - 1)).alias("_cb"),
        "_id", "_x",
    )
    c_rep = c_rows.join(q_counts.withColumnRenamed("_nblk", "_nqb"), group).select(
        *group, F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1)).alias("_qb"), F.col("_blk").alias("_cb"),
        "_id", "_x",
    )
    schema = T.StructType([
        T.StructField("_qid", T.LongType()), T.StructField("_cid", T.LongType()),
        T.StructField("_d2", T.DoubleType()),
    ])

    def block_pair(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or cdf.empty:
            return pd.DataFrame({"_qid": [], "_cid": [], "_d2": []})
        qdf = qdf.sort_values("_id")
        cdf = cdf.sort_values("_id")
        qids = qdf["_id"].to_numpy(dtype=np.int64)
        cids = cdf["_id"].to_numpy(dtype=np.int64)
        if metric == "euclidean":
            x = np.vstack([np.asarray(v, dtype=float) for v in qdf["_x"]])
            y = np.vstack([np.asarray(v, dtype=float) for v in cdf["_x"]])
            d2 = nearest_euclidean(x, y, k)
        else:
            d2, _ = nearest_dtw([np.asarray(v, dtype=float) for v in qdf["_x"]],
                                [np.asarray(v, dtype=float) for v in cdf["_x"]], band, k)
        return _topk_frame(d2, qids, cids, k, False)

    keys = group + ["_qb", "_cb"]
    q_rep, c_rep = _fresh(q_rep), _fresh(c_rep)
    pairs = (
        q_rep.groupBy(*keys)
        .cogroup(c_rep.groupBy(*keys))
        .applyInPandas(lambda a, b: _with_keys(a, b, block_pair, keys), _out_schema(q_rep, keys, schema))
    )
    order = Window.partitionBy(*group, "_qid").orderBy(F.round("_d2", DIST_DIGITS), "_cid")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*group, F.col("_qid").alias(query_id), F.col("_cid").alias(cand_id),
                F.sqrt(F.greatest(F.lit(0.0), F.col("_d2"))).alias("distance"), F.col("rank").cast("int"))
    )


def nearest_euclidean(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    """Squared distances of every pair that can be among the ``k`` nearest of its row of ``x``, ``inf`` for others.

    A matrix product finds them up to its rounding error.  Only the pairs that are left get their exact distance.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        own, other = (x * x).sum(axis=1)[:, None], (y * y).sum(axis=1)
        rough = own + other - 2 * (x @ y.T)
        kth = np.partition(rough, min(k, len(y)) - 1, axis=1)[:, min(k, len(y)) - 1, None]
        slack = 4 * (x.shape[1] + 4) * np.finfo(float).eps * (own + other.max()) + 2 * 10.0**-DIST_DIGITS
        rows, columns = np.nonzero(~(rough > kth + slack))  # one that overflows stays
        exact, step = np.full(rough.shape, np.inf), max(1, DENSE_VALUES // x.shape[1])
        for i in range(0, len(rows), step):
            r, c = rows[i : i + step], columns[i : i + step]
            exact[r, c] = ((x[r] - y[c]) ** 2).sum(axis=1)
    return exact


def _padded(series: list[np.ndarray], length: int) -> np.ndarray:
    out = np.full((len(series), length), np.nan)
    for row, values in enumerate(series):
        out[row, : len(values)] = values
    return out


def envelopes(series: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest value at most ``band`` places from each position of every row (filled up with NaN)."""
    low, high, length = np.full(series.shape, np.inf), np.full(series.shape, -np.inf), series.shape[1]
    for step in range(-min(band, length - 1), min(band, length - 1) + 1):
        here, there = slice(max(0, -step), length - max(0, step)), slice(max(0, step), length - max(0, -step))
        np.fmin(low[:, here], series[:, there], out=low[:, here])
        np.fmax(high[:, here], series[:, there], out=high[:, here])
    return low, high


def dtw_bounds(x: np.ndarray, first: np.ndarray, last: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Lower bounds of the squared DTW cost between ``x`` and series with these ends and envelopes.

    Both ends are aligned with each other.  Every other point of ``x`` is aligned with a point at most
    a band away, so it costs at least its distance from the range of those points (Keogh's envelope).
    """
    n = len(x)
    if n == 1:
        return np.maximum((x[0] - first) ** 2, (x[0] - last) ** 2)
    inner = x[1:-1]
    outside = np.maximum(low[:, 1 : n - 1] - inner, inner - high[:, 1 : n - 1])
    np.maximum(outside, 0.0, out=outside)
    return np.einsum("ij,ij->i", outside, outside) + (x[0] - first) ** 2 + (x[-1] - last) ** 2


def dtw_costs(xs: np.ndarray, ys: np.ndarray, nx: np.ndarray, ny: np.ndarray, band: int, limits: np.ndarray) -> np.ndarray:
    """Squared banded DTW cost of row pairs, ``inf`` once a pair must cost more than its limit.

    ``D(i, j) = (x_i - y_j)^2 + min(D(i-1, j), D(i, j-1), D(i-1, j-1))`` for
    ``|i - j| <= band``, row by row and for all pairs at once.
    """
    result, alive = np.full(len(xs), np.inf), np.arange(len(xs))
    x, y, length = xs.T.copy(), ys.T.copy(), ys.shape[1]
    previous = np.full((length, len(alive)), np.inf)
    for i in range(int(nx.max(initial=0))):
        current = np.full((length, len(alive)), np.inf)
        for j in range(max(0, i - band), min(length, i + band + 1)):
            best = previous[j] if i else np.full(len(alive), 0.0 if j == 0 else np.inf)
            if j:
                best = np.minimum(best, current[j - 1])
                best = np.minimum(best, previous[j - 1]) if i else best
            cost = (x[i] - y[j]) ** 2 + best
            current[j] = np.where(np.isnan(cost), np.inf, cost)
        done = nx[alive] == i + 1
        result[alive[done]] = current[ny[alive[done]] - 1, np.flatnonzero(done)]
        going = ~done & (current.min(axis=0) <= limits[alive])
        if going.sum() < 0.8 * len(alive):  # copying costs time, so a few given up go on
            alive, x, y, current = alive[going], x[:, going], y[:, going], current[:, going]
        previous = current
    return result


def nearest_dtw(xs: list[np.ndarray], ys: list[np.ndarray], band: int, k: int) -> tuple[np.ndarray, int]:
    """Squared costs of every pair that can be among the ``k`` cheapest of its ``x``, ``inf`` for others; and their number.

    Candidates are visited by rising lower bound, a few more each time, until the bound
    of the next one exceeds the ``k``-th cost found.  Pairs whose lengths differ by more than ``band`` are left out.
    """
    costs, computed = np.full((len(xs), len(ys)), np.inf), 0
    if not xs or not ys:
        return costs, computed
    length = max(map(len, [*xs, *ys]))
    x, y = _padded(xs, length), _padded(ys, length)
    nx, ny = np.array([*map(len, xs)]), np.array([*map(len, ys)])
    bounds = np.full(costs.shape, np.inf)
    # By length, so that the candidates of a length lie side by side and each envelope is found once.
    by_size = np.argsort(ny, kind="stable")
    sizes, sorted_y = ny[by_size], y[by_size]
    first, last = sorted_y[:, 0], sorted_y[np.arange(len(ys)), sizes - 1]
    low, high = envelopes(sorted_y, band)
    for i, values in enumerate(xs):
        end = np.searchsorted(sizes, nx[i] + band, side="right") if nx[i] else 0
        for start in range(np.searchsorted(sizes, max(1, nx[i] - band)), end, BOUNDED):
            fits = slice(start, min(start + BOUNDED, end))
            bounds[i, by_size[fits]] = dtw_bounds(values, first[fits], last[fits], low[fits], high[fits])
    order, start, count = np.argsort(bounds, axis=1, kind="stable"), 0, k
    while start < len(ys):
        kth = np.partition(costs, min(k, len(ys)) - 1, axis=1)[:, min(k, len(ys)) - 1] * (1 + 1e-9) + 10.0**-DIST_DIGITS
        chosen = order[:, start : start + count]
        next_bounds = np.take_along_axis(bounds, chosen, axis=1)
        rows, places = np.nonzero((next_bounds <= kth[:, None]) & np.isfinite(next_bounds))
        if not len(rows):
            break
        columns = chosen[rows, places]
        costs[rows, columns] = dtw_costs(x[rows], y[columns], nx[rows], ny[columns], band, kth[rows])
        start, count, computed = start + count, 2 * count, computed + len(rows)
    return costs, computed
