"""Approximate neighbours: recall against the exact search, on made-up vectors with and without near pairs."""

import random

import numpy as np

from symseries.operators import hashing
from symseries.operators.neighbors import knn_sparse


def _unit(rng, words):
    weights = {w: rng.random() + 0.1 for w in words}
    norm = sum(v * v for v in weights.values()) ** 0.5
    return {w: v / norm for w, v in weights.items()}


def _frames(spark, docs, id_col):
    ids = spark.createDataFrame([(g, i) for g, i, _ in docs], f"g string, {id_col} long")
    vecs = spark.createDataFrame([(g, i, w, v) for g, i, ws in docs for w, v in ws.items()], f"g string, {id_col} long, word string, weight double")
    return ids, vecs


def test_recall_and_true_distances(spark):
    rng = random.Random(4)
    queries, cands = [], []
    for i in range(400):  # near pairs: a query has most words of its candidate
        words = rng.sample(range(5000), 30)
        cands.append(("near", i, _unit(rng, words)))
        queries.append(("near", i, {**cands[-1][2]} if i % 9 == 0 else _unit(rng, [*words[:27], *rng.sample(range(5000), 3)])))
    for i in range(60):  # no near pairs
        cands.append(("far", i, _unit(rng, rng.sample(range(60), 20))))
        queries.append(("far", i, _unit(rng, rng.sample(range(60), 20))))
    cands += [("blank", 5, {}), ("blank", 3, {}), ("blank", 9, {1: 1.0})]
    queries += [("blank", 1, {}), ("blank", 2, {7: 1.0}), ("blank", 4, {1: 1.0}), ("near", 999, {}), ("near", 1000, {999999: 1.0})]
    args = *_frames(spark, queries, "query_id"), *_frames(spark, cands, "neighbor_id")
    found = {(r.g, r.query_id): (r.neighbor_id, r.distance) for r in hashing.nearest_by_bands(*args, ["g"]).collect()}
    exact = {(r.g, r.query_id): (r.neighbor_id, r.distance) for r in knn_sparse(*args, ["g"], 1).collect()}
    assert found.keys() == exact.keys() and len(found) == len(queries)
    for group in ("near", "far", "blank"):
        mine = [k for k in found if k[0] == group]
        assert np.mean([found[k][1] <= exact[k][1] + 1e-6 for k in mine]) >= 0.9
    vectors = {(g, i): v for g, i, v in cands}
    for g, i, v in queries:
        neighbor, distance = found[g, i]
        other = vectors[g, neighbor]
        assert abs(distance - sum((v.get(w, 0) - other.get(w, 0)) ** 2 for w in {*v, *other}) ** 0.5) < 1e-6


def test_near_pairs_get_wide_bands(spark):
    rng = random.Random(5)
    docs = [("g", i, _unit(rng, rng.sample(range(5000), 30))) for i in range(300)]
    (_, q_vecs), (_, c_vecs) = _frames(spark, docs, "query_id"), _frames(spark, docs, "neighbor_id")
    queries, cands = hashing.signatures(q_vecs, c_vecs, ["g"], "word", "weight")
    same = spark.createDataFrame([("g", i, i) for i in range(300)], "g string, query_id long, neighbor_id long")
    other = spark.createDataFrame([("g", i, (i + 1) % 300) for i in range(300)], "g string, query_id long, neighbor_id long")
    assert hashing.choose_bands(queries, cands, same, ["g"]).first().bits == 16
    assert hashing.choose_bands(queries, cands, other, ["g"]).first().bits == 0
