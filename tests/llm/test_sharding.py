"""Shards against a plain version of the jump, and the laws that shards and slots keep."""

import random
import zlib
from collections import defaultdict

import numpy as np

from symseries.llm.sharding import assign_shards, jump_hash


def plain_jump(key, shards):
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
    return b


def test_jump_equals_the_plain_loop():
    rng = random.Random(1)
    keys = [0, 1, 2**64 - 1, *(rng.getrandbits(64) for _ in range(2000))]
    for shards in (1, 2, 40, 41, 5000):
        assert jump_hash(np.array(keys, np.uint64), shards).tolist() == [plain_jump(k, shards) for k in keys]


def test_slots_and_growth(spark):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 7), i) for i in range(3000)] + [(None, "x", 1)] * 400 + [(5, "y", 1)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, shard long").repartition(5)
    found = assign_shards(df, 40).collect()
    assert len(found) == len(rows)
    slots, shard_of_id = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        shard_of_id[r.doc_id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 40) and r.law == "key"
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(40)) and all(len(s) == 1 for s in shard_of_id.values())
    assert 20 < sum(r.grown_shard == 40 for r in found if r.doc_id is not None) < 140
    one = next(r for r in found if r.doc_id == 6)
    assert (one.size, one.text_crc32) == (16 + 12, zlib.crc32("éééééé".encode()))
    assert next(r for r in found if r.doc_id == 50).size == 16


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 40).count() == 0
