import itertools
import tempfile

import numpy as np
import pyarrow as pa
import pytest

from symseries.operators import mining as mining_operators


def test_each_file_keeps_its_own_least_support(spark, monkeypatch):
    # Made-up lists: eight items that only 20 of 400 lists share are no sets of the large group, whatever the small one needs.
    common = [f"i{k}" for k in range(8)]
    rows = [(1, i, common if i < 20 else ["x", "y", f"z{i % 3}"]) for i in range(400)] + [(2, i, ["x", "y"] if i < 2 else [f"w{i}"]) for i in range(6)]
    lists = spark.createDataFrame(rows, "file int, id long, items array<string>")
    least = spark.createDataFrame([(1, 400, 40), (2, 6, 2)], "file int, n long, least long")
    for module_size in (mining_operators.LISTS, 64):  # in one block, and in several
        monkeypatch.setattr(mining_operators, "LISTS", module_size)
        monkeypatch.setattr(mining_operators, "SETS", module_size // 16)
        found = {(r.file, tuple(sorted(r["items"]))): r.freq for r in mining_operators.frequent_sets(lists, least, ["file"]).collect()}
        expected = {(2, s): 2 for s in [("x",), ("y",), ("x", "y")]}
        for size in (1, 2, 3):
            for s in itertools.combinations(["x", "y", "z0", "z1", "z2"], size):
                freq = sum(set(s) <= set(items) for file, _, items in rows if file == 1)
                expected |= {(1, s): freq} if freq >= 40 else {}
        assert found == expected
