"""The manifest against a plain tree in Python."""

import hashlib
import zlib

import pytest

from symseries.llm.manifest import build_manifest, check_rows, row_digest
from pyspark.sql import functions as F


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves):
    """The root, and of each leaf the siblings before and after it on every level."""
    nodes, ways = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for at, (_, covered) in enumerate(run):
                for i in covered:
                    ways[i].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1 :])))
        nodes = [(digest(*[d for d, _ in run]), [i for _, c in run for i in c]) for run in runs]
    return nodes[0][0], ways


def plain(rows):
    langs = {}
    for row in rows:
        langs.setdefault(row[2], []).append(row)
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted(langs[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))) for lang in order}
    built = {lang: plain_tree([leaf(r[:5]) for r in trees[lang]]) for lang in order}
    root, above = plain_tree([built[lang][0] for lang in order])
    found = []
    for lang, up in zip(order, above):
        subroot, ways = built[lang]
        for row, way in zip(trees[lang], ways):
            way, node = way + up, leaf([*row[:4], row[5]])
            for before, after in way:
                node = digest(before, node, after)
            found.append((row[0], leaf(row[:5]), subroot, root, digest(*[b + a for b, a in way]), node, node == root))
    return sorted(found, key=str)


COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, found string, proof string, size int, tree string"


@pytest.mark.parametrize("n", [1, 8, 9, 700])
def test_against_a_plain_tree(spark, n):
    langs = ["en", None, "", "é", "zh", "en", "en"]
    rows = [(i * 7 % 1009, "web" if i % 3 else None, langs[i % 7], i, None if i % 11 == 0 else f"Text É {i}") for i in range(n)]
    rows = [(*r, r[4] and r[4].lower() if zlib.crc32(str(r[0]).encode()) % 3 == 0 else r[4], "p", 1, "t") for r in rows]
    if n == 700:
        rows += rows[:5] + [(None, None, "lone", None, "", None, "p", 1, "t"), (None, None, "en", None, None, None, "p", 1, "t")]
    df = spark.createDataFrame(rows, COLUMNS).repartition(5)
    assert sorted(map(tuple, check_rows(df, "found").collect()), key=str) == plain(rows)


def test_empty_table_and_kept_columns(spark):
    df = spark.createDataFrame([(1, "a", "x")], "doc_id long, lang string, root string")
    assert check_rows(spark.createDataFrame([], COLUMNS), "found").count() == 0
    built = build_manifest(df.withColumn("leaf", row_digest([F.col("doc_id")])), "lang", "doc_id")
    row = built.first()
    assert built.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    assert row.leaf == row.subroot == row.root == leaf([1]) and row.proof == []
