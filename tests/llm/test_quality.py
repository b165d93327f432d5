"""Quality rules: exact counts, and outliers among ordinary documents."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

import numpy as np

from symseries.llm.quality import FLOOR, GROUP, HALF_TO_ALL, VECTOR, judge, keep_good, ordinary_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def made_up(rng, n, marks=""):
    """A text of made-up words, with ``marks`` after each of them."""
    words = ["".join(rng.choices("aeinorstu", k=rng.randint(2, 9))) + marks for _ in range(n)]
    return " ".join(w.capitalize() if i % 9 == 0 else w for i, w in enumerate(words)) + "."


def test_counts_and_outliers(spark):
    rng = random.Random(5)
    rows = [(i, made_up(rng, rng.randint(60, 400)), "en", f"s{i % 3 if i % 2 else 0}") for i in range(400)]
    rows += [(1000 + i, made_up(rng, 100, "###"), "en", "s0") for i in range(60)]
    rows += [(2000, made_up(rng, 100), None, None), (2001, made_up(rng, 100), "en", None), (2002, None, "en", "s0"), (2003, "", None, "s0"),
             (2004, "a b c d a b c a b c a b", "en", "s1"), (2005, "x " * 5000, "en", "s1"), (2006, "\n \nA\nA\n\x1cA\nA \n", "en", "s1"),
             (None, made_up(rng, 30_000), "en", "s1"), (3, rows[3][1], "en", "s1")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, far int").repartition(5)
    found = judge(df).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        assert tuple(r[1:7]) == plain_counts(texts[r.doc_id])
        assert r.kept == (not r.base_failed and not 1000 <= (r.doc_id or 0) < 1060)
    kept = keep_good(df)
    assert kept.columns == df.columns and kept.count() == sum(r.kept for r in found)


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert judge(df).count() == 0 and keep_good(df).count() == 0
    df = spark.createDataFrame([(1, "few words", "en", "a")], df.schema)
    assert [(r.base_failed, r.kept) for r in judge(df).collect()] == [(True, False)]


def test_labelled_documents(spark, data_root):
    """Nearly all documents labelled good stay and nearly all others go, apart from those that the limits reject."""
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{data_root}/sf0.01/labels.parquet").to_pylist()}
    judged = [r for r in judge(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")).collect() if not r.base_failed]
    for quality in (0, 1):
        kept = [r.kept for r in judged if labels.get(r.doc_id) == quality]
        assert len(kept) > 20 and abs(sum(kept) / len(kept) - quality) < 0.02


def plain_mcd(rows, rng):
    """The smallest log determinant over many random starts, each followed until it settles."""
    best = np.inf
    for _ in range(60):
        half = rows[rng.choice(len(rows), 6, replace=False)]
        last = np.inf
        while True:
            mean = half.mean(axis=0)
            cov = HALF_TO_ALL * np.cov(half.T, bias=True) + np.diag(np.square(FLOOR))
            det = np.linalg.slogdet(cov)[1]
            if len(half) > 6:  # the few rows of the start don't count
                if det >= last - 1e-9:
                    break
                last = det
            far = np.einsum("ij,jk,ik->i", rows - mean, np.linalg.inv(cov), rows - mean)
            half = rows[np.argsort(far)[: len(rows) // 2]]
        best = min(best, last)
    return best


def test_estimates_reach_the_smallest_determinant(spark):
    rng = np.random.default_rng(6)
    mix = np.array([[1, 0.5, 0, 0], [0, 1, 0.3, 0], [0, 0, 1, -0.6], [0, 0, 0, 1]])
    groups = {"a": rng.standard_normal((6000, 4)) @ mix, "b": np.vstack([rng.standard_normal((6000, 4)) @ mix.T, rng.standard_normal((3000, 4)) * 0.3 + 9])}
    rows = [("en", g, *map(float, row)) for g, m in groups.items() for row in m]
    found = ordinary_documents(spark.createDataFrame(rows, [*GROUP, *VECTOR])).collect()
    assert len(found) == 2
    for r in found:
        assert abs(r.log_det - plain_mcd(groups[r[GROUP[1]]], rng)) < 0.1
        assert abs(np.array([r.m_0, r.m_1, r.m_2, r.m_3])).max() < 0.2
