import math

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from symseries.config import SaxConfig, cut_points, level_values, overlap
from symseries.functions import sax
from symseries.operators import encode

# Worked examples: window values, N, A, expected PAA and word.
EXAMPLES = [
    ([1, 2, 3, 4, 5, 6, 7, 8], 4, 4, [-1.309307, -0.436436, 0.436436, 1.309307], "ABCD"),
    ([1, 2, 3, 4, 5], 3, 3, [-1.131371, 0, 1.131371], "ABC"),
    ([1, 2, 3, 4, 5], 3, 4, [-1.131371, 0, 1.131371], "ABD"),
    ([1, 2, 3, 4], 5, 5, [-1.341641, -0.670820, 0, 0.670820, 1.341641], "ABCDE"),
    ([0, 0, 0, 10], 4, 5, [-0.577350, -0.577350, -0.577350, 1.732051], "BBBE"),
    ([7, 7, 7, 7], 2, 4, [0, 0], "BB"),
    ([7, 7, 7, 7], 5, 5, [0, 0, 0, 0, 0], "CCCCC"),
    ([1, 2, 3, 4, 5], 7, 5, [-1.414214, -0.989949, -0.565685, 0, 0.565685, 0.989949, 1.414214], "AABCDEE"),
]


def _series(spark, rows):
    return spark.createDataFrame(
        [(1, "train", i, len(v), [float(x) if x is not None else None for x in v]) for i, v in enumerate(rows)],
        "dataset int, split string, row_idx bigint, length int, values array<double>",
    )


@pytest.mark.parametrize("values,nbins,size,paa,word", EXAMPLES)
def test_worked_window(spark, values, nbins, size, paa, word):
    cfg = SaxConfig.of(len(values), nbins, size)
    df = spark.createDataFrame([([float(v) for v in values],)], "values array<double>")
    row = df.select(
        sax.window_paa(F.col("values"), len(values), nbins).alias("paa"),
        sax.sax_word(F.col("values"), len(values), nbins, cfg.cuts, cfg.alphabet).alias("unrolled"),
        sax.window_word("values", len(values), nbins, cfg.cuts, cfg.alphabet).alias("lambdas"),
    ).first()
    assert [round(x, 6) for x in row.paa] == pytest.approx(paa, abs=1e-6)
    assert row.unrolled == word
    assert row.lambdas == word


def test_cut_points_and_values():
    assert cut_points(5) == [-0.84, -0.25, 0.25, 0.84]
    assert cut_points(4) == [-0.67, 0.0, 0.67]
    assert [round(v, 6) for v in level_values(5)] == [-0.84, -0.545, 0.0, 0.545, 0.84]
    with pytest.raises(ValueError):
        cut_points(2)
    with pytest.raises(ValueError):
        cut_points(21)


def test_config_rejects_disagreeing_size():
    with pytest.raises(ValueError):
        SaxConfig.of(4, 5, size=5, alphabet="ABCD")
    assert SaxConfig.of(4, 5, alphabet="QZKXM").alphabet == "QZKXM"


def test_windows_starts_and_counts(spark):
    s = _series(spark, [list(range(10)), list(range(3))])
    for stride, starts in ((4, [0, 4]), (2, [0, 2, 4, 6]), (5, [0, 5])):
        w = encode.sliding_windows(s, 4, stride).where("row_idx = 0").orderBy("word_idx").collect()
        assert [r.start_pos for r in w] == starts
    assert encode.sliding_windows(s, 4, 4).where("row_idx = 1").count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(-1e3, 1e3, allow_nan=False), min_size=0, max_size=40), st.integers(1, 9), st.integers(1, 9))
def test_window_count_law(spark, values, w, s):
    df = _series(spark, [values])
    n = encode.sliding_windows(df, w, s).count()
    expect = (len(values) - w) // s + 1 if len(values) >= w else 0
    assert n == expect


def _paa_by_repeating(x, nbins):
    """PAA by repeating each point N times and averaging blocks of W (after z-normalization)."""
    x = np.asarray(x, dtype=float)
    w = len(x)
    if x.max() == x.min():
        z = np.zeros(w)
    else:
        z = (x - x.mean()) / (x.std() + 1e-10)
    rep = np.repeat(z, nbins)
    return rep.reshape(nbins, w).mean(axis=1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(-100, 100, allow_nan=False), min_size=1, max_size=12), st.integers(1, 14))
def test_paa_equals_repeat_and_average(spark, values, nbins):
    w = len(values)
    df = spark.createDataFrame([([float(v) for v in values],)], "values array<double>")
    got = df.select(sax.window_paa(F.col("values"), w, nbins).alias("p")).first().p
    cfg = SaxConfig.of(w, nbins, 5)
    word = df.select(sax.window_word("values", w, nbins, cfg.cuts, cfg.alphabet).alias("w")).first().w
    assert len(got) == nbins and len(word) == nbins
    assert got == pytest.approx(list(_paa_by_repeating(values, nbins)), abs=1e-6)


def test_overlap_weights_sum():
    for w in range(1, 12):
        for n in range(1, 14):
            for j in range(n):
                assert sum(overlap(i, j, w, n) for i in range(w)) == w
            for i in range(w):
                assert sum(overlap(i, j, w, n) for j in range(n)) == n


def test_rejection_of_bad_values(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        [1, 2, 3, 4, 5, 6, 7, 8],          # clean
        [1, 2, None, 4, 5, 6, 7, 8],       # null inside the first window
        [1, 2, 3, 4, 5, nan, 7, 8],        # NaN inside the second window
        [1, 2, 3, 4, 5, 6, 7, 8, inf],     # infinity after the last full window: never read
        [1, 2, -inf],                      # shorter than the window: never rejected
    ]
    s = _series(spark, rows)
    rej = {r.row_idx: (r.first_bad_pos, r.reason) for r in encode.reject_bad_series(s, 4, 4).collect()}
    assert rej == {1: (2, "null"), 2: (5, "nan")}
    words = encode.series_words(s).orderBy("row_idx").collect()
    assert [r.row_idx for r in words] == [0, 3, 4]
    assert [len(r.words) for r in words] == [2, 2, 0]


def test_two_encoders_agree_on_random_series(spark):
    rng = np.random.default_rng(3)
    rows = [list(np.round(rng.normal(size=rng.integers(0, 60)) * 10, 3)) for _ in range(40)]
    s = _series(spark, rows)
    cfg = SaxConfig.of(4, 5, 5)
    a = {(r.row_idx, r.word_idx): r.word for r in encode.sax_words(s, cfg).collect()}
    b = {}
    for r in encode.series_words(s, cfg).collect():
        for i, w in enumerate(r.words):
            b[(r.row_idx, i)] = w
    assert a == b
    assert all(len(w) == 5 for w in a.values())


def test_mindist_examples(spark):
    df = spark.createDataFrame([("ABCDE", "BCDEE"), ("AAAAA", "EEEEE"), ("ABCDE", "EDCBA"), ("ABC", "ABCD")],
                               "a string, b string")
    got = df.select(sax.mindist_expr("a", "b", "ABCDE", cut_points(5)).alias("d"),
                    sax.mindist_expr("a", "b", "ABCDE", cut_points(5), math.sqrt(4 / 5)).alias("s")).collect()
    assert got[0].d == pytest.approx(0.0)
    assert got[1].d == pytest.approx(3.756594, abs=1e-6)
    assert got[2].d == pytest.approx(2.478871, abs=1e-6)
    assert got[2].s == pytest.approx(2.217169, abs=1e-6)
    assert got[3].d is None
