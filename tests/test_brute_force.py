"""Queries without checking SQL, compared with plain pandas / NumPy versions."""

import math
import string

import numpy as np
import pandas as pd

from symseries.config import cut_points, overlap
from symseries.plans import encoding, knn, words as W

from .test_sensor_words import sax_word

NUMERIC = r"^dataset(\d+)/(train|test)_normalized\.csv$"
LABELS = r"^dataset(\d+)/(train|test)_labels\.csv$"


def canonical(sf):
    """Canonical series with pyarrow, which keeps nulls apart from NaN (pandas would not)."""
    import re

    import pyarrow.parquet as pq

    rows = pq.read_table(f"{sf}/series_wide.parquet").to_pylist()
    cols = sorted(c for c in rows[0] if re.fullmatch(r"t\d{3}", c)) if rows else []
    out = {}
    for r in rows:
        m = re.match(NUMERIC, r["source_file"])
        if not m:
            continue
        key = (int(m.group(1)), m.group(2), r["row_idx"])
        if key in out:
            continue
        vals = [r[c] for c in cols]
        length = max([i + 1 for i, v in enumerate(vals) if v is not None] or [0])
        out[key] = np.array([np.nan if v is None else v for v in vals[:length]], dtype=float)
    return out


def clean_labels(sf):
    lab = pd.read_parquet(f"{sf}/series_labels.parquet")
    m = lab["source_file"].str.extract(LABELS)
    lab = lab[m[0].notna()].assign(dataset=m[0].astype(int), split=m[1]).dropna(subset=["label"])
    g = lab.groupby(["dataset", "split", "row_idx"])["label"].agg(["min", "max"])
    g = g[g["min"] == g["max"]]
    return {k: v for k, v in g["min"].items()}


def test_settings_tables(spark, sf001):
    cfg = encoding.config_validation(spark, sf001).toPandas().set_index("config_id")
    raw = pd.read_parquet(f"{sf001}/encode_configs.parquet").set_index("config_id")
    for cid, r in raw.iterrows():
        size = (5 if pd.isna(r.alphabet_size) and r.alphabet is None
                else int(r.alphabet_size) if not pd.isna(r.alphabet_size) else len(r.alphabet))
        alpha = ("ABCDE" if pd.isna(r.alphabet_size) and r.alphabet is None
                 else r.alphabet if r.alphabet is not None else string.ascii_uppercase[:size])
        stride = int(r.window) if pd.isna(r.stride) else int(r.stride)
        if r.window < 1 or stride < 1 or r.nbins < 1:
            reason = "bad_window"
        elif not pd.isna(r.alphabet_size) and r.alphabet is not None and len(r.alphabet) != r.alphabet_size:
            reason = "size_mismatch"
        elif not 3 <= size <= 20:
            reason = "size_out_of_range"
        elif len(set(alpha)) != len(alpha):
            reason = "repeated_letter"
        else:
            reason = None
        got = cfg.loc[cid]
        assert (got.reason if isinstance(got.reason, str) else None) == reason
        assert got.valid == (reason is None) and got.stride == stride and got.alphabet_size == size
        assert got.alphabet == alpha
    weights = encoding.paa_bin_weights(spark, sf001).toPandas()
    valid = cfg[cfg.valid]
    expect = {(cid, i, j): overlap(i, j, int(r.window), int(r.nbins)) / r.window
              for cid, r in valid.iterrows() for i in range(int(r.window)) for j in range(int(r.nbins))
              if overlap(i, j, int(r.window), int(r.nbins)) > 0}
    got = {(r.config_id, r.offset, r.bin): r.weight for r in weights.itertuples()}
    assert got.keys() == expect.keys() and all(abs(got[k] - v) < 1e-12 for k, v in expect.items())
    levels = encoding.alphabet_levels(spark, sf001).toPandas()
    for r in levels.itertuples():
        cuts = cut_points(r.alphabet_size)
        assert r.letter == valid.loc[r.config_id].alphabet[r.level]
        lo = cuts[r.level - 1] if r.level > 0 else None
        hi = cuts[r.level] if r.level < r.alphabet_size - 1 else None
        assert (None if pd.isna(r.lo) else r.lo) == lo and (None if pd.isna(r.hi) else r.hi) == hi


def test_fixed_length_words(spark, sf001):
    got = {(r.dataset, r.split, r.row_idx): (r.window, r.n_words, r.sax)
           for r in encoding.sax_fixed_length(spark, sf001).collect()}
    expect = {}
    for key, v in canonical(sf001).items():
        if len(v) == 0 or not np.isfinite(v).all():
            continue
        w = math.ceil(len(v) / 16)
        n = (len(v) - w) // w + 1
        expect[key] = (w, n, "".join(sax_word(v[i * w:(i + 1) * w], 4, "ABCD") for i in range(n)))
    assert got == expect


def test_series_euclid_knn(spark, sf001):
    got = {(r.dataset, r.row_idx): (r.neighbor_row_idx, round(r.distance, 6), r.prediction)
           for r in knn.series_euclid_knn(spark, sf001).collect()}
    series = canonical(sf001)
    labels = clean_labels(sf001)
    datasets = {d for (d, s, _) in series if s == "test"} & {d for (d, s, _) in series if s == "train"}
    expect = {}
    for (d, s, q), x in series.items():
        if s != "test" or d not in datasets or len(x) == 0 or not np.isfinite(x).all():
            continue
        best = None
        for (d2, s2, c), y in sorted(series.items()):
            if d2 != d or s2 != "train" or len(y) != len(x) or not np.isfinite(y).all():
                continue
            d2v = float(np.sum((x - y) ** 2))
            if best is None or round(d2v, 9) < round(best[1], 9):
                best = (c, d2v)
        if best is not None:
            expect[(d, q)] = (best[0], round(math.sqrt(best[1]), 6), labels.get((d, "train", best[0])))
    assert got == expect


def test_hashed_knn_brute_force(spark, sf001):
    hb = W.hashed_bags(spark, sf001).where("w = 4 AND nb = 5 AND a = 5").toPandas()
    rows = W.word_file_rows(spark, sf001, knn.SHIPPED_SETTING).select("dataset", "split", "row_idx").distinct().toPandas()
    labels = clean_labels(sf001)
    got = {(r.dataset, r.row_idx): (r.neighbor_row_idx, round(r.distance, 6))
           for r in knn.hashed_knn_classify(spark, sf001).collect()}
    vec = {k: dict(zip(g.bucket, g.value)) for k, g in hb.groupby(["dataset", "split", "row_idx"])}
    expect = {}
    for d, g in rows.groupby("dataset"):
        if set(g.split) != {"train", "test"}:
            continue
        cands = sorted(r for r in g[g.split == "train"].row_idx if (d, "train", r) in labels)
        for q in g[g.split == "test"].row_idx:
            qv = vec.get((d, "test", q), {})
            best = None
            for c in cands:
                cv = vec.get((d, "train", c), {})
                d2 = (1.0 if qv else 0.0) + (1.0 if cv else 0.0) - 2 * sum(v * cv.get(b, 0.0) for b, v in qv.items())
                if best is None or round(d2, 9) < round(best[1], 9):
                    best = (c, d2)
            if best is not None:
                expect[(d, q)] = (best[0], round(math.sqrt(max(0.0, best[1])), 6))
    assert got == expect


def test_dataset_profile(spark, sf001):
    prof = encoding.dataset_profile(spark, sf001).toPandas().set_index(["dataset", "split"])
    wide = pd.read_parquet(f"{sf001}/series_wide.parquet")
    m = wide["source_file"].str.extract(NUMERIC)
    raw_rows = wide[m[0].notna()].assign(dataset=m[0].astype(int), split=m[1]).groupby(["dataset", "split"]).size()
    series = canonical(sf001)
    labels = clean_labels(sf001)
    for (d, s), r in prof.iterrows():
        keys = [k for k in series if k[0] == d and k[1] == s]
        assert r.rows == raw_rows[(d, s)] and r.series == len(keys)
        assert r.min_length == min(len(series[k]) for k in keys)
        assert r.labeled == sum(1 for k in keys if k in labels)


def _dtw(x, y, band):
    n, m = len(x), len(y)
    D = np.full((n, m), np.inf)
    for i in range(n):
        for j in range(max(0, i - band), min(m, i + band + 1)):
            cost = (x[i] - y[j]) ** 2
            if i == 0 and j == 0:
                D[i, j] = cost
                continue
            best = min(D[i - 1, j] if i else np.inf, D[i, j - 1] if j else np.inf,
                       D[i - 1, j - 1] if i and j else np.inf)
            D[i, j] = cost + best
    return D[n - 1, m - 1]


def test_series_dtw_knn(spark, sf0001):
    got = {(r.dataset, r.row_idx): (r.neighbor_row_idx, round(r.distance, 6))
           for r in knn.series_dtw_knn(spark, sf0001).collect()}
    series = {k: v for k, v in canonical(sf0001).items() if len(v) > 0 and np.isfinite(v).all()}
    datasets = {d for (d, s, _) in series if s == "test"} & {d for (d, s, _) in series if s == "train"}
    expect = {}
    for (d, s, q), x in series.items():
        if s != "test" or d not in datasets:
            continue
        best = None
        for (d2, s2, c), y in sorted(series.items()):
            if d2 != d or s2 != "train" or abs(len(x) - len(y)) > 10:
                continue
            v = _dtw(x, y, 10)
            if best is None or round(v, 9) < round(best[1], 9):
                best = (c, v)
        if best is not None:
            expect[(d, q)] = (best[0], round(math.sqrt(best[1]), 6))
    assert got == expect


def test_label_audit(spark, sf001):
    import re

    import pyarrow.parquet as pq

    audit = encoding.label_audit(spark, sf001).toPandas().set_index("source_file")
    series = canonical(sf001)
    lab = pq.read_table(f"{sf001}/series_labels.parquet").to_pylist()
    per = {}
    for r in lab:
        m = re.match(LABELS, r["source_file"])
        if m:
            per.setdefault((int(m.group(1)), m.group(2)), []).append((r["row_idx"], r["label"]))
    for (d, s) in {(k[0], k[1]) for k in series}:
        lines = per.get((d, s), [])
        ids = {k[2] for k in series if k[0] == d and k[1] == s}
        by_row = {}
        for rid, v in lines:
            by_row.setdefault(rid, []).append(v)
        nonnull = {rid: {v for v in vs if v is not None} for rid, vs in by_row.items()}
        row = audit.loc[f"dataset{d}/{s}_labels.csv"]
        assert row.lines == len(lines) and row.distinct_rows == len(by_row)
        assert row.null_labels == sum(1 for v in nonnull.values() if not v)
        assert row.conflicting == sum(1 for v in nonnull.values() if len(v) > 1)
        assert row.orphans == sum(1 for rid in by_row if rid not in ids)
        assert row.unlabeled == sum(1 for rid in ids if not nonnull.get(rid))
