import numpy as np
import pandas as pd

from symseries.config import cut_points, overlap
from symseries.plans import readings


def sax_word(x, nbins, alphabet):
    """Plain NumPy SAX word of one window (independent of the Spark expressions)."""
    x = np.asarray(x, dtype=float)
    w = len(x)
    if x.max() == x.min():
        z = np.zeros(w)
    else:
        m = sum(x) / w
        z = (x - m) / (np.sqrt(sum((x - m) ** 2) / w) + 1e-10)
    cuts = cut_points(len(alphabet))
    out = ""
    for j in range(nbins):
        p = round(sum(z[i] * overlap(i, j, w, nbins) for i in range(w)) / w, 9)
        out += alphabet[sum(p > c for c in cuts)]
    return out


def test_points_to_words_brute_force(spark, sf001):
    got = readings.points_to_words(spark, sf001).toPandas().set_index("reading_id")
    r = pd.read_parquet(f"{sf001}/readings.parquet").drop_duplicates("reading_id")
    r = r.sort_values(["device_id", "channel", "ts", "reading_id"])
    for (dev, ch), g in r.groupby(["device_id", "channel"]):
        vals = g["value"].to_numpy(dtype=float)
        nfull = len(vals) // 16
        bad = any(not np.isfinite(vals[i * 16:(i + 1) * 16]).all() for i in range(nfull))
        words = [] if bad else [sax_word(vals[i * 16:(i + 1) * 16], 4, "ABCD") for i in range(nfull)]
        for pos, rid in enumerate(g["reading_id"]):
            row = got.loc[rid]
            assert row["pos"] == pos and row["word_idx"] == pos // 16
            expect = words[pos // 16] if pos // 16 < len(words) else None
            assert (row["word"] if isinstance(row["word"], str) else None) == expect


def canonical_series(spark, sf):
    from symseries.plans import encoding
    return encoding.series_from_wide(spark, sf).toPandas()
