"""Telling patterns and unusual devices against plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np

from symseries.plans import encoding, signatures

from .test_sensor_words import sax_word


def entropy(flags):
    shares = [n / len(flags) for n in Counter(flags).values()]
    return -sum(p * math.log2(p) for p in shares)


def test_class_signatures(spark, sf0001):
    labels = {(r.dataset, r.row_idx): r.label for r in encoding.attach_labels(spark, sf0001).where("split = 'train'").collect()}
    places = defaultdict(dict)
    for r in encoding.series_from_wide(spark, sf0001).where("split = 'train'").collect():
        if (r.dataset, r.row_idx) in labels:
            values, found = np.array(r["values"], dtype=float), {}
            for i in range(len(values) - 15):
                if np.isfinite(values[i : i + 16]).all():
                    found.setdefault(sax_word(values[i : i + 16], 4, "ABCD"), i)
            places[r.dataset][r.row_idx] = found
    wanted = {}
    for dataset, series in places.items():
        classes = {labels[dataset, i] for i in series}
        for label in classes if len(classes) > 1 else ():
            member, ranked = {i: labels[dataset, i] == label for i in series}, []
            for word in {w for found in series.values() for w in found}:
                having = [i for i in series if word in series[i]]
                inside = [i for i in having if member[i]]
                share_in = len(inside) / sum(member.values())
                share_out = (len(having) - len(inside)) / (len(series) - sum(member.values()))
                if share_in > share_out:
                    parts = [[member[i] for i in series if (word in series[i]) == has] for has in (True, False)]
                    gain = entropy(list(member.values())) - sum(len(p) / len(series) * entropy(p) for p in parts if p)
                    ranked.append((-round(gain, 9), word, round(share_in, 9), round(share_out, 9), min(inside), series[min(inside)][word]))
            for n, row in enumerate(sorted(ranked)[:5]):
                wanted[dataset, label, n + 1] = row
    found = {(r.dataset, r.label, r.rank): (-round(r.gain, 9), r.word, round(r.share_in, 9), round(r.share_out, 9), r.row_idx, r.start_pos)
             for r in signatures.class_signatures(spark, sf0001).collect()}
    assert wanted and found.keys() == wanted.keys()
    for key, row in wanted.items():
        assert found[key][1:] == row[1:] and math.isclose(found[key][0], row[0], abs_tol=2e-9)


def test_other_devices_do_not_change_what_is_usual(spark):
    counts = [(1, "temp", "AAAA", 3), (2, "temp", "AAAA", 1), (2, "temp", "DDDD", 1), (3, "temp", "DDDD", 50), (9, "temp", "DDDD", 7)]
    devices = spark.createDataFrame([(1, "m", "normal"), (2, "m", "bearing_wear"), (3, "m", None)], "device_id long, model string, condition string")
    found = {r.device_id: r.surprise for r in signatures.device_surprise(
        spark.createDataFrame(counts, "device_id long, channel string, word string, n long"), devices).collect()}
    bits = lambda c, t: -math.log2((c + 1) / (t + 256))
    assert found.keys() == {1, 2, 3}
    assert math.isclose(found[1], 8.0) and math.isclose(found[2], (bits(3, 3) + bits(0, 3)) / 2) and math.isclose(found[3], bits(0, 3))
