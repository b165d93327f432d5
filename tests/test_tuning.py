"""Nearest-neighbour classification, its cross-validation and the choice of settings against plain Python."""

import math
import tempfile
from collections import Counter, defaultdict

import pytest

from symseries.config import SHIPPED
from symseries.operators import encode
from symseries.plans import  knn
from symseries.sources import tables

from .test_sensor_words import sax_word


def weighted(docs):
    """Unit TF-IDF vectors of ``{id: words}``."""
    df, found = Counter(w for words in docs.values() for w in set(words)), {}
    for i, words in docs.items():
        v = {w: n * (math.log((1 + len(docs)) / (1 + df[w])) + 1) for w, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in v.values()))
        found[i] = {w: x / norm for w, x in v.items()}
    return found


def nearest(query, cands):
    """Distance and id of the nearest candidate; ties go to the smallest id."""
    squares = [(round(bool(query) + bool(c) - 2 * sum(x * c.get(w, 0) for w, x in query.items()), 9), i) for i, c in cands.items()]
    square, i = min(squares)
    return math.sqrt(max(0, square)), i


def predictions(words, labels):
    """``{(dataset, row_idx): (neighbor, distance, prediction)}`` from ``{(dataset, split): {row_idx: words}}``."""
    found = {}
    for (dataset, split), docs in words.items():
        train = weighted(words.get((dataset, "train"), {}))
        cands = {i: v for i, v in train.items() if (dataset, i) in labels}
        if split == "test" and cands:
            for i, v in weighted(docs).items():
                distance, neighbor = nearest(v, cands)
                found[dataset, i] = neighbor, pytest.approx(distance, abs=1e-4), labels[dataset, neighbor]
    return found


@pytest.fixture(scope="module")
def labels(spark, sf0001):
    return {(r.dataset, r.row_idx): r.label for r in knn.train_labels(spark, sf0001).collect()}


def grouped(frame):
    found = defaultdict(dict)
    for r in frame.select("dataset", "split", "row_idx", "words").collect():
        found[r.dataset, r.split][r.row_idx] = r.words
    return found


def test_classify_from_series(spark, sf0001, labels):
    wanted = predictions(grouped(encode.series_words(tables.read_series(spark, sf0001), SHIPPED)), labels)
    found = {(r.dataset, r.row_idx): (r.neighbor_row_idx, r.distance, r.prediction) for r in knn.classify_from_series(spark, sf0001).collect()}
    assert found == wanted and found
