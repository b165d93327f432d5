"""Sampled segmentations against all segmentations of short texts, and exact round trips."""

import math
import os
from collections import Counter

import pytest

from symseries.llm.sampled_pieces import SPACE, Lattices, sample, sample_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lattices():
    with open(MODEL, "rb") as f:
        return Lattices(f.read())


def every_way(lattices, text):
    """The probability of each way to write the text in pieces."""
    left = (SPACE + text.replace(" ", SPACE)).replace(SPACE, " ").encode()
    special = set(lattices.bytes.values())
    plain = {t: i for i, t in enumerate(lattices.text) if t and i not in special}
    ways = {}

    def go(rest, ids, weight):
        if not rest:
            ways[tuple(ids)] = math.exp(weight)
            return
        for n in range(1, len(rest) + 1):
            if (i := plain.get(rest[:n])) is not None:
                go(rest[n:], [*ids, i], weight + lattices.weight[i])

    go(left, [], 0.0)
    total = sum(ways.values())
    return {w: p / total for w, p in ways.items()}


def ids_of(lattices, way):
    return tuple(lattices.piece[way.edges].tolist())


def test_probabilities_and_all_ways(lattices):
    wanted = every_way(lattices, "a then")
    (ways, left), = sample(lattices, ["a then"], [1], len(wanted) + 5)
    assert {ids_of(lattices, w): pytest.approx(math.exp(w.log_prob)) for w in ways} == wanted
    assert left == -math.inf and len(ways) == len(wanted)
    assert all(a.score > b.score for a, b in zip(ways, ways[1:]))


def test_draws_without_replacement(lattices):
    """The first two samples come as often as drawing twice without putting back gives them."""
    text, n = "to", 20_000
    wanted = every_way(lattices, text)
    firsts, pairs = Counter(), Counter()
    for ways, _ in sample(lattices, [text] * n, [i * 7919 + 1 for i in range(n)], 2):
        a, b = (ids_of(lattices, w) for w in ways)
        firsts[a] += 1
        pairs[a, b] += 1
    for a, p in wanted.items():
        assert abs(firsts[a] / n - p) < 5 * math.sqrt(p * (1 - p) / n) + 1e-9
        for b, q in wanted.items():
            if a != b:
                both = p * q / (1 - p)
                assert abs(pairs[a, b] / n - both) < 5 * math.sqrt(both / n) + 1e-3


TEXTS = [None, "", " ", "  two  spaces ", "Hello world", "日本語 😀\U0001F9FF\t\n\r\x00", "a▁b", "x" * 3000, "word " * 20_000, "Größe été"]


def test_documents(spark, lattices):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], 0), (None, "no id", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    found = sample_pieces(df, MODEL, k=3).collect()
    by_id = {}
    for r in found:
        by_id.setdefault(r.doc_id, []).append(r)
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.restored and lattices.decode(r.ids) == text.replace(SPACE, " ")
        assert 0 <= r.inclusion <= 1
    assert len(by_id) == len(TEXTS) + 1
    assert [len(by_id[i]) for i in (0, 1, 2, 4, 8)] == [1, 1, 2, 6, 3]
    assert len({tuple(r.ids) for r in by_id[4]}) == 3  # repeated rows get equal samples
    again = sample_pieces(df.repartition(1), MODEL, k=3).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert sample_pieces(df.limit(0), MODEL).count() == 0
