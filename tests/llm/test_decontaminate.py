"""Benchmark passages: alignment against the plain edit distance, and passages changed within and beyond the budget."""

import random

import numpy as np
import pytest

from symseries.llm import decontaminate
from symseries.llm.decontaminate import Passages, align, codes, find_leaks, normalized, without_leaks


def plain_edits(pattern, text):
    """Fewest edits between the pattern and any part of the text (Sellers)."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern):
        new = [i + 1]
        for j, t in enumerate(text):
            new.append(min(row[j] + (p != t), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_alignment_equals_plain_edit_distance():
    rng = random.Random(2)
    for _ in range(400):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc", k=rng.randint(1, 25)))
        edits, end = align(codes(pattern), codes(text), -len(pattern), len(text))
        assert edits == plain_edits(pattern, text)
        assert min(plain_edits(pattern, text[:end]), edits) == edits and 0 <= end <= len(text)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n))


def changed(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        i = rng.randrange(len(text))
        text[i : i + 1] = rng.choice([[], ["x"], [text[i], "y"]])
    return "".join(text)


def test_every_segment_within_the_budget_is_found():
    rng = random.Random(4)
    items = [(i, words(rng, 40)[: rng.randint(40, 230)].strip()) for i in range(60)]
    index = Passages(items)
    for i, item in items:
        m = min(len(item), decontaminate.SEGMENT)
        edits = rng.randint(0, Passages.budget(m))
        passage = normalized(changed(rng, item[:m], edits))
        text = f"{words(rng, 50)} {passage} {words(rng, 30)}"
        found = index.find(text)
        assert [f["item_id"] for f in found] == [i]
        assert found[0]["edits"] <= edits and abs(found[0]["start"] - text.index(passage)) <= 6
    assert not any(index.find(words(rng, 300)) for _ in range(50))


def test_a_quote_is_found_wherever_it_begins():
    rng = random.Random(10)
    items = [(i, words(rng, rng.randint(45, 150))) for i in range(30)]
    unbroken = ["".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(300)) for _ in range(10)]
    index = Passages(items + [(30 + i, text) for i, text in enumerate(unbroken)])
    for i, item in items * 5:
        parts = item.split()
        n = rng.randint(decontaminate.QUOTE, 30)
        at = rng.randint(0, len(parts) - n)
        quote = " ".join(parts[at : at + n])
        text = f"{words(rng, 50)} {quote} {words(rng, 30)}"
        start = text.index(quote)
        found = index.find(text)
        assert [(f["item_id"], f["edits"]) for f in found] == [(i, 0)]
        assert abs(found[0]["start"] - start) <= 6 and abs(found[0]["end"] - start - len(quote)) <= 6
        middle = start + len(quote) // 2
        assert [f["item_id"] for f in index.find(f"{text[:middle]}x{text[middle:]}")] == [i]
    for i, item in enumerate(unbroken * 5):
        at = rng.randint(0, 184)
        assert [f["item_id"] for f in index.find(words(rng, 20) + item[at : at + 116])] == [30 + i % 10]


def test_text_that_repeats_itself_needs_no_alignment(monkeypatch):
    monkeypatch.setattr(decontaminate, "nearest", None)
    rng = random.Random(12)
    index = Passages([(0, f"{words(rng, 20)} was the the the the {words(rng, 20)}")])
    assert index.find("the " * 2000) == []


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_documents(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK", block)
    rng = random.Random(6)
    items = [(i, words(rng, 30)) for i in range(5)] + [(5, None), (6, "the"), (None, words(rng, 30)), (0, words(rng, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    noise = words(rng, 400)
    rows = [(0, noise), (1, f"{noise}\n\t{items[1][1].upper().replace(' ', '!! ')} {noise}"), (2, None), (3, ""), (4, items[2][1] + items[3][1]), (4, items[2][1]),
            (5, items[8][1]), (None, items[4][1][40:]), (7, f"{noise} {items[1][1][:30]} {noise}")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, found int").repartition(3)
    found = find_leaks(df, benchmark).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == sorted([(1, 1), (4, 2), (4, 2), (4, 3), (5, 0), (None, 4)], key=str)
    one = next(r for r in found if r.doc_id == 1)
    assert normalized(rows[1][1][one.start : one.end]) == items[1][1] and one.edits == 0
    clean = without_leaks(df, benchmark)
    assert clean.columns == df.columns and sorted(r.doc_id for r in clean.collect()) == [0, 2, 3, 7]
    assert find_leaks(df.limit(0), benchmark).count() == 0
    assert find_leaks(df, benchmark.limit(0)).count() == 0 and without_leaks(df, benchmark.limit(0)).count() == len(rows)


def test_a_large_benchmark_takes_several_indexes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "INDEX_CHARS", 300)
    rng = random.Random(8)
    items = [(i, words(rng, 30)) for i in range(6)]
    df = spark.createDataFrame(items, "doc_id long, text string")
    found = find_leaks(df, df.withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(6)]
