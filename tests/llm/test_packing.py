"""Packing against a plain best fit, and the ids against the tokenizer library."""

import os
import random
import struct

import pytest

from symseries.llm import packing
from symseries.llm.packing import best_fit, cut_documents, pack, sequences

tokenizers = pytest.importorskip("tokenizers")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(VOCABULARY)


def plain_best_fit(lengths, capacity):
    rooms, offsets = [], []
    for length in lengths:
        fitting = [room for room in rooms if room >= length]
        if fitting:
            room = min(fitting)
            rooms.remove(room)
        else:
            room = capacity
        offsets.append(capacity - room)
        rooms.append(room - length)
    return len(rooms), offsets


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_best_fit_equals_a_plain_search(capacity):
    rng = random.Random(capacity)
    for _ in range(50):
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 80))), reverse=True)
        found, offsets = best_fit(lengths, capacity)
        assert (len(set(found)), offsets) == plain_best_fit(lengths, capacity)


def test_ids_equal_the_library(library):
    with open(VOCABULARY, encoding="utf-8") as f:
        encoding = packing.encoding_of(f.read(), "test")
    rng = random.Random(3)
    parts = ["the", " of", "  ", "\n", "Größe", "été", "12", "'ll", "<|endoftext|>", "日本", "!!", "\t", "zqxj", " ", "\x85", "🙂"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(500)] + ["ab" * 20_000, " " * 50_000, "=" * 9_999]
    for text in texts:
        assert encoding.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_whole_documents_come_back(spark, monkeypatch, library):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["the", "cat", "Größe", "12"], k=rng.randint(0, 60))), 1) for i in range(300)]
    rows += [(500, None, 1), (501, "", 1), (502, "word " * 1000, 1), (None, "x", 1), (None, "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(4)
    packed = pack(cut_documents(df, VOCABULARY, 32), 32)
    found = packed.collect()
    texts, places = {}, {}
    for r in sorted(found, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.piece)):
        ids = struct.unpack(f"<{r.length}I", r.ids)
        if r.doc_id is not None:
            assert r.start == len(texts.setdefault(r.doc_id, []))
            texts[r.doc_id] += ids
            assert r.length == 32 or r.piece == 0
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert texts == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows if i is not None}
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 32
    total = sum(r.length for r in found)
    assert len(places) <= total / 32 * 1.1 + 9
    whole = sequences(packed).collect()
    assert sum(len(r.ids) for r in whole) == 4 * total and len(whole) == len(places)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pack(cut_documents(df, VOCABULARY, 2048), 2048).count() == 0
