"""Token counts against the tokenizer library that defines the vocabulary."""

import os
import random

import pytest

from symseries.llm.token_counts import TokenCounter, count_tokens

tokenizers = pytest.importorskip("tokenizers")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter():
    with open(VOCABULARY, encoding="utf-8") as f:
        return TokenCounter(f.read())


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(VOCABULARY)


def expected(library, text):
    return len(library.encode(text, add_special_tokens=False).ids)


def test_every_character_is_cut_like_the_library_cuts_it(counter, library):
    texts = [f"a{chr(c)}1 {chr(c)}{chr(c)} b" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    found = [counter.count(t) for t in texts]
    wanted = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [hex(i) for i, (a, b) in enumerate(zip(found, wanted)) if a != b] == []


def test_random_texts(counter, library):
    rng = random.Random(7)
    parts = ["the", " of", "  ", "\n", "Größe", "été", "12", "3", "'ll", "'s", "<|endoftext|>", "日本", "!!", "\t", "zqxj", "é", " ", "\x1c", "\x85"]
    for _ in range(400):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        assert counter.count(text) == expected(library, text), repr(text)


def test_long_words(counter, library):
    for text in ("ab" * 20_000, "the" * 5_000, " " * 10_000, "=" * 9_999):
        assert counter.count(text) == expected(library, text)


def test_odd_rows(spark, library):
    rows = [(1, None, 5), (2, "", 5), (3, "Hello, world", 5), (3, "Hello, world", 5), (None, "x " * 3000, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    found = sorted(map(tuple, count_tokens(df, VOCABULARY).collect()), key=str)
    n = expected(library, "x " * 3000)
    assert found == sorted([(1, 0, 0, False), (2, 0, 0, False), (3, 12, 3, False), (3, 12, 3, False), (None, 6000, n, True)], key=str)
    assert count_tokens(df.limit(0), VOCABULARY).count() == 0
