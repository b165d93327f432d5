"""Token counts of a byte-level BPE vocabulary, without producing token ids.

A text is cut into pieces by the vocabulary's split pattern.  The bytes of a
piece form a linked list, and a heap holds the adjacent pairs that have a
merge rank.  Popping the lowest rank again and again and joining that pair
leaves as many tokens as there were bytes, less the number of merges.

Each Python worker keeps the counts of pieces it has met, because words
repeat.  The memory for them is bounded; a full store is emptied, which costs
time and never changes a count.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symseries.llm.columns import read_table

#: How byte-level vocabularies cut text into pieces before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces whose counts a worker remembers at most (about 130 bytes each).
REMEMBERED_PIECES = 1 << 19

#: Longer pieces are counted each time, so that remembered text stays small.
REMEMBERED_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class TokenCounter(dict):
    """Counts tokens; as a dict, it maps pieces of text to their token counts."""

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the text of a tokenizer file in JSON."""
        super().__init__()
        spec = json.loads(vocabulary)
        kinds = spec["model"]["type"], (spec.get("pre_tokenizer") or {}).get("type"), spec.get("normalizer")
        if kinds != ("BPE", "ByteLevel", None) or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError(f"not a plain byte-level BPE vocabulary: {kinds}")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.symbols = byte_symbols()
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        added = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def merged(self, piece: str) -> int:
        """Tokens left of one piece after all merges."""
        symbols: list[str | None] = [self.symbols[b] for b in piece.encode("utf-8", "replace")]
        ranks, n = self.ranks, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
        heapify(heap)
        count = n
        while heap:
            _, left, pair = heappop(heap)
            right = after[left]
            if right >= n or (symbols[left], symbols[right]) != pair:
                continue  # one of the two has merged with another neighbour since
            symbols[left], symbols[right] = pair[0] + pair[1], None
            after[left] = following = after[right]
            count -= 1
            if following < n:
                before[following] = left
                if (rank := ranks.get(new := (symbols[left], symbols[following]))) is not None:
                    heappush(heap, (rank, left, new))
            if (previous := before[left]) >= 0 and (rank := ranks.get(new := (symbols[previous], symbols[left]))) is not None:
                heappush(heap, (rank, previous, new))
        return count

    def __missing__(self, piece: str) -> int:
        count = self.merged(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; an added token inside it counts as one."""
        if not text:
            return 0
        if self.added is None:
            return sum(map(self.__getitem__, self.pieces(text)))
        parts = self.added.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces(part))) for part in parts)


_counters: dict[str, TokenCounter] = {}


def _counter(digest: str, vocabulary) -> TokenCounter:
    """The worker's counter for a vocabulary, kept from task to task."""
    if digest not in _counters:
        _counters.clear()
        _counters[digest] = TokenCounter(vocabulary.value)
    return _counters[digest]


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    ``vocabulary_file`` is read where the session runs and sent to the
    workers, so only that machine needs it; its size bounds what is sent.
    A null or empty text has 0 bytes and 0 tokens.  Repeated rows and null
    ids are kept as they come.  Other columns are ignored, whatever their names.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        content = f.read()
    digest = hashlib.sha256(content.encode()).hexdigest()
    sent = docs.sparkSession.sparkContext.broadcast(content)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(digest, sent)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                          tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 50,000-merge English vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
