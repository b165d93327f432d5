"""Finds benchmark passages in documents, also slightly changed ones.

Benchmark items are cut into overlapping segments: long ones, which bear the most
edits, and one of ``QUOTE`` words from every word on, so that a quote of so many
words contains one wherever it begins.  A segment that occurs in a
text with at most ``k`` edits shares at least ``m - q + 1 - k * q`` of its
``q``-grams with it (the q-gram lemma, Jokinen and Ukkonen, 1991), and they lie
on neighbouring diagonals.  So the work goes in three steps, each on much less
text than the one before:

1. look up every q-gram of the document and keep stretches dense with hits;
2. count the hits of each segment in overlapping bands of diagonals, and keep
   the bands that reach the segment's bound;
3. align the segment within the band, and accept it if its edits are within
   the budget.

Upper case, punctuation and white space don't count.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from symseries.llm.columns import free_name, read_table

Q = 8
SEGMENT = 100
#: Words in a row that count as a quote of an item.
QUOTE = 13
#: Characters after which a word counts as another one, for scripts without spaces.
LONG_WORD = 16
#: Characters of an item within which segments are counted together.
STRETCH = 400
#: Difference in length up to which segments share a first filter.
WIDTH_STEP = 16
#: Edits allowed for each character of a segment.
EDIT_RATE = 0.05
#: Items and quotes with fewer characters are found in ordinary text by chance, so they count as no passage.
LEAST_CHARS = 30
#: Characters of a document that are searched at a time.
BLOCK = 1 << 20
#: Characters of items that one index holds; a larger benchmark gets several.
INDEX_CHARS = 2 << 20
#: Indexes that a worker keeps.
KEPT_INDEXES = 2
#: Entries in the table that sorts out most q-grams, as a power of two.
TABLE_BITS = 22

LEAKS = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"
WORD = re.compile(r"[^\W_]+")
PIECE = re.compile(rf"[^\W_]{{1,{LONG_WORD}}}")


def lowered(text: str) -> str:
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower()[:1] for c in text)


def normalized(text: str) -> str:
    return " ".join(WORD.findall(lowered(text)))


def places(text: str) -> np.ndarray:
    """The place in ``text`` of each character of its normalized form, and of its end."""
    found = [np.arange(m.start(), m.end() + 1) for m in WORD.finditer(lowered(text))]
    return np.concatenate(found) if found else np.zeros(1, np.int64)


def grams(text: str) -> np.ndarray:
    """A 64-bit hash of each of the text's q-grams, by doubling their length three times."""
    h = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
    factor = 0x9E3779B97F4A7C15
    for width in (1, 2, 4):
        h = h[:-width] * np.uint64(factor) + h[width:] if len(h) > width else h[:0]
        factor = factor * factor % 2**64
    return h ^ (h >> np.uint64(29))


def align(pattern: np.ndarray, text: np.ndarray, low: int, high: int, anchored: bool = False) -> tuple[int, int]:
    """The fewest edits between ``pattern`` and a part of ``text``, and where that part ends.

    Only diagonals from ``low`` to ``high`` are used.  The part may begin on
    any of them, or only at the text's first character if ``anchored``.
    """
    diagonals = np.arange(low, high + 1)
    steps = np.arange(len(diagonals))
    far = len(pattern) + len(text) + 1
    cost = np.where(diagonals < 0, far, diagonals if anchored else 0)
    for i, c in enumerate(pattern):
        at = diagonals + i
        inside = (at >= 0) & (at < len(text))
        changed = np.where(inside, cost + (text[np.clip(at, 0, len(text) - 1)] != c), far)
        skipped = np.append(cost[1:], far) + 1
        best = np.minimum(changed, skipped)
        if (i + 1 + low) <= 0:  # before the text's first character there is only skipping
            best = np.where(diagonals + i + 1 < 0, far, best)
            best = np.where(diagonals + i + 1 == 0, i + 1, best)
        cost = np.minimum.accumulate(best - steps) + steps
        cost = np.where(diagonals + i + 1 > len(text), far, cost)
    least = int(cost.argmin())
    return int(cost[least]), int(diagonals[least]) + len(pattern)


def nearest(segment: str, text: str, k: int) -> tuple[int, int, int]:
    """Start, end and edits of the part of ``text`` nearest to ``segment``; more than ``k`` edits mean that none is near."""
    if len(text) < len(segment) - k:
        return 0, 0, k + 1
    pattern, text = codes(segment), codes(text)
    edits, end = align(pattern, text, -k, len(text) - len(pattern) + k)
    if edits > k:
        return 0, 0, edits
    _, length = align(pattern[::-1], text[:end][::-1], -k, k, anchored=True)
    return end - length, end, edits


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def segments(text: str) -> list[tuple[int, int]]:
    """Where the segments of a normalized item start and end, the long ones first."""
    last = max(0, len(text) - SEGMENT)
    long = {(start, min(start + SEGMENT, len(text))) for start in (*range(0, last, SEGMENT // 2), last)}
    words = [m.span() for m in PIECE.finditer(text)]
    quotes = set()
    for i, (start, _) in enumerate(words):
        end = words[i + QUOTE - 1][1] if i + QUOTE <= len(words) else start + SEGMENT
        end = min(max(end, start + LEAST_CHARS), start + SEGMENT)
        if end <= len(text):
            quotes.add((start, end))
    return sorted(long) + sorted(quotes - long)


class Passages:
    """An index of the segments of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.segments: list[tuple[int, str]] = []
        #: Number of the first segment of each stretch, and where in the stretch its segments start and end.
        self.stretches: list[tuple[int, np.ndarray, np.ndarray]] = []
        hashes, numbers, offsets = [], [], []
        for item_id, text in items:
            near = defaultdict(list)
            for start, end in segments(text):
                near[start // STRETCH].append((start, end))
            for own in near.values():
                starts, ends = np.array(own).T
                first = starts.min()
                h = grams(text[first : ends.max()])
                hashes.append(h)
                numbers.append(np.full(len(h), len(self.stretches)))
                offsets.append(np.arange(len(h)))
                self.stretches.append((len(self.segments), starts - first, ends - first))
                self.segments += [(item_id, text[start:end]) for start, end in own]
        length = np.array([len(s) for _, s in self.segments], np.int64)
        self.edits = np.array([self.budget(m) for m in length.tolist()], np.int64)
        self.least = length - Q + 1 - self.edits * Q
        self.least_of_stretch = np.array([self.least[n : n + len(starts)].min() for n, starts, _ in self.stretches], np.int64)
        self.longest = int((length + self.edits).max(initial=0))
        self.widths = self.classes(length + self.edits - Q + 1)
        self.band = 2 * int(self.edits.max(initial=0)) + 1
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(every)))
        self.number = np.concatenate(numbers)[order] if hashes else order
        self.offset = np.concatenate(offsets)[order] if hashes else order
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.grams >> np.uint64(64 - TABLE_BITS)] = True

    def classes(self, width: np.ndarray) -> list[tuple[int, int]]:
        """For segments of similar length, the q-grams of the longest match and the fewest hits in one."""
        kind = width // WIDTH_STEP
        return [(int(width[kind == k].max()), int(self.least[kind == k].min())) for k in np.unique(kind)]

    @staticmethod
    def budget(m: int) -> int:
        """Edits allowed in a segment of ``m`` characters, so few that the lemma leaves at least one shared q-gram."""
        return min(int(m * EDIT_RATE), (m - Q) // Q)

    def dense(self, hit: np.ndarray) -> np.ndarray:
        """Places of the hits that lie in some stretch with enough hits for a segment."""
        total = np.concatenate([[0], np.cumsum(hit, dtype=np.int32)])
        change = np.zeros(len(hit) + 1, np.int32)
        for width, least in self.widths:
            width = min(width, len(hit))
            starts = np.flatnonzero(total[width:] - total[:-width] >= least)
            change[starts] += 1
            change[starts + width] -= 1
        return np.flatnonzero(hit & (np.cumsum(change[:-1]) > 0)) if change.any() else np.zeros(0, np.int64)

    def bands(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Segments with enough hits in a band, its first diagonal, and the one that the middle hit lies on."""
        h = grams(text)
        if not len(h) or not self.segments:
            return
        at = self.dense(self.table[h >> np.uint64(64 - TABLE_BITS)])
        if not len(at):
            return
        entry = np.minimum(np.searchsorted(self.grams, h[at]), len(self.grams) - 1)
        real = self.grams[entry] == h[at]
        at, entry = at[real], entry[real]
        count = self.count[entry]
        posting = np.repeat(self.first[entry] - np.cumsum(count) + count, count) + np.arange(count.sum())
        reach = STRETCH + SEGMENT
        height = (len(text) + reach) // self.band + 2
        offset = self.offset[posting]
        diagonal = np.repeat(at, count) - offset
        key = self.number[posting] * height + (diagonal + reach) // self.band
        order = np.argsort(key)
        keys, first, hits = np.unique(key[order], return_index=True, return_counts=True)
        joined = hits + np.append(np.where(np.diff(keys) == 1, hits[1:], 0), 0)[: len(hits)]
        for i in np.flatnonzero(joined >= self.least_of_stretch[keys // height]).tolist():
            stretch, band = divmod(int(keys[i]), height)
            number, starts, ends = self.stretches[stretch]
            hit = order[first[i] : first[i] + joined[i]]
            own, one = np.unique(offset[hit], return_index=True)  # a text that repeats itself hits the same q-gram often
            low, high = np.searchsorted(own, starts), np.searchsorted(own, ends - Q + 1)
            for n in np.flatnonzero(high - low >= self.least[number : number + len(starts)]).tolist():
                middle = np.sort(diagonal[hit[one[low[n] : high[n]]]])[(high[n] - low[n]) // 2]
                yield number + n, band * self.band - reach + int(starts[n]), int(middle + starts[n])

    def find(self, text: str | None) -> list[dict]:
        """The items of which a segment occurs in the text: from where to where, and the fewest edits of a segment."""
        plain = normalized(text or "")
        found: dict[int, tuple[int, int, int]] = {}
        for block in range(0, max(1, len(plain)), BLOCK):
            part = plain[block : block + BLOCK + 2 * self.longest]
            for number, diagonal, middle in self.bands(part):
                item, segment = self.segments[number]
                k = int(self.edits[number])
                low, high = max(0, diagonal - k), diagonal + 2 * self.band + len(segment) + k
                start, edits = part.find(segment, low, high), 0
                end = start + len(segment)
                a, b, e = found.get(item, (len(plain), 0, k))
                if start < 0 and e <= 1 and a - k <= block + middle and block + middle + len(segment) <= b + k:
                    continue  # the passage that was found already holds it, and with no more edits
                if start < 0:  # only a changed passage needs an alignment
                    start, end, edits = nearest(segment, part[low:high], k)
                    start, end = low + start, low + end
                if edits > k:
                    continue
                start, end = block + start, block + end
                found[item] = min(a, start), max(b, end), min(e, edits)
        if not found:
            return []
        place = places(text)
        return [{"item_id": i, "start": int(place[a]), "end": int(place[b - 1]) + 1, "edits": e} for i, (a, b, e) in sorted(found.items())]


#: The indexes that a worker has built; several blocks take turns on each batch.
_passages: dict[str, Passages] = {}


def _index(digest: str, items) -> Passages:
    """The worker's index of some items, kept from task to task."""
    if digest not in _passages:
        if len(_passages) >= KEPT_INDEXES:
            _passages.clear()
        _passages[digest] = Passages(items.value)
    return _passages[digest]


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The normalized items in blocks of bounded size."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col(id_col).cast("long"), F.col(text_col)).dropna().distinct().toLocalIterator():
        text = normalized(text)
        if len(text) >= LEAST_CHARS:
            block, size = [*block, (item_id, text)], size + len(text)
        if size >= INDEX_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def searcher(block: list[tuple[int, str]], context: SparkContext):
    """A function on a text column that finds the items of one block."""
    digest, sent = hashlib.sha256(repr(block).encode()).hexdigest(), context.broadcast(block)

    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        index = _index(digest, sent)
        return pd.Series([index.find(t) for t in texts], dtype=object)

    return search


def leaks(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Column:
    """The benchmark items found in a text, as an array of ``item_id, start, end, edits``.

    The benchmark is a stated set of items.  It is sent to the workers in
    indexes of bounded size, and every text is searched with each of them.
    """
    context = benchmark.sparkSession.sparkContext
    return F.concat(F.array().cast(LEAKS), *(searcher(block, context)(text) for block in item_blocks(benchmark, id_col, text_col)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, start, end, edits`` for every benchmark item found in a row of ``docs``.

    An item is found where all of it or ``QUOTE`` words in a row occur, with few edits.
    ``start`` and ``end`` are characters of the text.  Null and empty texts
    hold nothing, null and very short items are no passages, and repeated rows
    are reported each.  Other columns are ignored, whatever their names.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), leaks(F.col(text_col), benchmark).alias("found"))
    return found.select("doc_id", F.explode("found").alias("leak")).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows in whose text a benchmark item is found; rows stay where they are."""
    found = free_name(docs, "found")
    return docs.withColumn(found, leaks(F.col(text_col), benchmark)).where(F.size(found) == 0).drop(found)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
