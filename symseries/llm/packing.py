"""Packs tokenized documents into training sequences of a fixed length, with little room left over.

Best-fit decreasing takes the longest piece first and puts it where the least
room remains.  A segment tree over the possible amounts of room tells which of
them some open sequence has, so the tightest fit is found in a number of steps
that is logarithmic in the sequence's length, however many sequences are open.

Pieces that fill a sequence need no search.  The rest is dealt into groups of about
``GROUP_PIECES`` at random and packed side by side.  A group leaves
about one sequence unfilled in the end, among tens of thousands.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symseries.llm.columns import free_name, read_table, stored
from symseries.llm.token_counts import SPLIT_PATTERN, byte_symbols

#: Pieces that one task packs together.
GROUP_PIECES = 1 << 16


class OpenSequences:
    """Sequences with room left, found by how much room that is."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)  # of each node, whether a sequence has an amount of room below it
        self.held: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, room: int) -> None:
        self.held[room].append(sequence)
        node = self.leaves + room
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room of at least ``length``: its number and its room."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # nothing lies to the right below this node's parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        sequence = self.held[room].pop()
        if not self.held[room]:
            while node and not (node < self.leaves and (self.any[2 * node] or self.any[2 * node + 1])):
                self.any[node] = 0
                node >>= 1
        return sequence, room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence of each piece and its place there; ``lengths`` must descend."""
    opened, open_ones, sequences, offsets = 0, OpenSequences(capacity), [], []
    for length in lengths:
        sequence, room = open_ones.take(length) or (opened, capacity)
        opened += sequence == opened
        sequences.append(sequence)
        offsets.append(capacity - room)
        open_ones.put(sequence, room - length)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` of each and its ``offset`` there, gapless from 0.

    ``pieces`` has a ``length`` between 1 and ``capacity``; its other columns come
    back as they are (columns named ``sequence_id`` or ``offset`` are replaced).  They
    are written once and read again, so leave out wide ones that aren't needed.  Equal rows are packed apart.
    """
    row, pieces = free_name(pieces, "row"), pieces.drop("sequence_id", "offset")
    numbered = stored(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    partial = numbered.where(F.col("length") < capacity).select(F.col(row).alias("row"), "length")
    groups = -(-partial.count() // GROUP_PIECES) or 1

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.lexsort((rows["row"], -rows["length"]))]
        sequences, offsets = best_fit(rows["length"].tolist(), capacity)
        return pd.DataFrame({"row": rows["row"].to_numpy(), "sequence_id": (key[0] << 32) + np.array(sequences), "offset": offsets})

    packed = (partial.groupBy(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("part"))
              .applyInPandas(run, "row long, sequence_id long, offset long").withColumnRenamed("row", row))
    return numbered.join(packed, row, "left").select(
        *pieces.columns, F.coalesce("sequence_id", -1 - F.col(row)).alias("sequence_id"), F.coalesce("offset", F.lit(0).cast("long")).alias("offset"))


_encodings: dict[str, tiktoken.Encoding] = {}


def encoding_of(vocabulary: str, digest: str) -> tiktoken.Encoding:
    """The worker's encoder for the text of a byte-level BPE vocabulary in JSON, whose ids must follow its merges."""
    if digest not in _encodings:
        spec = json.loads(vocabulary)
        names, byte_of = spec["model"]["vocab"], {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        merged = [names["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary don't follow its merges")
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(map(byte_of.__getitem__, name)): i for name, i in names.items() if name not in added}
        _encodings.clear()
        _encodings[digest] = tiktoken.Encoding(digest, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    return _encodings[digest]


def cut_documents(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document's pieces of at most ``capacity`` tokens.

    ``ids`` are little-endian unsigned 32-bit numbers; ``end_id`` ends each document.  Only
    longer documents are cut, into full pieces; the first one takes what is over.
    A null or empty text has ``end_id`` alone.  Equal rows are cut alike, and other columns
    are ignored, whatever their names.  ``vocabulary_file`` is read where the session runs.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        content = f.read()
    digest, sent = hashlib.sha256(content.encode()).hexdigest(), docs.sparkSession.sparkContext.broadcast(content)
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = encoding_of(sent.value, digest)
        for texts in batches:
            yield pd.Series([encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + end for text in texts])

    whole = docs.select(F.col(id_col).alias("doc_id"), encoded(F.coalesce(F.col(text_col), F.lit(""))).alias("all_ids"))
    sized = whole.withColumn("n", (F.octet_length("all_ids") / 4).cast("long")).withColumn("first", (F.col("n") - 1) % capacity + 1)
    cut = sized.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"cast((n - first) div {capacity} as int)"))).alias("piece"))
    cut = cut.withColumn("start", F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * F.lit(capacity)).cast("long"))
    cut = cut.withColumn("length", F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity).cast("long"))
    return cut.select("doc_id", "piece", "start", "length", F.expr("substring(all_ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids, doc_ids`` of packed pieces that carry their ``ids``: whole sequences, ready for training."""
    return (packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id"))).alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's pieces lie in sequences of 2,048 tokens, with a checksum of their ids."""
    pieces = cut_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)
    return pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), 2048)
