"""Removes lines that an earlier document already has.

The lines seen so far are kept as hashes in sorted runs on levels.  A batch of
documents is merged against the runs; what they don't hold yet becomes a run
of its own on the lowest level.  When a level has ``fanout`` runs, they are
rewritten as one run of the next level, so there are few runs to merge with
and each hash is rewritten a few times at most.

Batches come in the order of document ids, so a run holds the first document
of each of its lines.  Everything is built-in SQL functions on columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from symseries.llm.columns import bind, free_name, read_table, stored

SPACES = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The id of rows without one, behind all others.
LAST = (1 << 63) - 1
KEY = ["hash1", "hash2"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    plain = F.octet_length(bare) == F.char_length(bare)  # lower() is faster, and right for ASCII text only
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, CAPITALS, CAPITALS.lower()))


class LineRuns:
    """The index of lines seen so far: ``hash1, hash2, first_id``, each line once."""

    def __init__(self, fanout: int = 2):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def all(self) -> DataFrame:
        return reduce(DataFrame.union, self.runs())

    def add(self, lines: DataFrame) -> None:
        """Add the lines (``hash1, hash2, id``) of a batch whose ids are not below those of earlier ones."""
        fresh = lines.groupBy(*KEY).agg(F.min("id").alias("first_id"))
        if self.levels:
            fresh = fresh.join(self.all().select(*KEY).hint("merge"), KEY, "left_anti")
        self._put(fresh, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._put(merged.repartition(*KEY), level + 1)


def without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the positions ``dropped`` (sorted, from 0), in linear time."""

    def stretch(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(dropped, i - 1) + 1)
        end = F.coalesce(F.get(dropped, i), F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 10,
                        batches: int = 4, fanout: int = 2) -> DataFrame:
    """``docs`` with the lines gone that a document with a smaller id has, and two columns more.

    The new columns are ``n_lines``, the lines before, and ``n_dropped``, with
    underscores in front if those names are taken.  Lines are compared by
    ``line_key``; those of fewer than ``least_chars`` characters always stay,
    and so do repeats inside the first document.  A null text becomes an
    empty one, which is one empty line.  Rows with the same id are one
    document, and rows without an id are together one that comes last.
    """
    n_lines, n_dropped = free_name(docs, "n_lines"), free_name(docs, "n_dropped")
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = [F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("text_hash")]

    cuts = docs.agg(F.percentile_approx(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)),
                                        [i / batches for i in range(1, batches)], 10_000)).first()[0] if batches > 1 else []
    batch = sum((F.col("id") > cut).cast("int") for cut in dict.fromkeys(cuts or [])) + F.lit(0)
    lines = docs.select(*row, F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    lines = lines.select("id", "text_hash", "pos", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= least_chars)
    lines = lines.select(F.xxhash64("key").alias("hash1"), F.xxhash64(F.lit(1), "key").alias("hash2"), "id", "text_hash", "pos")
    lines = stored(lines, "lines")

    index = LineRuns(fanout)
    for i in range(len(dict.fromkeys(cuts or [])) + 1):
        index.add(lines.where(batch == i))
    gone = (lines.join(index.all(), KEY).where("id > first_id").select("id", "text_hash", "pos").distinct()
            .groupBy("id", "text_hash").agg(F.array_sort(F.collect_list("pos")).alias("dropped")))

    id_, hash_, dropped = (free_name(docs, c) for c in ("row_id", "row_hash", "dropped"))
    gone = gone.toDF(id_, hash_, dropped)
    joined = docs.withColumns({id_: row[0], hash_: row[1]}).join(gone, [id_, hash_], "left")
    rest = bind(F.split(text, "\n", -1), lambda a: bind(F.col(dropped), lambda d: F.array_join(without(a, d), "\n")))
    columns = [F.when(F.col(dropped).isNull(), text).otherwise(rest).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    ends = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    return joined.select(*columns, (ends + 1).cast("long").alias(n_lines),
                         F.coalesce(F.when(F.col(dropped).isNotNull(), F.size(dropped)), F.lit(0)).cast("long").alias(n_dropped))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before, lines dropped and the digest of the text that stays, for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = r"""
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS pos FROM docs),
keyed AS (SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM numbered),
firsts AS (SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10 GROUP BY key),
marked AS (SELECT k.*, coalesce(k.doc_id > f.first_id, false) AS gone FROM keyed k LEFT JOIN firsts f USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
