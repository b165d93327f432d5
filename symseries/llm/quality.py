"""Quality rules: fixed limits on words and repeats, then robust multivariate outliers.

Every document gets a vector of transformed text statistics.  For each
language and source, a minimum-covariance-determinant estimate finds the mean
and covariance of the ordinary documents: from each of several starts, every step
keeps the half of the documents with the smallest Mahalanobis distances and
estimates from them anew, until the determinant stays as it is.  The start that
reaches the smallest determinant wins (Rousseeuw and Van Driessen, 1999).  Junk
therefore doesn't widen the limits that are to catch it.  Documents too far from
the ordinary ones are rejected.

Everything is built-in SQL functions on columns.  Text is read once; the steps
work on a narrow table, and all groups are summed up before a shuffle, so a
source may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from symseries.llm.columns import bind, free_name, read_table, stored

SPACES = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: The statistics that are judged together; see ``vector``.
VECTOR = ["v_variety", "v_length", "v_marks", "v_capitals"]
#: The least standard deviation that is assumed, in the order of ``VECTOR``.
FLOOR = [0.005, 0.02, 0.01, 0.01]
GROUP = ["group_lang", "group_source"]
#: First distances, from how many deviations ``z`` each statistic lies off its median: by all, by the farthest, and by their sum.
STARTS = [lambda z: " + ".join(f"{x} * {x}" for x in z), lambda z: f"greatest({', '.join(z)})", " + ".join]
#: A determinant that falls by less than this share counts as settled.
SETTLED = 0.01
#: Up to so many words, the part of a hash that fits beside a position (49 bits) tells windows apart.
SHORT_TEXT = (1 << 15) - 1
#: Covariance of the nearest half of a four-dimensional normal sample, times this, is that of the sample.
HALF_TO_ALL = 2.11
#: A group counts this many average documents of its language as its own, and a language as many of all.
PRIOR_ROWS = 50


def words_of(text: Column) -> Column:
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE, -1))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Each window becomes one number: as much of its hash as fits above, its position below.  After
    sorting, equal windows are neighbours, so the work is that of a sort.  In long texts
    less of the hash fits, and the whole hashes of such neighbours are compared too.
    """

    def among(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        windows = F.transform(w, lambda x, i: F.call_function("shiftleft", F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), bits).bitwiseOR(i.cast("long")))
        return bind(F.sort_array(F.slice(windows, 1, F.size(w) - 2)), lambda s: covered(w, s, bits, low))

    def covered(w: Column, s: Column, bits: Column, low: Column) -> Column:
        def same(x: Column, y: Column) -> Column:
            return F.call_function("shiftright", x, bits) == F.call_function("shiftright", y, bits)

        again = F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
        def whole(x: Column) -> Column:
            at = x.bitwiseAND(low).cast("int")
            return F.struct(F.xxhash64(F.get(w, at), F.get(w, at + 1), F.get(w, at + 2)).alias("hash"), at.cast("long").alias("at"))

        equal = bind(F.sort_array(F.transform(again, whole)), lambda a: F.filter(a, lambda x, i: (
            F.coalesce(x["hash"] == F.get(a, i - 1)["hash"], F.lit(False)) | F.coalesce(x["hash"] == F.get(a, i + 1)["hash"], F.lit(False)))))
        places = F.sort_array(F.when(F.size(w) <= SHORT_TEXT, F.transform(again, lambda x: x.bitwiseAND(low))).otherwise(F.transform(equal, lambda x: x["at"])))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(places, start, lambda a, p: F.struct(p.alias("last"), (a["total"] + F.least(F.lit(3).cast("long"), p - a["last"])).alias("total")),
                           lambda a: a["total"])

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(bind(words, among))


def statistics(text: Column) -> list[Column]:
    """Counts of a text as columns; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = words_of(text)
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counts = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
        repeated_words(w).alias("n_repeat_words")))
    return [
        counts.alias("counts"),
        F.char_length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\x20\x09-\x0D]")).cast("long").alias("n_marks"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        bind(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
    ]


def vector() -> list[Column]:
    """Shares and lengths on scales on which ordinary documents spread evenly.

    They are the variety of words, their length, and the shares of marks
    (neither letters nor digits) and of capitals among the characters.
    """
    words, distinct, chars = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "n_distinct", "word_chars"))
    return [
        (F.log(distinct / words) / F.log(words + 1)).alias("v_variety"),
        F.log(chars / words).alias("v_length"),
        F.sqrt(F.col("n_marks") / chars).alias("v_marks"),
        F.sqrt(F.col("n_capitals") / chars).alias("v_capitals"),
    ]


D = range(len(VECTOR))
SUMS = ["n", *(f"s{i}" for i in D), *(f"p{i}{j}" for i in D for j in range(i + 1))]


def leaning(part: DataFrame, whole: DataFrame, on: list[str]) -> DataFrame:
    """``part`` with ``PRIOR_ROWS`` average rows of ``whole`` added to the sums of each group."""
    average = whole.selectExpr(*on, *(f"{PRIOR_ROWS} * {c} / n AS w_{c}" for c in SUMS))
    return part.join(average, on).selectExpr(*(c for c in part.columns if c not in SUMS), *(f"{c} + w_{c} AS {c}" for c in SUMS))


def estimates(ordinary: DataFrame) -> DataFrame:
    """For each group and start, the mean ``m_i``, the Cholesky factor ``l_ij`` of the covariance and the logarithm of its determinant.

    Small groups lean on their language, and small languages on all rows.
    """
    terms = ["1D", *VECTOR, *(f"{VECTOR[i]} * {VECTOR[j]}" for i in D for j in range(i + 1))]
    own = ordinary.groupBy(*GROUP, "start").agg(*(F.expr(f"sum({t}) AS {c}") for c, t in zip(SUMS, terms)))
    totals = [F.expr(f"sum({c}) AS {c}") for c in SUMS]
    by_lang = own.groupBy(GROUP[0], "start").agg(*totals)
    by_lang = leaning(by_lang, by_lang.groupBy("start").agg(*totals), ["start"])
    found = leaning(own, by_lang, [GROUP[0], "start"]).selectExpr(
        *GROUP, "start", *(f"s{i} / n AS m_{i}" for i in D),
        *(f"{HALF_TO_ALL} * (p{i}{j} / n - s{i} * s{j} / n / n) + {FLOOR[i] ** 2 if i == j else 0} AS c_{i}{j}" for i in D for j in range(i + 1)))
    for j in D:
        found = found.selectExpr("*", f"sqrt(greatest(c_{j}{j} {' '.join(f'- l_{j}{k} * l_{j}{k}' for k in range(j))}, {FLOOR[j] ** 2 / 4})) AS l_{j}{j}")
        found = found.selectExpr("*", *(f"(c_{i}{j} {' '.join(f'- l_{i}{k} * l_{j}{k}' for k in range(j))}) / l_{j}{j} AS l_{i}{j}" for i in D if i > j))
    return found.selectExpr(*GROUP, "start", *(c for c in found.columns if c[:2] in ("m_", "l_")), f"2 * ({' + '.join(f'ln(l_{i}{i})' for i in D)}) AS log_det")


def distances(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows``, once for each estimate of their group, with the squared Mahalanobis distance ``far`` from it (null without one).

    ``found`` is a written table with a few rows a group, so Spark knows its size and sends it to the rows.
    """
    out = rows.join(found, GROUP, "left")
    for i, v in enumerate(VECTOR):
        out = out.selectExpr("*", f"({v} - m_{i} {' '.join(f'- l_{i}{k} * z_{k}' for k in range(i))}) / l_{i}{i} AS z_{i}")
    return out.selectExpr(*rows.columns, "start", " + ".join(f"z_{i} * z_{i}" for i in D) + " AS far")


def ordinary_documents(rows: DataFrame) -> DataFrame:
    """The estimate with the smallest determinant that the nearest half of each group settles on."""
    quartiles = stored(rows.groupBy(GROUP[0]).agg(*(F.expr(f"percentile_approx({v}, array(0.25, 0.5, 0.75), 1000) AS q{i}") for i, v in enumerate(VECTOR))), "quartiles")
    off = [f"abs({v} - q{i}[1]) / greatest((q{i}[2] - q{i}[0]) / 1.349, {FLOOR[i]})" for i, v in enumerate(VECTOR)]
    deviations = rows.join(quartiles, GROUP[0]).selectExpr(*rows.columns, *(f"{z} AS z{i}" for i, z in enumerate(off)))
    first = ", ".join(start([f"z{i}" for i in D]) for start in STARTS)
    far = deviations.selectExpr(*rows.columns, f"posexplode(array({first})) AS (start, far)")
    found = None
    while True:
        half = stored(far.groupBy(*GROUP, "start").agg(F.percentile_approx("far", 0.5, 1000).alias("half")), "quality-half")
        new = stored(estimates(far.join(half, [*GROUP, "start"]).where("far <= half")), "quality-estimates")
        if found is not None:
            before = found.select(*GROUP, "start", F.col("log_det").alias("before"))
            if new.join(before, [*GROUP, "start"]).where(F.col("log_det") < F.col("before") - SETTLED).isEmpty():
                columns = [c for c in found.columns if c not in GROUP]
                return stored(found.groupBy(*GROUP).agg(F.min_by(F.struct(*columns), F.struct("log_det", "start")).alias("best")).select(*GROUP, "best.*"), "quality-best")
        found, far = new, distances(rows, new)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
          least_words: int = 50, most_repeated: int = 50, cutoff: float = 80.0) -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    The columns are ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, far, text_hash``.  ``base_failed``:
    fewer than ``least_words`` words, or more than ``most_repeated`` percent of
    them in repeated three-word windows.  Of the others, those stay whose
    squared distance ``far`` from the ordinary documents of their language and
    source is at most ``cutoff``.  That is far outside what chance gives (a
    value above 24 has a probability of 0.0001), because real statistics have
    longer tails than normal ones.

    Null and empty texts have no words and fail.  Null languages and sources
    form groups of their own.  Repeated rows are judged alike.  Other columns
    are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang_col), F.lit("")).alias(GROUP[0]),
                       F.coalesce(F.col(source_col), F.lit("")).alias(GROUP[1]),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"), *statistics(F.col(text_col)))
    rows = rows.select("*", "counts.*").drop("counts").select("*", *vector(), (
        (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))).alias("base_failed"))
    rows = stored(rows, "text-statistics")
    found = ordinary_documents(rows.where("not base_failed").select(*GROUP, *VECTOR))
    judged = distances(rows, found).withColumn("kept", ~F.col("base_failed") & (F.coalesce("far", F.lit(0.0)) <= cutoff))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "far", "text_hash")


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that ``judge`` rejects."""
    id_, hash_ = free_name(docs, "judged_id"), free_name(docs, "judged_hash")
    gone = judge(docs, id_col, text_col, **options).where("not kept").select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_)).distinct()
    same = F.col(id_col).eqNullSafe(F.col(id_)) & (F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))) == F.col(hash_))
    return docs.join(gone, same, "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_table(spark, tables_dir, "documents")).drop("text_hash")
