"""Jobs over the numeric series: canonical arrays, rejection, windows and words.

Each public function takes a session and the folder holding the input tables
and returns a DataFrame; nothing is collected.  Encoding is row-local, so the
only shuffles are the de-duplication of repeated input rows and, where a job
needs it, the label join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..config import SHIPPED, cut_points
from ..functions import sax
from ..operators import encode, settings
from ..sources import tables

KEY = encode.SERIES_KEY

#: Window and stride of the overlapping-window listing.
OVERLAP_WINDOW, OVERLAP_STRIDE = 8, 4
#: Target word count of the fixed-length encoding and its word setting.
FIXED_WORDS, FIXED_NBINS, FIXED_ALPHABET = 16, 4, "ABCD"
#: Series per data file in a trial run.
HEAD_ROWS = 10


def series_from_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One ordered array per series, with dataset and split parsed from the file name."""
    return tables.read_series(spark, sf_dir)


def reject_bad_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Series whose shipped-setting windows hold a null, NaN or infinity, with the first such position."""
    return encode.reject_bad_series(tables.read_series(spark, sf_dir))


def sax_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SAX words of every accepted series at the shipped setting, one row per window."""
    return encode.sax_words(tables.read_series(spark, sf_dir), SHIPPED)


def sliding_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlapping windows of 8 points every 4 points, raw values kept."""
    return encode.sliding_windows(tables.read_series(spark, sf_dir), OVERLAP_WINDOW, OVERLAP_STRIDE)


def _shipped_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    ok = encode.accepted_series(tables.read_series(spark, sf_dir), SHIPPED.window, SHIPPED.stride)
    return encode.sliding_windows(ok, SHIPPED.window, SHIPPED.stride)


def window_znorm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean, deviation and z-normalized values of every shipped-setting window."""
    return encode.window_znorm(_shipped_windows(spark, sf_dir), SHIPPED.window)


def window_paa(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piecewise averages (5 bins) of every shipped-setting window."""
    return encode.window_paa(_shipped_windows(spark, sf_dir), SHIPPED.window, SHIPPED.nbins)


def head_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten series with the smallest row ids of every data file, for a trial run.

    A top-k per file: ``row_number`` over ``(dataset, split)`` runs as a
    window-group limit, so each partition keeps only ten rows per file before
    the final sort.
    """
    s = tables.read_series(spark, sf_dir)
    w = Window.partitionBy("dataset", "split").orderBy("row_idx")
    return s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= HEAD_ROWS).drop("_rn")


def attach_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Series paired with their one distinct label by dataset, split and row id."""
    s = tables.read_series(spark, sf_dir).select(*KEY)
    return s.join(tables.read_labels(spark, sf_dir), KEY, "inner")


def distinct_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct non-null training labels of every dataset."""
    lab = tables.read(spark, sf_dir, "series_labels")
    return (
        lab.select(*tables.labels_file_key(), "label")
        .where((F.col("split") == "train") & F.col("label").isNotNull())
        .select("dataset", (F.col("label") + F.lit(0.0)).alias("label"))
        .distinct()
    )


def dataset_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, series, lengths, labelled series, classes and rejected series per dataset split."""
    wide = tables.read(spark, sf_dir, "series_wide")
    rows = (
        wide.select(*tables.numeric_file_key())
        .where(F.col("dataset").isNotNull())
        .groupBy("dataset", "split").agg(F.count(F.lit(1)).alias("rows"))
    )
    s = tables.series_from_wide(wide)
    bad = sax.first_bad_windowed_pos("values", "length", "_w", "_s")
    per_series = s.select(
        *KEY, "length",
        F.expr(f"{SHIPPED.window}").alias("_w"), F.expr(f"{SHIPPED.stride}").alias("_s"), "values",
    ).select(*KEY, "length", bad.isNotNull().alias("rejected"))
    lab = tables.read_labels(spark, sf_dir)
    joined = per_series.join(lab, KEY, "left")
    prof = joined.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("series"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.count("label").alias("labeled"),
        F.countDistinct("label").alias("classes"),
        F.sum(F.col("rejected").cast("long")).alias("rejected"),
    )
    return rows.join(prof, ["dataset", "split"], "inner").select(
        "dataset", "split", "rows", "series", "min_length", "max_length", "labeled", "classes", "rejected"
    )


def label_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each labels file checked against its data file: repeats, nulls, conflicts, orphans, gaps."""
    s = tables.read_series(spark, sf_dir).select(*KEY)
    files = s.select("dataset", "split").distinct()
    lab = (
        tables.read(spark, sf_dir, "series_labels")
        .select(*tables.labels_file_key(), "row_idx", "label")
        .where(F.col("dataset").isNotNull())
    )
    per_row = lab.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("label").alias("n_nonnull"),
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
    )
    rows_with_series = per_row.join(s.withColumn("_has_series", F.lit(True)), KEY, "full")
    agg = rows_with_series.groupBy("dataset", "split").agg(
        F.sum(F.coalesce("n_lines", F.lit(0))).cast("long").alias("lines"),
        F.count("n_lines").alias("distinct_rows"),
        F.count(F.when(F.col("n_lines").isNotNull() & (F.col("n_nonnull") == 0), 1)).alias("null_labels"),
        F.count(F.when(F.col("lo") != F.col("hi"), 1)).alias("conflicting"),
        F.count(F.when(F.col("n_lines").isNotNull() & F.col("_has_series").isNull(), 1)).alias("orphans"),
        F.count(F.when(F.col("_has_series") & F.coalesce(F.col("n_nonnull"), F.lit(0)).eqNullSafe(0), 1)).alias("unlabeled"),
    )
    out = files.join(agg, ["dataset", "split"], "left")
    return out.select(
        F.format_string("dataset%d/%s_labels.csv", "dataset", "split").alias("source_file"),
        "dataset", "split",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("lines", "distinct_rows", "null_labels", "conflicting", "orphans", "unlabeled")],
    )


def config_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every encoding setting with resolved defaults and the reason it is unusable, if any."""
    return settings.validate_configs(tables.read(spark, sf_dir, "encode_configs"))


def paa_bin_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each window offset in each letter's bin, for every valid setting."""
    return settings.paa_bin_weights(tables.read(spark, sf_dir, "encode_configs"))


def alphabet_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Letters, Gaussian intervals and representative values of every valid setting."""
    return settings.alphabet_levels(tables.read(spark, sf_dir, "encode_configs"))


def sax_vocabulary(spark: SparkSession, sf_dir: str, config_id: int = 1) -> DataFrame:
    """Every word of one setting with its feature index, in product order.

    The index of a word is ``sum(level[j] * A^(N-1-j))``; rows are generated
    by ``spark.range`` so the vocabulary is never built on the driver.
    """
    cfg = settings.valid_configs(tables.read(spark, sf_dir, "encode_configs")).where(F.col("config_id") == config_id)
    row = cfg.select("nbins", "alphabet_size", "alphabet").first()
    if row is None:
        raise ValueError(f"setting {config_id} is missing or invalid")
    n, a, alpha = row.nbins, row.alphabet_size, row.alphabet
    if a ** n >= 2 ** 63:
        raise ValueError("vocabulary too large for a 64-bit index")
    ids = spark.range(a ** n).withColumnRenamed("id", "word_id")
    letters = [
        F.lit(alpha).substr((F.floor(F.col("word_id") / F.lit(a ** (n - 1 - j))) % a + 1).cast("int"), F.lit(1))
        for j in range(n)
    ]
    return ids.select(F.col("word_id").cast("long"), F.concat(*letters).alias("word"))


def quantize_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each finite sensor value mapped to a letter of ABCD by right-closed Gaussian intervals."""
    r = tables.read(spark, sf_dir, "readings")
    cuts = cut_points(4)
    return (
        r.where(sax.is_finite(F.col("value")))
        .select("reading_id", sax.letter_of(F.col("value"), cuts, "ABCD").alias("letter"))
        .dropDuplicates(["reading_id"])
    )


def sax_fixed_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One symbolic string of about sixteen words per series; the window follows the length."""
    s = tables.read_series(spark, sf_dir)
    finite = sax.all_finite(F.col("values"))
    w = F.ceil(F.col("length") / F.lit(FIXED_WORDS)).cast("int")
    staged = (
        s.where((F.col("length") >= 1) & finite)
        .select(
            *KEY, "values", "length", w.alias("_w"), w.alias("_s"), F.lit(FIXED_NBINS).alias("_n"),
            F.array(*[F.lit(c) for c in cut_points(len(FIXED_ALPHABET))]).alias("_cuts"),
            F.lit(FIXED_ALPHABET).alias("_alpha"),
        )
    )
    words = sax.words_expr("values", "length", "_w", "_s", "_n", "_cuts", "_alpha")
    return staged.select(
        *KEY,
        F.col("_w").alias("window"),
        (F.floor((F.col("length") - F.col("_w")) / F.col("_w")) + 1).cast("int").alias("n_words"),
        F.array_join(words, "").alias("sax"),
    )


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) stating what each job returns; the tests compare
# ---------------------------------------------------------------------------

def _windows_sql(window: int, stride: int, accepted_only: bool) -> str:
    """Windows of the canonical series; optionally only series without a bad windowed value."""
    nwin = f"CASE WHEN length >= {window} THEN (length - {window}) // {stride} + 1 ELSE 0 END"
    bad = (f"len(list_filter(range(0, length), lambda p: (p - least(p // {stride}, nwin - 1) * {stride} < {window})"
           f" AND (\"values\"[p + 1] IS NULL OR isnan(\"values\"[p + 1]) OR isinf(\"values\"[p + 1])))) > 0")
    keep = f"WHERE nwin = 0 OR NOT ({bad})" if accepted_only else ""
    return f"""
WITH s AS ({tables.CANONICAL_SERIES_SQL}),
n AS (SELECT *, {nwin} AS nwin FROM s),
ok AS (SELECT * FROM n {keep}),
wi AS (SELECT dataset, split, row_idx, "values", unnest(range(0, nwin)) AS word_idx FROM ok WHERE nwin > 0)
SELECT dataset, split, row_idx, CAST(word_idx AS INTEGER) AS word_idx,
       CAST(word_idx * {stride} AS INTEGER) AS start_pos,
       "values"[word_idx * {stride} + 1 : word_idx * {stride} + {window}] AS win
FROM wi
"""


def _sax_sql(window: int, stride: int, nbins: int, cuts: list[float], alphabet: str) -> str:
    """Per window: mean, sd, z, paa and word, following the formulas literally."""
    xs = [f"win[{i + 1}]" for i in range(window)]
    mean = f"(({' + '.join(xs)}) / {float(window)})"
    var = " + ".join(f"({x} - mean) * ({x} - mean)" for x in xs)
    zs = [f"CASE WHEN flat THEN 0.0 ELSE ({x} - mean) / (sd + 1e-10) END" for x in xs]
    from ..config import overlap
    paa = []
    for j in range(nbins):
        terms = [f"z[{i + 1}] * {float(overlap(i, j, window, nbins))}" for i in range(window)
                 if overlap(i, j, window, nbins) > 0]
        paa.append(f"round(({' + '.join(terms)}) / {float(window)}, 9)")
    levels = [" + ".join(f"CAST(p[{j + 1}] > {c} AS INTEGER)" for c in cuts) for j in range(nbins)]
    word = " || ".join(f"substr('{alphabet}', ({lv}) + 1, 1)" for lv in levels)
    return f"""
WITH w AS ({_windows_sql(window, stride, True)}),
m AS (SELECT *, {mean} AS mean, list_min(win) = list_max(win) AS flat FROM w),
sd AS (SELECT *, sqrt(({var}) / {float(window)}) AS sd FROM m),
zz AS (SELECT *, [{", ".join(zs)}] AS z FROM sd),
pp AS (SELECT *, [{", ".join(paa)}] AS p FROM zz)
SELECT dataset, split, row_idx, word_idx, start_pos, mean, sd, z, p AS paa, {word} AS word FROM pp
"""


SERIES_FROM_WIDE_SQL = tables.CANONICAL_SERIES_SQL

REJECT_BAD_SERIES_SQL = f"""
WITH s AS ({tables.CANONICAL_SERIES_SQL}),
n AS (SELECT *, CASE WHEN length >= {SHIPPED.window} THEN (length - {SHIPPED.window}) // {SHIPPED.stride} + 1
                     ELSE 0 END AS nwin FROM s),
p AS (SELECT dataset, split, row_idx, "values", unnest(range(0, nwin * {SHIPPED.window})) AS pos FROM n WHERE nwin > 0),
b AS (SELECT dataset, split, row_idx, min(pos) AS first_bad_pos, any_value("values") AS v FROM p
      WHERE "values"[pos + 1] IS NULL OR isnan("values"[pos + 1]) OR isinf("values"[pos + 1]) GROUP BY ALL)
SELECT dataset, split, row_idx, CAST(first_bad_pos AS INTEGER) AS first_bad_pos,
       CASE WHEN v[first_bad_pos + 1] IS NULL THEN 'null' WHEN isnan(v[first_bad_pos + 1]) THEN 'nan'
            ELSE 'infinite' END AS reason
FROM b
"""

SAX_WORDS_SQL = f"""
SELECT dataset, split, row_idx, word_idx, start_pos, word
FROM ({_sax_sql(SHIPPED.window, SHIPPED.stride, SHIPPED.nbins, cut_points(5), "ABCDE")})
"""

WINDOW_ZNORM_SQL = f"""
SELECT dataset, split, row_idx, word_idx, mean, sd, z
FROM ({_sax_sql(SHIPPED.window, SHIPPED.stride, SHIPPED.nbins, cut_points(5), "ABCDE")})
"""

WINDOW_PAA_SQL = f"""
SELECT dataset, split, row_idx, word_idx, paa
FROM ({_sax_sql(SHIPPED.window, SHIPPED.stride, SHIPPED.nbins, cut_points(5), "ABCDE")})
"""

SLIDING_WINDOWS_SQL = f"""
SELECT dataset, split, row_idx, word_idx, start_pos, win AS "values"
FROM ({_windows_sql(OVERLAP_WINDOW, OVERLAP_STRIDE, False)})
"""

HEAD_SERIES_SQL = f"""
SELECT * FROM ({tables.CANONICAL_SERIES_SQL})
QUALIFY row_number() OVER (PARTITION BY dataset, split ORDER BY row_idx) <= {HEAD_ROWS}
"""

ATTACH_LABELS_SQL = f"""
SELECT s.dataset, s.split, s.row_idx, l.label
FROM ({tables.CANONICAL_SERIES_SQL}) s JOIN ({tables.CLEAN_LABELS_SQL}) l USING (dataset, split, row_idx)
"""

DISTINCT_CLASSES_SQL = f"""
SELECT DISTINCT CAST(regexp_extract(source_file, '{tables.LABELS_FILE}', 1) AS INTEGER) AS dataset, label
FROM series_labels
WHERE regexp_matches(source_file, '{tables.LABELS_FILE}')
  AND regexp_extract(source_file, '{tables.LABELS_FILE}', 2) = 'train' AND label IS NOT NULL
"""

SAX_VOCABULARY_SQL = """
SELECT CAST(i AS BIGINT) AS word_id,
       substr('ABCDE', CAST(i // 625 % 5 AS INTEGER) + 1, 1) || substr('ABCDE', CAST(i // 125 % 5 AS INTEGER) + 1, 1) ||
       substr('ABCDE', CAST(i // 25 % 5 AS INTEGER) + 1, 1) || substr('ABCDE', CAST(i // 5 % 5 AS INTEGER) + 1, 1) ||
       substr('ABCDE', CAST(i % 5 AS INTEGER) + 1, 1) AS word
FROM range(0, 3125) t(i)
"""

QUANTIZE_VALUES_SQL = f"""
SELECT DISTINCT reading_id,
       substr('ABCD', CAST(value > {cut_points(4)[0]} AS INTEGER) + CAST(value > {cut_points(4)[1]} AS INTEGER)
                      + CAST(value > {cut_points(4)[2]} AS INTEGER) + 1, 1) AS letter
FROM readings
WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
"""
