"""Jobs over stored word files: catalog, tokens, bags, IDF, TF-IDF, hashing and motifs.

A stored word file is identified by its *file key* ``(dataset, split, w, nb,
a)`` parsed from its name; files whose names break the pattern are listed by
the catalog and skipped everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import cut_points, level_values
from ..operators import features as feat
from ..operators import mining
from ..sources import tables
from ..sources.tables import FILE_KEY

DOC_KEY = feat.DOC_KEY
#: Train document-frequency bounds of the pruned bags.
MIN_DF, MAX_DF_FRACTION = 2, 0.5
#: Relative error allowed for the approximate profile.
APPROX_TOLERANCE = 0.05
#: Words reported per class by the motif listing.
TOP_MOTIFS = 5
#: Largest symbolic distance listed by the word-pair search.
MINDIST_RADIUS = 1.0


def word_file_rows(spark: SparkSession, sf_dir: str, setting: tuple[int, int, int] | None = None) -> DataFrame:
    """Rows of valid stored sentence files with their file key.

    With ``setting = (w, nb, a)`` only files of that setting are read; the
    name suffix is a plain string predicate, so it reaches the Parquet scan
    as a pushed filter before the name is parsed.
    """
    df = tables.read(spark, sf_dir, "sax_sentences")
    if setting is not None:
        w, nb, a = setting
        df = df.where(F.col("source_file").endswith(f"_sax_w{w}_nb{nb}_v{a}.csv"))
    return tables.word_files(df)


def scan_dataset_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored word file with its parsed name, layout, row and series counts."""
    def catalog(df: DataFrame, layout: str) -> DataFrame:
        agg = df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("row_idx").alias("series")
        )
        return agg.select(
            "source_file", F.lit(layout).alias("layout"),
            F.col("source_file").rlike(tables.WORD_FILE).alias("valid"),
            *tables.word_file_key(), "rows", "series",
        )
    return catalog(tables.read(spark, sf_dir, "sax_sentences"), "sentence").unionByName(
        catalog(tables.read(spark, sf_dir, "sax_word_grid"), "grid")
    )


def tokenize_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordered whitespace-separated tokens of every stored sentence, case and length kept."""
    return feat.tokens(tables.read(spark, sf_dir, "sax_sentences"), ["source_file", "row_idx"])


def words_to_sentence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sentences joined from the one-column-per-word layout (null when no word)."""
    grid = tables.read(spark, sf_dir, "sax_word_grid")
    cols = tables.numbered_columns(grid, "w")
    joined = F.concat_ws(" ", *[F.col(c) for c in cols])
    any_word = F.greatest(*[F.col(c).isNotNull().cast("int") for c in cols], F.lit(0), F.lit(0)) == 1
    return grid.select("source_file", "row_idx", F.when(any_word, joined).alias("sentence"))


def kept_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feat.kept_tokens(word_file_rows(spark, sf_dir))


def vocabulary_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens that belong to their file's vocabulary of ``nb`` letters over ``a`` capitals."""
    return kept_tokens(spark, sf_dir).select(*FILE_KEY, "row_idx", "pos", "word")


def word_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct stored five-letter word as the vector of its letters' level values."""
    values = level_values(5)
    vmap = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(chr(65 + i)), F.lit(v))])
    words = (
        kept_tokens(spark, sf_dir)
        .where((F.col("nb") == 5) & (F.col("a") == 5))
        .select("word").distinct()
    )
    return words.select("word", F.transform(F.split("word", ""), lambda c: F.element_at(vmap, c)).alias("vector"))


def word_start_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last series position covered by every stored word (stride = window)."""
    tok = feat.tokens(word_file_rows(spark, sf_dir), ["source_file", "row_idx", "w"])
    start = F.col("pos").cast("long") * F.col("w")
    return tok.select("source_file", "row_idx", "pos", start.alias("start_pos"),
                      (start + F.col("w") - 1).alias("end_pos"))


def bags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feat.bag_of_words(kept_tokens(spark, sf_dir), DOC_KEY)


def bag_of_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count of every vocabulary word per stored series, per word file."""
    return bags(spark, sf_dir)


def file_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct series per valid word file, wordless series included."""
    rows = word_file_rows(spark, sf_dir).select(*DOC_KEY).distinct()
    return feat.document_counts(rows, FILE_KEY)


def idf_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feat.word_idf(bags(spark, sf_dir), file_counts(spark, sf_dir), FILE_KEY)


def word_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Document frequency and smoothed IDF of every word within its word file."""
    return idf_table(spark, sf_dir)


def tfidf_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unit-length TF-IDF per stored series, each file weighted by its own IDF."""
    return feat.tfidf(bags(spark, sf_dir), idf_table(spark, sf_dir), FILE_KEY, DOC_KEY)


def tfidf_train_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """TF-IDF where test files reuse the IDF of their dataset's train file (unseen words: df 0)."""
    b = bags(spark, sf_dir)
    counts = file_counts(spark, sf_dir)
    idf = feat.word_idf(b, counts, FILE_KEY)
    train = tfidf_vectors_from(b, idf).where(F.col("split") == "train")
    setting = ["dataset", "w", "nb", "a"]
    train_n = counts.where(F.col("split") == "train").select(*setting, F.col("n").alias("_n"))
    train_df = idf.where(F.col("split") == "train").select(*setting, "word", F.col("df").alias("_df"))
    test_b = b.where(F.col("split") == "test")
    test = (
        test_b.join(train_n, setting, "inner")
        .join(train_df, setting + ["word"], "left")
        .withColumn("_r", F.col("tf") * feat.idf_column(F.col("_n"), F.coalesce(F.col("_df"), F.lit(0))))
    )
    test = feat.unit_scale(test, DOC_KEY, "_r", "weight").select(*DOC_KEY, "word", "tf", "weight")
    return train.unionByName(test)


def tfidf_vectors_from(b: DataFrame, idf: DataFrame) -> DataFrame:
    return feat.tfidf(b, idf, FILE_KEY, DOC_KEY)


def hashed_bags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Signed, unit-length hashed word features per stored series (2^20 buckets, MD5)."""
    return feat.hashed_bag(kept_tokens(spark, sf_dir), DOC_KEY)


def prune_by_doc_freq(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bags restricted to words seen in at least 2 and at most half of the train series."""
    b = bags(spark, sf_dir)
    idf = idf_table(spark, sf_dir)
    setting = ["dataset", "w", "nb", "a"]
    keep = (
        idf.where((F.col("split") == "train") & (F.col("df") >= MIN_DF)
                  & (F.col("df") / F.col("n") <= MAX_DF_FRACTION))
        .select(*setting, "word")
    )
    return b.join(keep, setting + ["word"], "left_semi").select(*DOC_KEY, "word", "tf")


def word_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of consecutive kept-word pairs per stored series."""
    return feat.bigram_bags(word_file_rows(spark, sf_dir))


def approx_dataset_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact token count and HyperLogLog estimates of distinct words and worded series per file."""
    rsd = feat.approx_distinct_rsd(APPROX_TOLERANCE)
    return kept_tokens(spark, sf_dir).groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).cast("double").alias("approx_words"),
        F.approx_count_distinct("row_idx", rsd).cast("double").alias("approx_series"),
    )


def common_motifs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top five words by number of labelled train series containing them, per class and setting."""
    b = bags(spark, sf_dir).where(F.col("split") == "train")
    lab = tables.read_labels(spark, sf_dir).where(F.col("split") == "train").drop("split")
    counted = (
        b.join(lab, ["dataset", "row_idx"], "inner")
        .groupBy("dataset", "w", "nb", "a", "label", "word")
        .agg(F.count(F.lit(1)).alias("series_count"))
    )
    order = Window.partitionBy("dataset", "w", "nb", "a", "label").orderBy(F.desc("series_count"), "word")
    return (
        counted.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= TOP_MOTIFS)
        .select("dataset", "w", "nb", "a", "label", F.col("rank").cast("int"), "word", "series_count")
    )


def mindist_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of distinct stored five-letter words within symbolic distance 1."""
    words = (
        kept_tokens(spark, sf_dir)
        .where((F.col("nb") == 5) & (F.col("a") == 5))
        .select("word").distinct()
    )
    return mining.mindist_pairs(words, "ABCDE", cut_points(5), 5, MINDIST_RADIUS)


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB) stating what each job returns; the tests compare
# ---------------------------------------------------------------------------

_TOKENS = r"""
SELECT source_file, row_idx, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
FROM (SELECT source_file, row_idx, regexp_extract_all(COALESCE(sentence, ''), '\S+') AS toks FROM sax_sentences)
"""

_KEPT = rf"""
SELECT dataset, split, w, nb, a, row_idx, pos, word
FROM (SELECT f.*, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
      FROM (SELECT *, regexp_extract_all(COALESCE(sentence, ''), '\S+') AS toks
            FROM ({tables.WORD_FILE_ROWS_SQL})) f)
WHERE length(word) = nb
  AND len(list_filter(string_split(word, ''), lambda c: ascii(c) < 65 OR ascii(c) >= 65 + a)) = 0
"""

_BAGS = f"""
SELECT dataset, split, w, nb, a, row_idx, word, count(*) AS tf FROM ({_KEPT}) GROUP BY ALL
"""

_N = f"""
SELECT dataset, split, w, nb, a, count(DISTINCT row_idx) AS n FROM ({tables.WORD_FILE_ROWS_SQL}) GROUP BY ALL
"""

_IDF = f"""
SELECT b.dataset, b.split, b.w, b.nb, b.a, b.word, count(*) AS df, any_value(n.n) AS n,
       ln((1 + any_value(n.n)) / (1 + count(*))) + 1 AS idf
FROM ({_BAGS}) b JOIN ({_N}) n USING (dataset, split, w, nb, a)
GROUP BY b.dataset, b.split, b.w, b.nb, b.a, b.word
"""

_TFIDF = f"""
WITH r AS (SELECT b.*, b.tf * i.idf AS r FROM ({_BAGS}) b JOIN ({_IDF}) i USING (dataset, split, w, nb, a, word))
SELECT dataset, split, w, nb, a, row_idx, word, tf,
       r / sqrt(sum(r * r) OVER (PARTITION BY dataset, split, w, nb, a, row_idx)) AS weight
FROM r
"""

SCAN_DATASET_CATALOG_SQL = f"""
WITH f AS (
  SELECT source_file, 'sentence' AS layout, count(*) AS rows, count(DISTINCT row_idx) AS series
  FROM sax_sentences GROUP BY source_file
  UNION ALL
  SELECT source_file, 'grid' AS layout, count(*) AS rows, count(DISTINCT row_idx) AS series
  FROM sax_word_grid GROUP BY source_file
)
SELECT source_file, layout, regexp_matches(source_file, '{tables.WORD_FILE}') AS valid,
       CASE WHEN regexp_matches(source_file, '{tables.WORD_FILE}')
            THEN CAST(regexp_extract(source_file, '{tables.WORD_FILE}', 1) AS INTEGER) END AS dataset,
       CASE WHEN regexp_matches(source_file, '{tables.WORD_FILE}')
            THEN regexp_extract(source_file, '{tables.WORD_FILE}', 2) END AS split,
       CASE WHEN regexp_matches(source_file, '{tables.WORD_FILE}')
            THEN CAST(regexp_extract(source_file, '{tables.WORD_FILE}', 3) AS INTEGER) END AS w,
       CASE WHEN regexp_matches(source_file, '{tables.WORD_FILE}')
            THEN CAST(regexp_extract(source_file, '{tables.WORD_FILE}', 4) AS INTEGER) END AS nb,
       CASE WHEN regexp_matches(source_file, '{tables.WORD_FILE}')
            THEN CAST(regexp_extract(source_file, '{tables.WORD_FILE}', 5) AS INTEGER) END AS a,
       rows, series
FROM f
"""

TOKENIZE_SENTENCES_SQL = _TOKENS

WORDS_TO_SENTENCE_SQL = f"""
SELECT source_file, row_idx,
       CASE WHEN {" OR ".join(f"{c} IS NOT NULL" for c in tables.GRID_COLS)}
            THEN concat_ws(' ', {", ".join(tables.GRID_COLS)}) END AS sentence
FROM sax_word_grid
"""

VOCABULARY_FILTER_SQL = _KEPT

WORD_START_POSITIONS_SQL = f"""
SELECT t.source_file, t.row_idx, t.pos, CAST(t.pos AS BIGINT) * f.w AS start_pos,
       CAST(t.pos AS BIGINT) * f.w + f.w - 1 AS end_pos
FROM ({_TOKENS}) t
JOIN (SELECT DISTINCT source_file, CAST(regexp_extract(source_file, '{tables.WORD_FILE}', 3) AS INTEGER) AS w
      FROM sax_sentences WHERE regexp_matches(source_file, '{tables.WORD_FILE}')) f USING (source_file)
"""

BAG_OF_PATTERNS_SQL = _BAGS

WORD_IDF_SQL = _IDF

TFIDF_VECTORS_SQL = _TFIDF

TFIDF_TRAIN_IDF_SQL = f"""
WITH b AS ({_BAGS}), n AS ({_N}), i AS ({_IDF}),
test AS (
  SELECT b.*, b.tf * (ln((1 + n.n) / (1 + COALESCE(i.df, 0))) + 1) AS r
  FROM b
  JOIN n ON n.split = 'train' AND n.dataset = b.dataset AND n.w = b.w AND n.nb = b.nb AND n.a = b.a
  LEFT JOIN i ON i.split = 'train' AND i.dataset = b.dataset AND i.w = b.w AND i.nb = b.nb AND i.a = b.a
             AND i.word = b.word
  WHERE b.split = 'test'
)
SELECT * FROM ({_TFIDF}) WHERE split = 'train'
UNION ALL
SELECT dataset, split, w, nb, a, row_idx, word, tf,
       r / sqrt(sum(r * r) OVER (PARTITION BY dataset, split, w, nb, a, row_idx)) AS weight
FROM test
"""

HASHED_BAGS_SQL = f"""
WITH h AS (
  SELECT dataset, split, w, nb, a, row_idx,
         CAST('0x' || substr(md5(word), 1, 8) AS UBIGINT) AS hv
  FROM ({_KEPT})
), s AS (
  SELECT dataset, split, w, nb, a, row_idx, CAST(hv % 1048576 AS INTEGER) AS bucket,
         CAST(sum(CASE WHEN hv < 2147483648 THEN 1 ELSE -1 END) AS DOUBLE) AS v
  FROM h GROUP BY ALL HAVING sum(CASE WHEN hv < 2147483648 THEN 1 ELSE -1 END) <> 0
)
SELECT dataset, split, w, nb, a, row_idx, bucket,
       v / sqrt(sum(v * v) OVER (PARTITION BY dataset, split, w, nb, a, row_idx)) AS value
FROM s
"""

PRUNE_BY_DOC_FREQ_SQL = f"""
SELECT b.dataset, b.split, b.w, b.nb, b.a, b.row_idx, b.word, b.tf
FROM ({_BAGS}) b
WHERE EXISTS (SELECT 1 FROM ({_IDF}) i
              WHERE i.split = 'train' AND i.dataset = b.dataset AND i.w = b.w AND i.nb = b.nb AND i.a = b.a
                AND i.word = b.word AND i.df >= {MIN_DF} AND i.df / i.n <= {MAX_DF_FRACTION})
"""

WORD_BIGRAMS_SQL = f"""
WITH k AS (SELECT *, lead(word) OVER (PARTITION BY dataset, split, w, nb, a, row_idx ORDER BY pos) AS nxt
           FROM ({_KEPT}))
SELECT dataset, split, w, nb, a, row_idx, word || ' ' || nxt AS bigram, count(*) AS tf
FROM k WHERE nxt IS NOT NULL GROUP BY ALL
"""

WORD_VECTORS_SQL = f"""
SELECT DISTINCT word,
       list_transform(string_split(word, ''),
                      lambda c: CAST([{", ".join(str(v) for v in level_values(5))}] AS DOUBLE[])[ascii(c) - 64])
         AS vector
FROM ({_KEPT}) WHERE nb = 5 AND a = 5
"""

COMMON_MOTIFS_SQL = f"""
WITH c AS (
  SELECT b.dataset, b.w, b.nb, b.a, l.label, b.word, count(*) AS series_count
  FROM ({_BAGS}) b JOIN ({tables.CLEAN_LABELS_SQL}) l
    ON l.split = 'train' AND l.dataset = b.dataset AND l.row_idx = b.row_idx
  WHERE b.split = 'train'
  GROUP BY ALL
)
SELECT dataset, w, nb, a, label, CAST(rank AS INTEGER) AS rank, word, series_count FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, w, nb, a, label ORDER BY series_count DESC, word) AS rank
  FROM c) WHERE rank <= {TOP_MOTIFS}
"""

MINDIST_PAIRS_SQL = f"""
WITH v AS (SELECT DISTINCT word FROM ({_KEPT}) WHERE nb = 5 AND a = 5),
c AS (SELECT {cut_points(5)} AS cuts),
p AS (
  SELECT v1.word AS word1, v2.word AS word2,
         sqrt(list_sum(list_transform(range(1, 6), lambda k:
           CASE WHEN abs(ascii(substr(v1.word, k, 1)) - ascii(substr(v2.word, k, 1))) <= 1 THEN 0.0
                ELSE power(c.cuts[greatest(ascii(substr(v1.word, k, 1)), ascii(substr(v2.word, k, 1))) - 65]
                     - c.cuts[least(ascii(substr(v1.word, k, 1)), ascii(substr(v2.word, k, 1))) - 64], 2) END)))
           AS mindist
  FROM v v1 JOIN v v2 ON v1.word < v2.word CROSS JOIN c
)
SELECT * FROM p WHERE mindist <= {MINDIST_RADIUS}
"""
