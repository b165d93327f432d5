"""Word features: tokens, bags of patterns, document frequency, TF-IDF and hashing.

A *document* is one series; its key is a list of columns (for stored word
files ``dataset, split, w, nb, a, row_idx``).  Bags are long tables of
``(key..., word, tf)`` holding only observed words, so the vocabulary width
``A^N`` never matters.  Per-series work (tokenizing, vocabulary checks,
bigrams) stays inside the series' row; shuffles happen only where a count
crosses series: term counts, document frequency and norms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sax
from ..sources.tables import FILE_KEY

DOC_KEY = FILE_KEY + ["row_idx"]
#: Number of hash buckets of the signed hashed bag.
HASH_BUCKETS = 1 << 20


def token_array(sentence: Column) -> Column:
    """Maximal runs of non-blank characters, in order (empty for null or blank text)."""
    return F.coalesce(F.regexp_extract_all(sentence, F.lit(r"\S+"), 0), F.array().cast("array<string>"))


def in_vocabulary(word: Column, nb: Column, a: Column) -> Column:
    """True when ``word`` has ``nb`` characters, each among the first ``a`` capitals."""
    letters_ok = F.forall(F.split(word, ""), lambda c: (F.ascii(c) >= 65) & (F.ascii(c) < a + 65))
    return (F.length(word) == nb) & letters_ok


def kept_array(sentence: Column, nb: Column, a: Column) -> Column:
    """Tokens of a sentence that belong to the file's vocabulary, in order."""
    return F.filter(token_array(sentence), lambda t: in_vocabulary(t, nb, a))


def tokens(df: DataFrame, keys: list[str], sentence: str = "sentence") -> DataFrame:
    """One row per token: ``keys + [pos, word]``."""
    return df.select(*keys, F.posexplode(token_array(F.col(sentence))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def kept_tokens(files: DataFrame, keys: list[str] = DOC_KEY) -> DataFrame:
    """Tokens of stored word files that belong to their file's vocabulary, with their position."""
    return (
        tokens(files, keys)
        .where(in_vocabulary(F.col("word"), F.col("nb"), F.col("a")))
    )


def bag_of_words(tok: DataFrame, keys: list[str], word: str = "word") -> DataFrame:
    """Term counts per document: ``keys + [word, tf]`` (partial aggregation before the shuffle)."""
    return tok.groupBy(*keys, word).agg(F.count(F.lit(1)).alias("tf"))


def document_counts(docs: DataFrame, group: list[str]) -> DataFrame:
    """``group + [n]``: number of documents per group, wordless documents included."""
    return docs.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))


def idf_column(n: Column, df: Column) -> Column:
    """Smoothed inverse document frequency ``ln((1 + n) / (1 + df)) + 1``."""
    return F.log((F.lit(1.0) + n) / (F.lit(1.0) + df)) + F.lit(1.0)


def word_idf(bags: DataFrame, counts: DataFrame, group: list[str], word: str = "word") -> DataFrame:
    """``group + [word, df, n, idf]`` for every word occurring in the group's bags."""
    df = bags.groupBy(*group, word).agg(F.count(F.lit(1)).alias("df"))
    return df.join(counts, group, "inner").select(
        *group, word, "df", "n", idf_column(F.col("n"), F.col("df")).alias("idf")
    )


def unit_scale(df: DataFrame, doc_key: list[str], value: str, out: str) -> DataFrame:
    """Divide ``value`` by the Euclidean norm of its document's values."""
    norm = F.sqrt(F.sum(F.col(value) * F.col(value)).over(Window.partitionBy(*doc_key)))
    return df.withColumn(out, F.col(value) / norm)


def tfidf(bags: DataFrame, idf: DataFrame, group: list[str], doc_key: list[str], word: str = "word") -> DataFrame:
    """Unit-length TF-IDF: ``doc_key + [word, tf, weight]``; bags of words without idf get none."""
    joined = bags.join(idf.select(*group, word, "idf"), group + [word], "inner")
    weighted = joined.withColumn("_r", F.col("tf") * F.col("idf"))
    return unit_scale(weighted, doc_key, "_r", "weight").select(*doc_key, word, "tf", "weight")


def hashed_bag(tok: DataFrame, doc_key: list[str], buckets: int = HASH_BUCKETS) -> DataFrame:
    """Signed hashed features, unit length: ``doc_key + [bucket, value]``; zero buckets dropped."""
    bucket, sign = sax.md5_bucket_sign(F.col("word"), buckets)
    summed = (
        tok.select(*doc_key, bucket.alias("bucket"), sign.alias("_sign"))
        .groupBy(*doc_key, "bucket").agg(F.sum("_sign").cast("double").alias("_v"))
        .where(F.col("_v") != 0)
    )
    return unit_scale(summed, doc_key, "_v", "value").select(*doc_key, "bucket", "value")


def bigram_array(words: Column) -> Column:
    """Consecutive pairs of an array of words, joined by one space (the array is evaluated once, not for each pair)."""
    return sax.let(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - 1, F.lit(1))),
        lambda i: F.when(F.size(w) > 1, F.concat_ws(" ", F.element_at(w, i), F.element_at(w, i + 1))),
    ))


def bigram_bags(files: DataFrame, keys: list[str] = DOC_KEY) -> DataFrame:
    """Counts of consecutive kept-word pairs per document: ``keys + [bigram, tf]``."""
    kept = kept_array(F.col("sentence"), F.col("nb"), F.col("a"))
    pairs = files.select(*keys, F.explode(bigram_array(kept)).alias("bigram")).where(F.col("bigram").isNotNull())
    return bag_of_words(pairs, keys, "bigram")


def approx_distinct_rsd(tolerance: float) -> float:
    """Relative standard deviation for HyperLogLog++ so the error stays well inside ``tolerance``."""
    return max(0.004, min(0.05, tolerance / 4))

