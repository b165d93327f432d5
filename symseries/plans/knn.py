"""Nearest-neighbour jobs: stored TF-IDF bags, hashed bags and raw numeric series.

The shipped classifier weights each split's bags by that split's own IDF,
measures Euclidean distance between unit vectors and takes the nearest
labelled training series.  All neighbour searches go through the blocked
exact joins of :mod:`symseries.operators.neighbors`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SHIPPED
from ..operators import encode, evaluate, features as feat, hashing, neighbors
from ..session import cut_lineage, stored
from ..sources import tables
from . import words as W

#: Neighbours listed per stored test series.
LIST_K = 3
#: Neighbours voting in the majority-vote classifier.
VOTE_K = 5
#: Neighbours per series in the training-set graph.
GRAPH_K = 5
#: Sakoe-Chiba band of the dynamic time warping distance.
DTW_BAND = 10
#: (w, nb, a) of the shipped setting as written in stored file names.
SHIPPED_SETTING = (SHIPPED.window, SHIPPED.nbins, SHIPPED.size)


def shipped_file() -> F.Column:
    """Word files written at the shipped setting."""
    return (F.col("w") == SHIPPED.window) & (F.col("nb") == SHIPPED.nbins) & (F.col("a") == SHIPPED.size)


def _paired_datasets(ids: DataFrame) -> DataFrame:
    """Datasets having both a train and a test file."""
    return ids.groupBy("dataset").agg(F.countDistinct("split").alias("_ns")).where("_ns = 2").select("dataset")


def shipped_files(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """(ids, vectors) of shipped-setting word files of datasets with a train and a test file.

    ``ids``: ``dataset, split, row_idx`` for every distinct row id (wordless
    included); ``vectors``: ``dataset, split, row_idx, word, weight``, per-split IDF.
    """
    rows = W.word_file_rows(spark, sf_dir, SHIPPED_SETTING).where(shipped_file())
    ids = rows.select("dataset", "split", "row_idx").distinct()
    ids = ids.join(_paired_datasets(ids), "dataset", "left_semi")
    kept = feat.kept_tokens(rows)
    bags = feat.bag_of_words(kept, feat.DOC_KEY)
    counts = feat.document_counts(rows.select(*feat.DOC_KEY).distinct(), tables.FILE_KEY)
    idf = feat.word_idf(bags, counts, tables.FILE_KEY)
    vecs = feat.tfidf(bags, idf, tables.FILE_KEY, feat.DOC_KEY).select("dataset", "split", "row_idx", "word", "weight")
    return cut_lineage(ids), cut_lineage(vecs)


def train_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``dataset, row_idx, label`` of train series with exactly one distinct non-null label."""
    return tables.read_labels(spark, sf_dir).where(F.col("split") == "train").select("dataset", "row_idx", "label")


def _split(df: DataFrame, split: str) -> DataFrame:
    return df.where(F.col("split") == split).drop("split")


def knn_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three nearest training series of every stored test series by TF-IDF distance."""
    ids, vecs = shipped_files(spark, sf_dir)
    nn = neighbors.knn_sparse(*_roles(ids, vecs), ["dataset"], LIST_K)
    return nn.select("dataset", F.col("query_id").alias("query_row_idx"),
                     F.col("neighbor_id").alias("neighbor_row_idx"), "distance", "rank")


def nearest_labelled(q_ids: DataFrame, q_vecs: DataFrame, c_ids: DataFrame, c_vecs: DataFrame,
                     labels: DataFrame, group: list[str], k: int, feature: str = "word",
                     value: str = "weight", unit_norm: bool = True) -> DataFrame:
    """``k`` nearest labelled candidates: ``group + [query_id, neighbor_id, distance, rank, label]``.

    Only labelled candidates take part, so unlabelled training series never
    crowd out labelled ones.
    """
    c_ids = c_ids.join(labels.withColumnRenamed("row_idx", "neighbor_id").select(*group, "neighbor_id"),
                       group + ["neighbor_id"], "left_semi")
    nn = neighbors.knn_sparse(q_ids, q_vecs, c_ids, c_vecs, group, k, feature=feature, value=value,
                              unit_norm=unit_norm)
    return nn.join(labels.withColumnRenamed("row_idx", "neighbor_id"), group + ["neighbor_id"], "inner")


def _roles(ids: DataFrame, vecs: DataFrame):
    q_ids = _split(ids, "test").withColumnRenamed("row_idx", "query_id")
    q_vecs = _split(vecs, "test").withColumnRenamed("row_idx", "query_id")
    c_ids = _split(ids, "train").withColumnRenamed("row_idx", "neighbor_id")
    c_vecs = _split(vecs, "train").withColumnRenamed("row_idx", "neighbor_id")
    return q_ids, q_vecs, c_ids, c_vecs


def _one_nn_prediction(nn: DataFrame) -> DataFrame:
    return nn.where(F.col("rank") == 1).select(
        "dataset", F.col("query_id").alias("row_idx"), F.col("neighbor_id").alias("neighbor_row_idx"),
        "distance", F.col("label").alias("prediction"),
    )


def classify_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest labelled training neighbour's class for every stored test series (per-split IDF)."""
    ids, vecs = shipped_files(spark, sf_dir)
    nn = nearest_labelled(*_roles(ids, vecs), train_labels(spark, sf_dir), ["dataset"], 1)
    return _one_nn_prediction(nn)


def knn_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Majority vote of the five nearest labelled training series (ties to the smallest label)."""
    ids, vecs = shipped_files(spark, sf_dir)
    nn = nearest_labelled(*_roles(ids, vecs), train_labels(spark, sf_dir), ["dataset"], VOTE_K)
    return evaluate.majority_vote(nn, ["dataset"], "query_id").withColumnRenamed("query_id", "row_idx")


def classify_train_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest labelled neighbour when test vectors reuse the training IDF."""
    rows = W.word_file_rows(spark, sf_dir, SHIPPED_SETTING).where(shipped_file())
    ids = rows.select("dataset", "split", "row_idx").distinct()
    ids = ids.join(_paired_datasets(ids), "dataset", "left_semi")
    vecs = W.tfidf_train_idf(spark, sf_dir).where(shipped_file()).select("dataset", "split", "row_idx", "word", "weight")
    nn = nearest_labelled(*_roles(ids, vecs), train_labels(spark, sf_dir), ["dataset"], 1)
    return _one_nn_prediction(nn)


def knn_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five nearest other series of every stored training series within its file."""
    rows = W.word_file_rows(spark, sf_dir, SHIPPED_SETTING).where(shipped_file() & (F.col("split") == "train"))
    ids = rows.select("dataset", "row_idx").distinct()
    kept = feat.kept_tokens(rows)
    bags = feat.bag_of_words(kept, feat.DOC_KEY)
    counts = feat.document_counts(rows.select(*feat.DOC_KEY).distinct(), tables.FILE_KEY)
    idf = feat.word_idf(bags, counts, tables.FILE_KEY)
    vecs = feat.tfidf(bags, idf, tables.FILE_KEY, feat.DOC_KEY).select("dataset", "row_idx", "word", "weight")
    nn = neighbors.knn_sparse(
        ids.withColumnRenamed("row_idx", "query_id"), vecs.withColumnRenamed("row_idx", "query_id"),
        ids.withColumnRenamed("row_idx", "neighbor_id"), vecs.withColumnRenamed("row_idx", "neighbor_id"),
        ["dataset"], GRAPH_K, exclude_self=True,
    )
    return nn.select("dataset", F.col("query_id").alias("row_idx"), F.col("neighbor_id").alias("neighbor_row_idx"),
                     "distance", "rank")


def hashed_knn_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest labelled training series by signed hashed features (every pair compared)."""
    rows = W.word_file_rows(spark, sf_dir, SHIPPED_SETTING).where(shipped_file())
    ids = rows.select("dataset", "split", "row_idx").distinct()
    ids = ids.join(_paired_datasets(ids), "dataset", "left_semi")
    hashed = feat.hashed_bag(feat.kept_tokens(rows), feat.DOC_KEY).select(
        "dataset", "split", "row_idx", "bucket", "value")
    nn = nearest_labelled(*_roles(ids, hashed), train_labels(spark, sf_dir), ["dataset"], 1,
                          feature="bucket", value="value")
    return _one_nn_prediction(nn)


def approx_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A near training series for every stored test series, with the pair's true distance.

    Only series that agree on a band of random hyperplanes are compared.  The bands are chosen for each
    dataset by trial, so that at least 90% of the answers are nearest ones.
    """
    ids, vecs = shipped_files(spark, sf_dir)
    nn = hashing.nearest_by_bands(*_roles(ids, vecs), ["dataset"])
    return nn.select("dataset", F.col("query_id").alias("query_row_idx"), F.col("neighbor_id").alias("neighbor_row_idx"), "distance")


# ---------------------------------------------------------------------------
# From raw numeric series
# ---------------------------------------------------------------------------

def series_tfidf(words: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame]:
    """(ids, vectors) from ``group + [row_idx, words]``; IDF and ``n`` per ``group``.

    ``n`` counts every document of the group, also those without a word.
    """
    words = stored(words.select(*group, "row_idx", "words"))
    ids = words.select(*group, "row_idx")
    tok = words.select(*group, "row_idx", F.explode("words").alias("word"))
    bags = feat.bag_of_words(tok, group + ["row_idx"])
    counts = feat.document_counts(ids, group)
    idf = feat.word_idf(bags, counts, group)
    vecs = feat.tfidf(bags, idf, group, group + ["row_idx"])
    return ids, stored(vecs)


def classify_from_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode raw series at the shipped setting, weight per split and take the nearest labelled series."""
    series = tables.read_series(spark, sf_dir)
    words = encode.series_words(series, SHIPPED)
    ids, vecs = series_tfidf(words, ["dataset", "split"])
    ids = ids.join(_paired_datasets(series.select("dataset", "split").distinct()), "dataset", "left_semi")
    labels = tables.read_labels(spark, sf_dir)
    tl = labels.where(F.col("split") == "train").select("dataset", "row_idx", "label")
    nn = nearest_labelled(*_roles(ids, vecs.select("dataset", "split", "row_idx", "word", "weight")), tl,
                          ["dataset"], 1)
    own = labels.where(F.col("split") == "test").select("dataset", "row_idx", F.col("label").alias("label"))
    return _one_nn_prediction(nn).join(own, ["dataset", "row_idx"], "left")


def _finite_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = tables.read_series(spark, sf_dir)
    return s.where((F.col("length") > 0) & encode.sax.all_finite(F.col("values")))


def _dense_classify(spark: SparkSession, sf_dir: str, metric: str) -> DataFrame:
    s = _finite_series(spark, sf_dir)
    s = s.join(_paired_datasets(s.select("dataset", "split").distinct()), "dataset", "left_semi")
    group = ["dataset", "length"] if metric == "euclidean" else ["dataset"]
    q = s.where(F.col("split") == "test").withColumnRenamed("row_idx", "query_id")
    c = s.where(F.col("split") == "train").withColumnRenamed("row_idx", "neighbor_id")
    nn = neighbors.knn_dense(q, c, group, 1, metric=metric, band=DTW_BAND)
    labels = train_labels(spark, sf_dir).withColumnRenamed("row_idx", "neighbor_id")
    return nn.join(labels, ["dataset", "neighbor_id"], "left").select(
        "dataset", F.col("query_id").alias("row_idx"), F.col("neighbor_id").alias("neighbor_row_idx"),
        "distance", F.col("label").alias("prediction"),
    )


def series_euclid_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest training series of equal length by Euclidean distance of raw values."""
    return _dense_classify(spark, sf_dir, "euclidean")


def series_dtw_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest training series by banded dynamic time warping (band 10)."""
    return _dense_classify(spark, sf_dir, "dtw")


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB), brute force over every pair; the tests compare
# ---------------------------------------------------------------------------

def _pairs_sql(labelled_only: bool) -> str:
    shipped = f"w = {SHIPPED.window} AND nb = {SHIPPED.nbins} AND a = {SHIPPED.size}"
    cand_filter = (f"JOIN ({tables.CLEAN_LABELS_SQL}) l ON l.split = 'train' AND l.dataset = r.dataset "
                   "AND l.row_idx = r.row_idx" if labelled_only else "")
    return f"""
WITH rows AS (SELECT DISTINCT dataset, split, row_idx FROM ({tables.WORD_FILE_ROWS_SQL}) WHERE {shipped}),
paired AS (SELECT dataset FROM rows GROUP BY dataset HAVING count(DISTINCT split) = 2),
v AS (SELECT * FROM ({W.TFIDF_VECTORS_SQL}) WHERE {shipped}),
norms AS (SELECT DISTINCT dataset, split, row_idx FROM v),
q AS (SELECT r.dataset, r.row_idx, CASE WHEN n.row_idx IS NULL THEN 0.0 ELSE 1.0 END AS qn
      FROM rows r JOIN paired USING (dataset)
      LEFT JOIN norms n ON n.dataset = r.dataset AND n.split = r.split AND n.row_idx = r.row_idx
      WHERE r.split = 'test'),
c AS (SELECT r.dataset, r.row_idx, CASE WHEN n.row_idx IS NULL THEN 0.0 ELSE 1.0 END AS cn
      FROM rows r JOIN paired USING (dataset) {cand_filter}
      LEFT JOIN norms n ON n.dataset = r.dataset AND n.split = r.split AND n.row_idx = r.row_idx
      WHERE r.split = 'train'),
dots AS (SELECT a.dataset, a.row_idx AS qi, b.row_idx AS ci, sum(a.weight * b.weight) AS dot
         FROM v a JOIN v b ON a.dataset = b.dataset AND a.word = b.word AND a.split = 'test' AND b.split = 'train'
         GROUP BY ALL),
pairs AS (SELECT q.dataset, q.row_idx AS query_row_idx, c.row_idx AS neighbor_row_idx,
                 q.qn + c.cn - 2 * COALESCE(d.dot, 0.0) AS d2
          FROM q JOIN c USING (dataset)
          LEFT JOIN dots d ON d.dataset = q.dataset AND d.qi = q.row_idx AND d.ci = c.row_idx)
SELECT *, sqrt(greatest(0.0, d2)) AS distance,
       row_number() OVER (PARTITION BY dataset, query_row_idx ORDER BY round(d2, 9), neighbor_row_idx) AS rank
FROM pairs
"""


KNN_NEIGHBORS_SQL = f"""
SELECT dataset, query_row_idx, neighbor_row_idx, distance, CAST(rank AS INTEGER) AS rank
FROM ({_pairs_sql(False)}) WHERE rank <= {LIST_K}
"""

CLASSIFY_DATASETS_SQL = f"""
SELECT p.dataset, p.query_row_idx AS row_idx, p.neighbor_row_idx, p.distance, l.label AS prediction
FROM ({_pairs_sql(True)}) p
JOIN ({tables.CLEAN_LABELS_SQL}) l ON l.split = 'train' AND l.dataset = p.dataset AND l.row_idx = p.neighbor_row_idx
WHERE p.rank = 1
"""

KNN_CLASSIFY_SQL = f"""
WITH n AS (
  SELECT p.dataset, p.query_row_idx, l.label
  FROM ({_pairs_sql(True)}) p
  JOIN ({tables.CLEAN_LABELS_SQL}) l ON l.split = 'train' AND l.dataset = p.dataset AND l.row_idx = p.neighbor_row_idx
  WHERE p.rank <= {VOTE_K}
), v AS (SELECT dataset, query_row_idx, label, count(*) AS votes FROM n GROUP BY ALL)
SELECT dataset, query_row_idx AS row_idx, label AS prediction, CAST(votes AS INTEGER) AS votes
FROM v QUALIFY row_number() OVER (PARTITION BY dataset, query_row_idx ORDER BY votes DESC, label) = 1
"""
