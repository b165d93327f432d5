"""Readers and writers for the CSV layouts an earlier single-machine tool wrote.

Those files keep settings and dataset numbers only in their names, e.g.
``dataset3/train_normalized.csv`` or ``dataset3/train_sax_w4_nb5_v5.csv``.
Each reader returns the same columns as the corresponding table in
:mod:`symseries.sources.tables` (``source_file`` is the last two path
components of the file), so every job runs unchanged on CSV input:

* numeric series: a header row, the index column, then one column per step;
* labels: a header row, the index, then the label;
* stored words: a header row, the index, then a sentence or one word per column;
* predictions: no header, one label per line, line ``j`` for the ``j``-th test series.

Schemas are declared, never inferred, so a blank first header cell and
integer-looking labels are read the same way in every file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _source_file() -> Column:
    return F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)


def _csv(spark: SparkSession, paths: str | list[str], schema: T.StructType, header: bool = True) -> DataFrame:
    return (
        spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
        .option("enforceSchema", True).csv(paths)
    )


def _width(spark: SparkSession, paths: str | list[str]) -> int:
    """Columns beside the index in the widest file, by the header lines (their index column has no name)."""
    lines = spark.read.text(paths).where(F.col("value").startswith(","))
    return lines.agg(F.max(F.size(F.split("value", ",")) - 1)).first()[0] or 0


def read_series_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Wide numeric series files as ``source_file, row_idx, t000, t001, ...``, as wide as the widest file."""
    columns = [f"t{i:03d}" for i in range(_width(spark, paths))]
    schema = T.StructType([T.StructField("row_idx", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in columns])
    return _csv(spark, paths, schema).select(_source_file().alias("source_file"), "row_idx", *columns)


def read_labels_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Labels files as ``source_file, row_idx, label`` (labels read as doubles)."""
    schema = T.StructType([T.StructField("row_idx", T.LongType()), T.StructField("label", T.DoubleType())])
    return _csv(spark, paths, schema).select(_source_file().alias("source_file"), "row_idx", "label")


def read_sentences_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stored word files in the sentence layout as ``source_file, row_idx, sentence``."""
    schema = T.StructType([T.StructField("row_idx", T.LongType()), T.StructField("sentence", T.StringType())])
    return _csv(spark, paths, schema).select(_source_file().alias("source_file"), "row_idx", "sentence")


def read_word_grid_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stored word files in the one-column-per-word layout as ``source_file, row_idx, w00, w01, ...``."""
    columns = [f"w{i:02d}" for i in range(_width(spark, paths))]
    schema = T.StructType([T.StructField("row_idx", T.LongType())] + [T.StructField(c, T.StringType()) for c in columns])
    return _csv(spark, paths, schema).select(_source_file().alias("source_file"), "row_idx", *columns)


def read_predictions_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Prediction files (no header, one label per line) as ``source_file, line_no, prediction``.

    Line numbers follow file order: rows are ordered by the start offset of
    the file split that read them, then by ``monotonically_increasing_id``,
    which grows within a split.
    """
    schema = T.StructType([T.StructField("prediction", T.DoubleType())])
    df = _csv(spark, paths, schema, header=False).select(
        _source_file().alias("source_file"), "prediction", F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    order = Window.partitionBy("source_file").orderBy("_blk", "_seq")
    return df.select("source_file", F.row_number().over(order).cast("long").alias("line_no"), "prediction")


def write_table_csv(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write a table as headed CSV files, one folder per partition value; reruns replace their partitions."""
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .partitionBy(*partition_by).csv(path)
    )
