"""Scans of the stored inputs, with declared schemas and file-name parsing.

The inputs are tables whose ``source_file`` column carries the name of the
CSV an earlier tool wrote.  Settings and dataset numbers live only in those
names, so every scan parses them with ``regexp_extract`` (a JVM expression
that Catalyst can push through projections) instead of trusting any order.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns that the reference SQL below expects; the jobs take any number of them.
WIDE_COLUMNS, GRID_COLUMNS = 144, 32
SAMPLE_COLS = [f"t{i:03d}" for i in range(WIDE_COLUMNS)]
GRID_COLS = [f"w{i:02d}" for i in range(GRID_COLUMNS)]

#: Tables with fixed columns.  ``series_wide`` and ``sax_word_grid`` are as wide as their longest series.
SCHEMAS: dict[str, T.StructType] = {
    "series_labels": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("label", T.DoubleType()),
    ]),
    "sax_sentences": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("sentence", T.StringType()),
    ]),
    "prediction_files": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
    ]),
    "readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "devices": T.StructType([
        T.StructField("device_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("commissioned_at", T.TimestampType()),
    ]),
    "search_scores": T.StructType([
        T.StructField("search_id", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("dataset", T.IntegerType()),
        T.StructField("estimator", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]),
    "encode_configs": T.StructType([
        T.StructField("config_id", T.IntegerType()),
        T.StructField("window", T.IntegerType()),
        T.StructField("stride", T.IntegerType()),
        T.StructField("nbins", T.IntegerType()),
        T.StructField("alphabet_size", T.IntegerType()),
        T.StructField("alphabet", T.StringType()),
    ]),
    "csv_lines": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "query_shapes": T.StructType([
        T.StructField("shape_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("points", T.ArrayType(T.DoubleType())),
    ]),
}

# File-name patterns (anchored, case-sensitive).
NUMERIC_FILE = r"^dataset([0-9]+)/(train|test)_normalized\.csv$"
LABELS_FILE = r"^dataset([0-9]+)/(train|test)_labels\.csv$"
WORD_FILE = r"^dataset([0-9]+)/(train|test)_sax_w([0-9]+)_nb([0-9]+)_v([0-9]+)\.csv$"
PREDICTION_FILE = (
    r"^test_output/results_dataset([0-9]+)_(.+)_w([0-9]+)_nb([0-9]+)_a([0-9]+)_s([0-9.]+)_e([0-9.]+)\.csv$"
)

#: Key of one stored word file: dataset, split and its encoding setting.
FILE_KEY = ["dataset", "split", "w", "nb", "a"]


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, or the stored one if its width varies."""
    path = os.path.join(sf_dir, f"{name}.parquet")
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def _group(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx)


def _int_group(col: Column, pattern: str, idx: int) -> Column:
    return F.when(col.rlike(pattern), _group(col, pattern, idx).try_cast("int"))


def numeric_file_key(col: Column | None = None) -> list[Column]:
    """``dataset``, ``split`` of a numeric data file name (null when it does not match)."""
    col = F.col("source_file") if col is None else col
    ok = col.rlike(NUMERIC_FILE)
    return [
        _int_group(col, NUMERIC_FILE, 1).alias("dataset"),
        F.when(ok, _group(col, NUMERIC_FILE, 2)).alias("split"),
    ]


def labels_file_key(col: Column | None = None) -> list[Column]:
    col = F.col("source_file") if col is None else col
    ok = col.rlike(LABELS_FILE)
    return [
        _int_group(col, LABELS_FILE, 1).alias("dataset"),
        F.when(ok, _group(col, LABELS_FILE, 2)).alias("split"),
    ]


def word_file_key(col: Column | None = None) -> list[Column]:
    """``dataset, split, w, nb, a`` of a stored word file name, null when invalid."""
    col = F.col("source_file") if col is None else col
    ok = col.rlike(WORD_FILE)
    return [
        _int_group(col, WORD_FILE, 1).alias("dataset"),
        F.when(ok, _group(col, WORD_FILE, 2)).alias("split"),
        _int_group(col, WORD_FILE, 3).alias("w"),
        _int_group(col, WORD_FILE, 4).alias("nb"),
        _int_group(col, WORD_FILE, 5).alias("a"),
    ]


def prediction_file_key(col: Column | None = None) -> list[Column]:
    col = F.col("source_file") if col is None else col
    ok = col.rlike(PREDICTION_FILE)
    return [
        _int_group(col, PREDICTION_FILE, 1).alias("dataset"),
        F.when(ok, _group(col, PREDICTION_FILE, 6)).alias("run_start"),
        F.when(ok, _group(col, PREDICTION_FILE, 7)).alias("run_end"),
    ]


def numbered_columns(df: DataFrame, letter: str) -> list[str]:
    """Columns named ``letter`` and a number, in numeric order (``t000``, ``t001``, ...)."""
    return sorted((c for c in df.columns if re.fullmatch(f"{letter}[0-9]+", c)), key=lambda c: int(c[1:]))


def series_from_wide(wide: DataFrame) -> DataFrame:
    """Canonical series: one ordered array per distinct ``(dataset, split, row_idx)``.

    ``length`` is one plus the highest column index holding a value (NaN and
    infinities count; nulls do not), 0 when all are null; ``values`` keeps
    interior nulls.  Exact repeated rows count once; rows of files whose name
    does not follow the numeric pattern are skipped.
    """
    cols = numbered_columns(wide, "t")
    length = F.greatest(*[F.when(F.col(c).isNotNull(), F.lit(i + 1)) for i, c in enumerate(cols)], F.lit(0))
    keyed = (
        wide.select(*numeric_file_key(), "row_idx", *cols)
        .where(F.col("dataset").isNotNull())
        .dropDuplicates(["dataset", "split", "row_idx"])
    )
    return keyed.select(
        "dataset",
        "split",
        "row_idx",
        length.cast("int").alias("length"),
        F.slice(F.array(*[F.col(c) for c in cols]), 1, length).alias("values"),
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """``(dataset, split, row_idx, label)`` for row ids with exactly one distinct non-null label."""
    return (
        labels.select(*labels_file_key(), "row_idx", "label")
        .where(F.col("dataset").isNotNull() & F.col("label").isNotNull())
        .groupBy("dataset", "split", "row_idx")
        .agg(F.min("label").alias("label"), F.max("label").alias("label_max"))
        .where(F.col("label") == F.col("label_max"))
        .drop("label_max")
    )


def word_files(df: DataFrame) -> DataFrame:
    """Rows of a stored word table with their file key; invalid names dropped."""
    return df.select(*word_file_key(), "*").where(F.col("dataset").isNotNull())


def read_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    return series_from_wide(read(spark, sf_dir, "series_wide"))


def read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_labels(read(spark, sf_dir, "series_labels"))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB, tables registered as views under their names) that the
# tests compare the Spark jobs with.
# ---------------------------------------------------------------------------

#: Canonical series: one ordered array per distinct (dataset, split, row_idx).
CANONICAL_SERIES_SQL = f"""
WITH named AS (
  SELECT CAST(regexp_extract(source_file, '{NUMERIC_FILE}', 1) AS INTEGER) AS dataset,
         regexp_extract(source_file, '{NUMERIC_FILE}', 2) AS split,
         row_idx, [{", ".join(SAMPLE_COLS)}] AS arr
  FROM series_wide
  WHERE regexp_matches(source_file, '{NUMERIC_FILE}')
), one AS (
  SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY dataset, split, row_idx ORDER BY row_idx) = 1
), sized AS (
  SELECT *, COALESCE(list_max(list_transform(range(1, {WIDE_COLUMNS + 1}),
                                             lambda i: CASE WHEN arr[i] IS NOT NULL THEN i END)), 0) AS length
  FROM one
)
SELECT dataset, split, row_idx, CAST(length AS INTEGER) AS length, arr[1:length] AS "values" FROM sized
"""

#: Labels: row ids with exactly one distinct non-null label per labels file.
CLEAN_LABELS_SQL = f"""
SELECT CAST(regexp_extract(source_file, '{LABELS_FILE}', 1) AS INTEGER) AS dataset,
       regexp_extract(source_file, '{LABELS_FILE}', 2) AS split,
       row_idx, min(label) AS label
FROM series_labels
WHERE regexp_matches(source_file, '{LABELS_FILE}') AND label IS NOT NULL
GROUP BY ALL
HAVING min(label) = max(label)
"""

#: Rows of valid stored sentence files with their file key.
WORD_FILE_ROWS_SQL = f"""
SELECT CAST(regexp_extract(source_file, '{WORD_FILE}', 1) AS INTEGER) AS dataset,
       regexp_extract(source_file, '{WORD_FILE}', 2) AS split,
       CAST(regexp_extract(source_file, '{WORD_FILE}', 3) AS INTEGER) AS w,
       CAST(regexp_extract(source_file, '{WORD_FILE}', 4) AS INTEGER) AS nb,
       CAST(regexp_extract(source_file, '{WORD_FILE}', 5) AS INTEGER) AS a,
       row_idx, sentence
FROM sax_sentences
WHERE regexp_matches(source_file, '{WORD_FILE}')
"""
