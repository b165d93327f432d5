"""Loads CSV files of an earlier single-machine tool from their raw lines.

A CSV reader needs one schema for all files and drops or bends what doesn't fit.
Here each line is parsed by its own file's header instead: files of any width load together, and a
broken line is set aside with the reason and its text, so it can be mended and loaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import row_positions
from . import tables

#: Tables by the names of the files that load into them; stored words have one of two layouts.
WORDS = r"_sax_w.*\.csv$"
PREDICTIONS = r"^test_output/results_.*\.csv$"
TABLES = ["series_wide", "series_labels", "prediction_files", "sax_sentences", "sax_word_grid"]

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(?i:nan|[+-]?inf)$"
#: Commas outside double quotes.
COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file, line_no, text`` of all files at most two levels below ``folder``, lines counted from 1."""
    raw = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).select(
        F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"))
    numbered = row_positions(raw, ["source_file"], ["place"], F.col("block"), "line_no")
    return numbered.select("source_file", (F.col("line_no") + 1).alias("line_no"), "text")


def _fields(text: Column) -> Column:
    """The fields of a line without enclosing quotes; empty ones are null."""
    quoted = F.transform(F.split(text, COMMA), lambda f: F.replace(F.regexp_replace(f, '^"(.*)"$', "$1"), F.lit('""'), F.lit('"')))
    return F.transform(F.when(text.contains('"'), quoted).otherwise(F.split(text, ",")), lambda f: F.when(f != "", f))


def parse_lines(lines: DataFrame) -> DataFrame:
    """``table_name, source_file, line_no, row_idx, numbers, texts, reason, text`` of all lines with content.

    ``numbers`` or ``texts`` has one element for each named column of the file's header, and
    the other one is null.  A line that ends early is filled up with nulls.  ``reason``
    tells why a line can't be loaded (``no header``, ``index``, ``too many fields`` or ``number``) and is null for
    sound ones.  Files that belong to no table are left out.  Repeated lines stay.
    """
    text = F.regexp_replace("text", "\r$", "")
    rows = lines.select("source_file", "line_no", text.alias("text"))
    header = F.split("text", ",")
    headers = rows.where("line_no = 1").groupBy("source_file").agg(
        F.max(F.size(F.filter(F.slice(header, 2, F.size(header)), lambda name: name != ""))).alias("width"), F.max(F.col("text") == ",0").alias("is_sentence"))
    name, predicted = F.col("source_file"), F.col("source_file").rlike(PREDICTIONS)
    table = (F.when(name.rlike(tables.NUMERIC_FILE), "series_wide").when(name.rlike(tables.LABELS_FILE), "series_labels")
             .when(predicted, "prediction_files").when(name.rlike(WORDS) & F.col("is_sentence"), "sax_sentences").when(name.rlike(WORDS), "sax_word_grid"))
    found = (rows.where((F.trim("text") != "") & ((F.col("line_no") > 1) | predicted)).join(headers, "source_file", "left")
             .withColumn("table_name", table).where("table_name IS NOT NULL").withColumn("fields", _fields(F.col("text"))))
    found = (found.withColumn("width", F.when(predicted, 1).otherwise(F.col("width")))
             .withColumn("cells", F.when(predicted, F.col("fields")).otherwise(F.slice("fields", 2, F.size("fields")))))
    is_text = F.col("table_name").isin("sax_sentences", "sax_word_grid")
    index = F.col("fields")[0]
    reason = (F.when(F.col("width").isNull(), "no header")
              .when(~predicted & ~F.coalesce(index.rlike(WHOLE_NUMBER) & index.try_cast("long").isNotNull(), F.lit(False)), "index")
              .when(F.size("cells") > F.col("width"), "too many fields")
              .when(~is_text & F.exists("cells", lambda c: c.isNotNull() & ~F.trim(c).rlike(NUMBER)), "number"))
    filled = F.concat("cells", F.array_repeat(F.lit(None).cast("string"), F.col("width") - F.size("cells")))
    sound = found.withColumn("reason", reason).withColumn("cells", F.when(F.col("reason").isNull(), filled))
    return sound.select("table_name", "source_file", "line_no", F.when(predicted, F.col("line_no")).otherwise(index.try_cast("long")).alias("row_idx"),
                        F.when(~is_text, F.transform("cells", lambda c: F.trim(c).try_cast("double"))).alias("numbers"),
                        F.when(is_text, F.col("cells")).alias("texts"), "reason", "text")


def table_rows(parsed: DataFrame, name: str) -> DataFrame:
    """The sound lines of one table, in the columns that every job reads."""
    rows = parsed.where((F.col("table_name") == name) & F.col("reason").isNull())
    if name == "series_labels":
        return rows.select("source_file", "row_idx", F.get("numbers", F.lit(0)).alias("label"))
    if name == "prediction_files":
        return rows.select("source_file", "line_no", F.get("numbers", F.lit(0)).alias("prediction"))
    if name == "sax_sentences":
        return rows.select("source_file", "row_idx", F.get("texts", F.lit(0)).alias("sentence"))
    values, letter, digits = ("numbers", "t", 3) if name == "series_wide" else ("texts", "w", 2)
    width = rows.agg(F.max(F.size(values))).first()[0] or 0
    return rows.select("source_file", "row_idx", *[F.get(values, F.lit(i)).alias(f"{letter}{i:0{digits}d}") for i in range(width)])


def write_tables(parsed: DataFrame, folder: str) -> None:
    """Write the five tables, and the broken lines as ``quarantine``, to ``{folder}/{table}.parquet``."""
    for name in TABLES:
        table_rows(parsed, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    parsed.where("reason IS NOT NULL").select("table_name", "source_file", "line_no", "reason", "text").write.mode("overwrite").parquet(f"{folder}/quarantine.parquet")
