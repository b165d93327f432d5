"""Sensor words by clock time, and their correction once late readings have arrived.

Devices sample at different periods.  Averages of whole minutes give every
channel the same steps, so words of the same quarter hour can be compared between devices.
A quarter hour with an empty minute has no word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SaxConfig
from ..functions import sax
from ..session import cut_lineage, new_output_dir
from ..sources import sinks
from ..streaming.ingest import is_late
from .readings import CHANNEL, shared_readings

#: One letter for three of the fifteen minutes.
CLOCK_CFG = SaxConfig(window=15, nbins=5, alphabet="ABCD")
MINUTE = 60_000_000
#: Decimal places of a minute's average, so that it doesn't depend on the order of addition.
DIGITS = 9
QUARTER = [*CHANNEL, "start_ts"]


def quarter_start() -> F.Column:
    """The first instant of the UTC quarter hour that ``ts`` falls in."""
    return F.timestamp_micros((F.floor(F.unix_micros("ts") / (15 * MINUTE)) * (15 * MINUTE)).cast("long"))


def finite_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct readings with a finite value, their quarter hour and whether they came late."""
    rows = shared_readings(spark, sf_dir, [*CHANNEL, "ts", "value", "received_at"]).where(sax.is_finite(F.col("value")))
    return rows.select(*CHANNEL, "ts", "value", quarter_start().alias("start_ts"), is_late().alias("late"))


def clock_words(readings: DataFrame) -> DataFrame:
    """``device_id, channel, start_ts, n_readings, word`` of quarter hours with a value in each minute."""
    cfg = CLOCK_CFG
    minutes = readings.groupBy(*QUARTER, F.floor(F.unix_micros("ts") / MINUTE).alias("minute")).agg(
        F.round(F.avg("value"), DIGITS).alias("value"), F.count(F.lit(1)).alias("n"))
    quarters = minutes.groupBy(*QUARTER).agg(F.sum("n").alias("n_readings"), F.array_sort(F.collect_list(F.struct("minute", "value"))).alias("m"))
    whole = quarters.where(F.size("m") == cfg.window).withColumn("values", F.col("m.value"))
    return whole.select(*QUARTER, "n_readings", sax.window_word("values", cfg.window, cfg.nbins, cfg.cuts, cfg.alphabet).alias("word"))


def write_words(words: DataFrame, path: str) -> None:
    """Store words by day, replacing only the days that they hold."""
    sinks.write_partitioned(words.withColumn("day", F.to_date("start_ts")), path, ["day"])


def read_words(spark: SparkSession, path: str) -> DataFrame:
    schema = "device_id long, channel string, start_ts timestamp, n_readings long, word string, day date"
    return spark.read.schema(schema).parquet(path)


def encode_by_clock(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every channel by quarter hours of clock time, and store the words in the table ``words``."""
    out = out_dir or new_output_dir(spark, "encode_by_clock")
    write_words(clock_words(finite_readings(spark, sf_dir)), f"{out}/words")
    return read_words(spark, f"{out}/words").drop("day")


def correct_words(readings: DataFrame, path: str) -> DataFrame:
    """Correct the words stored at ``path`` where late readings came in, and return the quarter hours whose word changed.

    Only those quarter hours are encoded again, and only their days are written again.
    A second call finds nothing to change.
    """
    spark = readings.sparkSession
    late = readings.where("late").groupBy(*QUARTER).agg(F.count(F.lit(1)).alias("late_readings"))
    final = clock_words(readings.join(late, QUARTER, "left_semi"))
    stored = read_words(spark, path)
    before = stored.select(*QUARTER, F.col("word").alias("first_word"), F.col("n_readings").alias("n_before"))
    fixed = cut_lineage(final.join(late, QUARTER).join(before, QUARTER, "left").where("n_before IS NULL OR n_before != n_readings"))
    days = fixed.select(F.to_date("start_ts").alias("day")).distinct()
    kept = stored.join(days, "day", "left_semi").drop("day").join(fixed, QUARTER, "left_anti")
    # The days are read in full before they are replaced.
    write_words(cut_lineage(kept.unionByName(fixed.select(kept.columns))), path)
    return fixed.where("NOT first_word <=> word").select(*QUARTER, "first_word", F.col("word").alias("final_word"), "late_readings")


def restate_late_words(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the words of readings that came in time, then correct them with the late ones; return the words that changed."""
    out = out_dir or new_output_dir(spark, "restate_late_words")
    readings = finite_readings(spark, sf_dir)
    write_words(clock_words(readings.where("NOT late")), f"{out}/words")
    return correct_words(readings, f"{out}/words")


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB): quarter hours with a value in each minute, without their words.
# ---------------------------------------------------------------------------

CLOCK_QUARTERS_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings),
m AS (SELECT device_id, channel, time_bucket(INTERVAL 1 minute, ts) AS minute, count(*) AS n, round(avg(value), 9) AS value
      FROM r WHERE value IS NOT NULL AND isfinite(value) GROUP BY ALL)
SELECT device_id, channel, time_bucket(INTERVAL 15 minute, minute) AS start_ts, sum(n)::BIGINT AS n_readings,
       list(value ORDER BY minute) AS minutes
FROM m GROUP BY ALL HAVING count(*) = 15
"""
