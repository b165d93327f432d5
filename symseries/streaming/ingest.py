"""Streaming ingestion of sensor readings: de-duplicate, quarantine, divert late rows.

The stream reads the readings table as files with a declared schema.  Every
distinct reading ends up in exactly one of three tables, however old it is:

* ``late``: received more than 10 minutes after its event time;
* ``quarantine``: on time, with a value that is null, NaN or infinite, and the reason;
* ``clean``: on time and finite.

Repeats are exact copies, so a copy has the day of the first delivery.  A batch is therefore
compared with what earlier batches stored for its own days only.  There is no
watermark behind which a reading could vanish, and no state that grows.

A batch writes one folder named by its id, with overwrite, and reads only
folders of smaller ids.  Replayed after a failure, it replaces its own output:
with the checkpoint, each reading is stored exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sax
from ..session import new_output_dir
from ..sources import sinks, tables

#: A reading received more than this long after its event time is late.
LATE_MINUTES = 10
#: Columns that ingestion adds to the stored readings, and how it partitions them.
STORED = "reason string, batch long, kind string, day date"


def is_late(received: Column | None = None, ts: Column | None = None) -> Column:
    received = F.col("received_at") if received is None else received
    ts = F.col("ts") if ts is None else ts
    return (F.unix_micros(received) - F.unix_micros(ts)) > F.lit(LATE_MINUTES * 60 * 1_000_000)


def readings_stream(spark: SparkSession, source_dir: str, pattern: str = "readings*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """What matches ``pattern`` in ``source_dir`` as a stream with the declared schema: files, or folders of part files."""
    reader = spark.readStream.schema(tables.SCHEMAS["readings"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir}/{{{pattern}}}")  # in braces, as a path without a pattern must be a folder


def route(batch: DataFrame) -> DataFrame:
    """Readings with the table they belong to (``kind``), the ``reason`` of quarantined ones, and their ``day``."""
    finite = sax.is_finite(F.col("value"))
    kind = F.when(is_late(), "late").when(finite, "clean").otherwise("quarantine")
    return batch.withColumn("kind", kind).withColumns({
        "reason": F.when(F.col("kind") == "quarantine", sax.bad_value_reason(F.col("value"))), "day": F.to_date("ts")})


def stored_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """All readings stored by the ingestion so far, with their batch, kind and day."""
    schema = T.StructType(tables.SCHEMAS["readings"].fields + T.StructType.fromDDL(STORED).fields)
    if not sinks.exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir)


def store_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the readings of one micro-batch that no earlier batch had, replacing what this batch stored before."""
    new = route(batch.dropDuplicates(["reading_id"]))
    if batch_id:
        days = [row.day for row in batch.select(F.to_date("ts").alias("day")).distinct().collect()]
        before = stored_readings(batch.sparkSession, out_dir).where((F.col("batch") < batch_id) & F.col("day").isin(days))
        new = new.join(before.select("reading_id", "day"), ["reading_id", "day"], "left_anti")
    new.hint("rebalance", "kind", "day").write.mode("overwrite").partitionBy("kind", "day").parquet(f"{out_dir}/batch={batch_id}")


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                 pattern: str = "readings*.parquet", files_per_batch: int | None = None):
    """Start (or resume from ``checkpoint``) the ingestion stream; returns the running query."""
    return (
        readings_stream(spark, source_dir, pattern, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: store_batch(batch, batch_id, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_output(spark: SparkSession, out_dir: str, name: str = "clean") -> DataFrame:
    """One output table of the ingestion (all batches): ``clean``, ``late`` or ``quarantine``."""
    columns = tables.SCHEMAS["readings"].names + (["reason"] if name == "quarantine" else [])
    return stored_readings(spark, out_dir).where(F.col("kind") == name).select(*columns)


def ingest_readings_stream(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingestion stream over the readings table to completion and return the clean table."""
    out = out_dir or new_output_dir(spark, "ingest_readings")
    query = start_ingest(spark, sf_dir, f"{out}/tables", f"{out}/_checkpoint", pattern="readings.parquet")
    query.awaitTermination()
    return read_output(spark, f"{out}/tables", "clean").select(
        "reading_id", "device_id", "channel", "ts", "value", "received_at"
    )
