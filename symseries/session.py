"""Session helpers: building a local session and finding a shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; it is
read from the session and never replaced.  Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "symseries") -> SparkSession:
    """A local session tuned for small data: UTC clock, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local session
    without it gets a new temporary folder, which is then also set as the
    checkpoint folder.  A cluster session without it is a configuration error.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="symseries-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable, not local).

    Later branches of a plan read the checkpoint instead of recomputing the
    lineage, and a lost executor never forces the lineage to be replayed.
    The frame is persisted while the checkpoint is written so it is computed
    once, not twice.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    It cuts the lineage as :func:`cut_lineage` does.  Large tables take a fraction of the disk, as Parquet
    packs columns and no second copy is kept meanwhile.
    """
    path = new_output_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
