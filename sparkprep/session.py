"""Session settings and the shared work folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "sparkprep", driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffles at run
    time; the web UI stays off; timestamps are interpreted in UTC.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session; only when it is unset (a local run or a test) a
    fresh folder is made and registered, so that ``checkpoint()`` and the
    jobs' outputs have somewhere to go.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="sparkprep-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return str(base).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint base for one run of a job."""
    return f"{checkpoint_base(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def durable(df):
    """The DataFrame written to the checkpoint folder, with its lineage cut.

    The rows are cached while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the write; the cache
    is released afterwards. A lost executor then recomputes nothing older
    than the checkpoint.
    """
    from pyspark import StorageLevel
    checkpoint_base(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df, name: str):
    """The rows written to the shared folder as Parquet and read back.

    Later steps start from files, which survive lost executors and whose size
    the planner knows: it broadcasts such a table in a join only if it is small.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
