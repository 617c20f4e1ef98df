"""Helpers for micro-batch jobs that keep their state as versioned tables.

Each micro-batch writes its outputs to ``<table>/batch_id=<id>`` with
overwrite, so a batch that Spark re-runs after a failure replaces its own
earlier attempt instead of adding to it; a batch reads only versions with a
smaller id, so the result does not depend on how often a batch ran.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def versions_before(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """All rows written by batches before ``batch_id`` (empty if none)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(with_batch(schema)).parquet(root)
    return df.where(F.col("batch_id") < F.lit(batch_id)).drop("batch_id")


def last_version(spark: SparkSession, root: str, before: int = 1 << 62) -> int | None:
    """The largest version id below ``before``, versions without rows included; None if there is none."""
    if not path_exists(spark, root):
        return None
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    listed = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    names = [f.getPath().getName() for f in listed]
    ids = [int(n.split("=")[1]) for n in names if n.startswith("batch_id=")]
    return max((i for i in ids if i < before), default=None)


def latest_before(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The snapshot written by the latest batch before ``batch_id``."""
    last = last_version(spark, root, batch_id)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch_id={last}")


def latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return latest_before(spark, root, schema, 1 << 62)


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Runs ``handler(batch, batch_id)`` over everything available now and
    waits; progress is kept in ``checkpoint`` so a later run resumes."""
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
