"""A training corpus from raw documents, in five stages.

Toxic documents go, near duplicates are reduced to one document each,
documents that hold benchmark items go, sources are mixed to their target
shares, and the mix is dealt into shards. Each stage is written as Parquet
in the shared folder and the next one starts from those files.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.decontamination import without_contaminated
from sparkprep.llm.mixing import mixed
from sparkprep.llm.near_duplicates import without_near_duplicates
from sparkprep.llm.sharding import sharded
from sparkprep.llm.toxicity import without_toxic
from sparkprep.llm.words import saved
from sparkprep.sources.tables import read_table

#: Rows that Spark hands to Python at once. Whole texts are long, and each task holds a batch several times.
BATCH_ROWS = 1000


def in_small_batches(stage):
    """The stage, with at most ``BATCH_ROWS`` rows handed to Python at once in the jobs that it runs."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        before = spark.conf.get(setting)
        spark.conf.set(setting, BATCH_ROWS)
        try:
            return stage(spark, docs, sf_dir)
        finally:
            spark.conf.set(setting, before)
    return limited


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier trained on the folder's labels does not reject."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares of words."""
    return mixed(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' columns with size, shard and slot; same-named input columns are replaced."""
    own = ["size", "shard", "slot"]
    return sharded(docs).select(*(F.col("document").getField(c).alias(c) for c in docs.columns if c.lower() not in own), *own)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
