"""Shards of nearly equal bytes, by range partitioning on sampled splitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.sources.tables import read_table

SHARDS = 8
#: Key ranges, each sorted by one task, and the sampled keys that a range is estimated from.
RANGES = 2048
SAMPLES_PER_RANGE = 32


def _order_key():
    """A key that puts equal texts side by side, in an order shuffled otherwise.

    Its last 24 bits come from the doc_id, so that a group of copies of any
    size still divides into ranges.
    """
    low = F.lit((1 << 24) - 1)
    return F.xxhash64("text").bitwiseAND(F.lit(-1 << 24)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(low))


def _splitters(sized: DataFrame, total: int) -> np.ndarray:
    """Quantiles of keys that were drawn with a chance in proportion to size."""
    chance = F.col("size") * (RANGES * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64("key", "size"), F.lit(1 << 40)) / float(1 << 40)
    keys = np.sort(np.array([r.key for r in sized.where(draw < chance).select("key").collect()], np.int64))
    return np.unique(keys[np.arange(1, RANGES) * len(keys) // RANGES]) if len(keys) else keys


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document with its shard and its place there.

    ``docs`` has doc_id and text. Returns document (a struct of all columns
    given), size (UTF-8 bytes of the text plus 1), shard (from 0) and slot
    (from 0 without gaps in each shard).

    Documents are ordered by a hash of the text and cut where the running
    size passes each equal part of the whole, so shards differ by less than
    one document. Ranges of that order, between splitters from a sample, are
    sorted by a task each; a range of over twice the mean size is subdivided.
    A null text has no bytes. Equal rows are separate documents. Shards may
    stay empty when documents are few; an empty table gives no rows.
    """
    inner = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), _order_key().alias("key"),
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    total = inner.agg(F.sum("size")).first()[0] or 1
    splitters = _splitters(inner, total)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(np.int64), side="right").astype(np.int32))

    ranged = inner.withColumn("range", range_of("key"))
    measured = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("bytes") * RANGES / (2.0 * total)))
    # at most RANGES rows, and a row for each part below
    divided = ranged.join(F.broadcast(measured.select("range", parts.alias("parts"))), "range")
    divided = divided.withColumn("part", F.pmod(F.xxhash64("id", "key"), F.col("parts")))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range", "part").orderBy("key", "id")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = (divided.join(F.broadcast(starts), ["range", "part"])
              .withColumn("at", F.col("bytes_before") + running - F.col("size"))
              .withColumn("row", F.col("rows_before") + F.row_number().over(inside) - 1)
              .withColumn("shard", F.floor(F.col("at") * shards / total).cast("int")))
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(first), "shard")
            .select("document", "size", "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document of a folder.

    Returns doc_id, size, text_crc32, law (``bytes``: shards hold nearly equal
    sizes), shard, slot and grown_shard (null: shards are cut anew when their
    number changes).
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce(F.col("document.text"), F.lit(""))).alias("text_crc32")
    return sharded(docs).select("document.doc_id", "size", crc, F.lit("bytes").alias("law"), "shard", "slot",
                                F.lit(None).cast("int").alias("grown_shard"))
