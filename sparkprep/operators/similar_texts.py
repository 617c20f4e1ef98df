"""Pairs of texts that share most of their words, found by consistent sampling.

A text is the multiset of its tokens. Its elements are each token's first,
second, ... occurrence, so the similarity of two texts, the sum of the smaller
counts over that of the larger ones, is the share of elements that they have in
common. Minimum hashes over elements sample both texts consistently: two agree
in a hash with a chance equal to their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions import col_of
from sparkprep.operators.text import tokenize
from sparkprep.session import stored


def bands_for(threshold: float, rows: int, recall: float) -> int:
    """How many bands of so many hashes find a pair at the threshold with a chance of ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold ** rows)))


def _banded(bands: int, rows: int):
    """A key for each band of a text's minimum hashes."""
    rng = np.random.default_rng(1)
    factor, shift = (rng.integers(0, 2 ** 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))

    def keys(batches):
        for batch in batches:
            offsets = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            hashes = np.split(batch.column(1).flatten().to_numpy().view(np.uint64), np.cumsum(offsets)[:-1])
            found = np.empty((len(hashes), bands * rows), np.uint64)
            for n, own in enumerate(hashes):
                least = np.full(bands * rows, np.iinfo(np.uint64).max)
                for start in range(0, len(own), 10_000):
                    least = np.minimum(least, (own[start:start + 10_000, None] * factor + shift).min(axis=0))
                found[n] = least
            key = np.zeros((len(hashes), bands), np.uint64)
            for row in range(rows):
                key = (key ^ found[:, row::rows]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(32)
            yield pa.record_batch({
                "message": pa.array(np.repeat(batch.column(0).to_numpy(), bands), pa.int64()),
                "band": pa.array(np.tile(np.arange(bands, dtype=np.int32), len(hashes))), "key": pa.array(key.ravel().view(np.int64))})
    return keys


def similar_texts(texts: DataFrame, id_col: str, text_col: str, threshold: float = 0.8, recall: float = 0.99,
                  rows: int = 6) -> tuple[DataFrame, DataFrame]:
    """(pairs, copies) of texts whose similarity is at least ``threshold``.

    Texts with the same tokens, each equally often, are copies of one message,
    named by its smallest id. ``copies`` has id, message for every text with a
    token. ``pairs`` has a, b (messages, a < b), copies_a, copies_b and
    similarity, which is exact. A pair just at the threshold is found with a
    chance of ``recall``, a closer one with a higher chance; results are the same
    each time. More ``rows`` let fewer dissimilar texts meet but need more bands.
    """
    counted = tokenize(texts, id_col, text_col)
    bags = counted.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("token", "count"))).alias("bag"))
    bags = stored(bags.select(col_of(id_col).alias("id"), "bag", F.sha2(F.to_json("bag"), 256).alias("same")), "bags-of-words")
    messages = stored(bags.groupBy("same").agg(F.min("id").alias("message"), F.count("*").alias("copies")), "messages")
    copies = bags.select("id", "same").join(messages, "same").select("id", "message")
    # tokens hold no spaces, so elements of different tokens differ
    elements = F.flatten(F.transform("bag", lambda t: F.transform(F.sequence(F.lit(1), t["count"]), lambda n: F.concat_ws(" ", t["token"], n))))
    wording = stored(bags.join(messages, bags["id"] == messages["message"]).select("message", "copies", elements.alias("elements")), "wordings")
    bands = bands_for(threshold, rows, recall)
    keys = stored(wording.select("message", F.transform("elements", lambda e: F.xxhash64(e)).alias("hashes")).mapInArrow(
        _banded(bands, rows), "message long, band int, key long"), "bands")
    met = keys.join(keys.withColumnRenamed("message", "other"), ["band", "key"]).where("message < other")
    pairs = met.select(F.col("message").alias("a"), F.col("other").alias("b")).distinct()
    sides = [wording.select(F.col("message").alias(s), F.col("copies").alias(f"copies_{s}"), F.col("elements").alias(f"_{s}")) for s in "ab"]
    shared = F.size(F.array_intersect("_a", "_b"))
    scored = pairs.join(sides[0], "a").join(sides[1], "b").withColumn("similarity", shared / (F.size("_a") + F.size("_b") - shared))
    return scored.where(F.col("similarity") >= threshold).select("a", "b", "copies_a", "copies_b", "similarity"), copies
