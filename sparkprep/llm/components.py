"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.words import saved


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``root`` for every node but the roots themselves. Each round points the
    larger neighbours of a node, then its smaller ones, at the smallest node
    among them, until nothing changes; the number of rounds grows with the
    logarithm of the number of nodes. Each round's links are written to the
    shared folder. Null ends and links of a node to itself are ignored.
    """
    pairs = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("a is not null and b is not null and a <> b").distinct(), name)
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").union(least)
        pairs = saved(small.distinct(), name)
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
