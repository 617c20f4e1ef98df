"""Ordered previews, sorted series, top values and repeatable samples.

Samples rank rows by a keyed hash of (seed, key), so the same seed picks the
same rows whatever the partitioning; exact-size samples are distributed
top-k selections, never a collect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions import col_of, keyed_uniform
from sparkprep.operators.stats import ranked_counts, sorted_positions, unpivot_values


def preview(df: DataFrame, order_by: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order."""
    return df.orderBy(col_of(order_by).asc()).limit(n)


def sorted_series(df: DataFrame, x: str, y: str, key: str, entity: str | None = None) -> DataFrame:
    """Every row once, with its 1-based position by ascending ``x`` (NULL
    last), ties by ``key``. Positions come from a range-partitioned sort."""
    cols = [col_of(key).alias(key)]
    if entity:
        cols.append(col_of(entity).alias(entity))
    cols += [col_of(x).alias("x"), col_of(y).alias("y")]
    d = df.select(*cols)
    pos = sorted_positions(d, [F.col("x").asc_nulls_last(), col_of(key).asc()])
    out = [(F.col("_pos") + 1).cast("long").alias("position"), col_of(key)]
    if entity:
        out.append(col_of(entity))
    return pos.select(*out, "x", "y")


def top_categories(df: DataFrame, cols: Sequence[str], k: int = 15) -> DataFrame:
    """The ``k`` most frequent non-null values of each column with counts;
    ties by value ascending."""
    long = unpivot_values(df, cols, cast="string")
    return ranked_counts(long, "value", ["column_name"], k=k)


def rare_categories(df: DataFrame, cols: Sequence[str], share: float = 0.03,
                    min_count: int = 2, limit: int = 20) -> DataFrame:
    """Per column, up to ``limit`` non-null values whose count is below
    max(min_count, floor(share·N)), most frequent first; only listed."""
    n = df.count()
    threshold = max(min_count, int(share * n // 1))
    long = unpivot_values(df, cols, cast="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    rare = counts.where(F.col("count") < threshold)
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = rare.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value",
                         F.col("count").cast("long").alias("count"))


def sample_n(df: DataFrame, key: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row equally
    likely; the choice depends only on the seed and ``key``."""
    h = keyed_uniform(seed, col_of(key))
    return df.withColumn("_h", h).orderBy("_h", col_of(key)).limit(n).drop("_h")


def stratified_sample(df: DataFrame, by: str, key: str, n: int = 6, seed: int = 0) -> DataFrame:
    """Exactly min(n, class size) rows per class of ``by``, repeatable."""
    w = Window.partitionBy(col_of(by)).orderBy(F.col("_h"), col_of(key))
    return (df.withColumn("_h", keyed_uniform(seed, col_of(key)))
              .withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= n).drop("_h", "_rn"))


def audit_sample(df: DataFrame, by: str, key: str, draws: Mapping[object, Sequence[int]],
                 seed_step: int = 7) -> DataFrame:
    """Independent one-row draws per class: class c gets the draws listed in
    ``draws[c]``; draw d picks the row with the smallest keyed hash under
    seed ``seed_step·d``, so a row may be picked by several draws. A class
    with no rows gives none."""
    pairs = []
    for cls, ds in draws.items():
        pairs += [F.lit(cls), F.array(*[F.lit(int(d)) for d in ds])]
    lookup = F.create_map(*pairs)
    rows = df.withColumn("draw", F.explode(F.try_element_at(lookup, col_of(by))))
    h = keyed_uniform(F.col("draw") * F.lit(seed_step), col_of(key))
    other = [c for c in df.columns if c != by]
    picked = rows.groupBy(col_of(by).alias(by), "draw").agg(
        F.min_by(F.struct(*[col_of(c) for c in other]), F.struct(h, col_of(key))).alias("_row"))
    return picked.select(by, F.col("draw").cast("int").alias("draw"),
                         *[F.col("_row")[c].alias(c) for c in other])
