"""Vectors of a table as numpy blocks, for code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for a vector that is not null and whose components are all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite


def block_of(column: pa.Array, dims: int, dtype) -> np.ndarray:
    """The lists of an Arrow column as rows of a matrix; shorter lists are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    if (sizes == dims).all():
        return flat.reshape(len(sizes), dims)
    out = np.zeros((len(sizes), dims), dtype)
    out[np.arange(dims) < sizes[:, None]] = flat
    return out


def in_groups(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Adds ``part``, so that rows of a key and a part number about ``most`` whatever the key holds.

    ``rows`` has vec_id. The number of keys must be bounded, since their counts are broadcast.
    """
    parts = rows.groupBy(key).agg(F.ceil(F.count("*") / most).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.col("parts")).cast("int")
    return rows.join(F.broadcast(parts), key).withColumn("part", part).drop("parts")


def first_ranked(found: DataFrame, by: list[str], score: str, vec_id: str, most: int) -> DataFrame:
    """The ``most`` rows of highest score of each group with their rank, ties by smaller id."""
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(vec_id).asc())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
