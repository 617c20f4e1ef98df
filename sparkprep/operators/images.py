"""Image collections: labels parsed from file names, pixel metrics, size
distribution, quality gates and duplicate contents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.bmp import pixel_stats

INT_FIELD = r"^[+-]?[0-9]+\z"

METRICS_TYPE = T.StructType([
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("brightness", T.DoubleType()),
    T.StructField("contrast", T.DoubleType()),
])


def name_fields(path: F.Column) -> F.Column:
    """The '_'-separated fields of a file name without its last extension
    and without any '.chip'."""
    name = F.substring_index(path, "/", -1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    return F.split(F.replace(stem, F.lit(".chip"), F.lit("")), "_")


def parse_image_names(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Adds age, gender and race read from the first three name fields, and
    ``reject_reason`` (NULL when the name parses): fewer than three fields,
    or a field that is not an optional-sign integer."""
    f = name_fields(F.col(path_col))
    parts = [F.try_element_at(f, F.lit(i + 1)) for i in range(3)]
    ints = [F.when(p.rlike(INT_FIELD), p.try_cast("long")) for p in parts]
    reason = (F.when(F.size(f) < 3, F.lit("fewer than three name fields"))
               .when(ints[0].isNull() | ints[1].isNull() | ints[2].isNull(),
                     F.lit("name field is not an integer")))
    return (files.withColumn("age", ints[0]).withColumn("gender", ints[1])
                 .withColumn("race", ints[2]).withColumn("reject_reason", reason))


@F.pandas_udf(METRICS_TYPE)
def _metrics(content: pd.Series) -> pd.DataFrame:
    rows = [pixel_stats(b) for b in content]
    return pd.DataFrame({
        "width": pd.array([r[0] if r else None for r in rows], dtype="Int32"),
        "height": pd.array([r[1] if r else None for r in rows], dtype="Int32"),
        "brightness": [r[2] if r else None for r in rows],
        "contrast": [r[3] if r else None for r in rows],
    })


def image_metrics(images: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Per decodable image: width, height, brightness and contrast over RGB
    channels. Undecodable files give no row. Decoding runs on executors in
    Arrow batches."""
    m = images.select(F.col(path_col).alias("path"), _metrics(F.col(content_col)).alias("_m"))
    return m.where(F.col("_m").isNotNull() & F.col("_m.width").isNotNull()).select(
        "path", "_m.width", "_m.height", "_m.brightness", "_m.contrast")


def resolution_counts(metrics: DataFrame) -> DataFrame:
    """Number of images of each (width, height)."""
    return metrics.groupBy("width", "height").agg(F.count(F.lit(1)).cast("long").alias("count"))


def quality_flags(metrics: DataFrame, brightness: tuple[float, float] = (30, 230),
                  min_contrast: float = 10, min_side: int = 50) -> DataFrame:
    """Adds the three inclusive gate flags and their conjunction."""
    b = F.col("brightness").between(brightness[0], brightness[1])
    c = F.col("contrast") >= F.lit(min_contrast)
    s = F.least(F.col("width"), F.col("height")) >= F.lit(min_side)
    return (metrics.withColumn("pass_brightness", b).withColumn("pass_contrast", c)
                   .withColumn("pass_size", s).withColumn("pass_all", b & c & s))


def image_quality_gate(metrics: DataFrame, **gates) -> DataFrame:
    """Images measured and passing each gate and all three."""
    flags = quality_flags(metrics, **gates)
    return flags.agg(
        F.count(F.lit(1)).cast("long").alias("n_measured"),
        F.count_if("pass_brightness").cast("long").alias("pass_brightness"),
        F.count_if("pass_contrast").cast("long").alias("pass_contrast"),
        F.count_if("pass_size").cast("long").alias("pass_size"),
        F.count_if("pass_all").cast("long").alias("pass_all"))


def duplicate_contents(files: DataFrame, label_cols: tuple[str, ...] = ("age", "gender", "race"),
                       path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Files whose bytes equal another file's, one row per such file with the
    group's smallest path, its size and whether all labels agree.

    A first pass shuffles only (digest, length) to find digests seen twice;
    only those rows' bytes are then grouped, and the grouping is on the
    bytes themselves, so equality is exact."""
    keyed = files.select(F.col(path_col).alias("path"), *label_cols,
                         F.sha2(F.col(content_col), 256).alias("_h"),
                         F.length(F.col(content_col)).alias("_len"), F.col(content_col).alias("_c"))
    repeated = keyed.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    cand = keyed.join(repeated.select("_h", "_len"), ["_h", "_len"], "left_semi")
    groups = cand.groupBy("_h", "_c").agg(
        F.min("path").alias("group_path"), F.count(F.lit(1)).alias("n_copies"),
        (F.count_distinct(F.struct(*label_cols)) == 1).alias("labels_agree"))
    groups = groups.where(F.col("n_copies") > 1)
    j = cand.join(groups, ["_h", "_c"])
    return j.select("path", "group_path", F.col("n_copies").cast("long"),
                    "labels_agree")
