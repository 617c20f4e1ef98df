"""Profiling: schema and null profile, entity column, feature descriptions,
missing-value maps, category catalogs and numeric summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions import col_of
from sparkprep.operators.stats import quantiles, ranked_counts, unpivot_values

# Preferred names of the entity column, in order; compared exactly.
ENTITY_CANDIDATES = ("country", "Country", "name", "Name", "location", "Location",
                     "country_name", "Country Name")


def role_of(dtype: T.DataType) -> str | None:
    """'numeric' for numeric types, 'categorical' for strings, else None."""
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "categorical"
    return None


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if role_of(f.dataType) == "numeric" and f.name not in exclude]


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if role_of(f.dataType) == "categorical" and f.name not in exclude]


def basic_info(df: DataFrame, no_role: Sequence[str] = ()) -> DataFrame:
    """Per column: 1-based position, lower-case type name, role and NULL
    count, with the table's row and column counts on every row. Columns in
    ``no_role`` (such as a line number) get no role. One aggregate pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(col_of(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        role = None if f.name in no_role else role_of(f.dataType)
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(role).cast("string").alias("role"),
            F.col(f"_n{i}").cast("long").alias("null_count")))
    return one.select(F.inline(F.array(*entries)), F.col("_rows").cast("long").alias("row_count")) \
              .withColumn("column_count", F.lit(len(fields)))


def detect_entity_column(df: DataFrame, candidates: Sequence[str] = ENTITY_CANDIDATES) -> DataFrame:
    """One row naming the entity column: the first candidate name present
    (exact, case-sensitive), else the string column with the most distinct
    non-null values (earliest on ties), else NULL."""
    spark = df.sparkSession
    schema = T.StructType([T.StructField("entity_column", T.StringType())])
    names = [f.name for f in df.schema.fields]
    for c in candidates:
        if c in names:
            return spark.createDataFrame([(c,)], schema)
    strings = categorical_columns(df)
    if not strings:
        return spark.createDataFrame([(None,)], schema)
    one = df.agg(*[F.count_distinct(col_of(c)).alias(f"_d{i}") for i, c in enumerate(strings)])
    entries = [F.struct(F.lit(c).alias("entity_column"), F.lit(i).alias("_pos"),
                        F.col(f"_d{i}").alias("_d")) for i, c in enumerate(strings)]
    ranked = one.select(F.inline(F.array(*entries)))
    return ranked.orderBy(F.col("_d").desc(), F.col("_pos").asc()).limit(1).select("entity_column")


def describe_features(df: DataFrame, order_by: str, n_examples: int = 3) -> DataFrame:
    """Per column except ``order_by``: type name, distinct non-null count, and
    the first ``n_examples`` non-null values in ``order_by`` order joined by
    '; ' (repeats kept). Doubles print as the shortest text that reads back
    to the same value, with at least one fractional digit."""
    from sparkprep.functions.text import shortest_double_text
    fields = [f for f in df.schema.fields if f.name != order_by]
    distinct = df.agg(*[F.count_distinct(col_of(f.name)).alias(f"_d{i}")
                        for i, f in enumerate(fields)])
    d_entries = [F.struct(F.lit(f.name).alias("column_name"),
                          F.lit(f.dataType.simpleString()).alias("data_type"),
                          F.col(f"_d{i}").cast("long").alias("distinct_count"))
                 for i, f in enumerate(fields)]
    distinct_long = distinct.select(F.inline(F.array(*d_entries)))

    def is_double(f: T.StructField) -> bool:
        return isinstance(f.dataType, (T.DoubleType, T.FloatType))

    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        (F.lit(None).cast("string") if is_double(f)
                         else col_of(f.name).cast("string")).alias("_s"),
                        (col_of(f.name).cast("double") if is_double(f)
                         else F.lit(None).cast("double")).alias("_d"),
                        col_of(f.name).isNull().alias("_null")) for f in fields]
    long = df.select(col_of(order_by).alias("_ord"), F.inline(F.array(*entries))) \
             .where(~F.col("_null"))
    w = Window.partitionBy("column_name").orderBy(F.col("_ord").asc())
    first = long.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_examples)
    # Only the few example values reach the formatter.
    first = first.withColumn("_text", F.coalesce(F.col("_s"), shortest_double_text(F.col("_d"))))
    examples = first.groupBy("column_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rn", "_text"))),
                                 lambda s: s["_text"]), "; ").alias("examples"))
    out = distinct_long.join(examples, "column_name", "left")
    return out.select("column_name", "data_type", "distinct_count",
                      F.coalesce(F.col("examples"), F.lit("")).alias("examples"))


def missing_summary(df: DataFrame) -> DataFrame:
    """NULL count and percentage (2 decimals, half away from zero) per column."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(col_of(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("null_count"))
               for i, c in enumerate(cols)]
    long = one.select("_rows", F.inline(F.array(*entries)))
    return long.select("column_name", "null_count",
                       F.round(F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("_rows")), 2)
                       .alias("null_pct"))


def missing_map(df: DataFrame, block_of: str, block_size: int = 1000) -> DataFrame:
    """Share of NULL cells per block of ``block_size`` values of ``block_of``
    (a line number) and per other column."""
    cols = [c for c in df.columns if c != block_of]
    block = F.floor(col_of(block_of) / F.lit(block_size)).cast("long").alias("block")
    per_block = df.groupBy(block).agg(
        *[F.avg(col_of(c).isNull().cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}").alias("null_share"))
               for i, c in enumerate(cols)]
    return per_block.select("block", F.inline(F.array(*entries)))


def category_catalog(df: DataFrame, cols: Sequence[str], limit: int = 30,
                     null_label: str = "nan") -> DataFrame:
    """Per column: the ``limit`` most frequent values with counts (NULL
    counted as one value shown as ``null_label``, last on ties) and the
    number of distinct non-null values on each row."""
    long = unpivot_values(df, cols, cast="string")
    top = ranked_counts(long, "value", ["column_name"], k=limit, null_label=null_label)
    distinct = long.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.count_distinct("value").alias("distinct_count"))
    return top.join(distinct, "column_name", "left").select(
        "column_name", "rank", "value", "count",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"))


def numeric_summary(df: DataFrame, cols: Sequence[str], method: str = "exact") -> DataFrame:
    """Mean, median (linear interpolation), minimum and maximum per column;
    NULLs ignored; an all-NULL column gives NULL statistics."""
    long = unpivot_values(df, cols)
    basic = long.groupBy("column_name").agg(F.avg("value").alias("mean"),
                                            F.min("value").alias("min"),
                                            F.max("value").alias("max"))
    med = quantiles(long, "value", {"median": 0.5}, ["column_name"], method=method)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(basic, "column_name", "left").join(med.drop("n"), "column_name", "left")
            .select("column_name", "mean", "median", "min", "max"))


def approx_distinct_counts(df: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Approximate count of distinct non-null values per column, from
    HyperLogLog sketches with 2^lg_buckets buckets (relative standard error
    about 1.04/sqrt(2^lg_buckets)). Values are compared as stored: numbers
    by their text, strings exactly."""
    def sketch_input(f: T.StructField):
        c = col_of(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.concat(F.lit("="), c)  # the sketch passes over empty strings
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.BinaryType)):
            return c
        return c.cast("string")

    fields = df.schema.fields
    one = df.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(f), lg_buckets)),
                              F.lit(0)).alias(f"_a{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.col(f"_a{i}").cast("long").alias("approx_distinct"))
               for i, f in enumerate(fields)]
    return one.select(F.inline(F.array(*entries)))
