"""Cleaning and filters: number coercion, imputation, deduplication,
winsorizing and quantile-based row filters.

Per-column statistics are computed in one distributed pass over a long form
of the columns and come back to the driver only as a handful of numbers (one
row per column), which are then applied as literals in a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions import col_of, parses_as_number, to_number
from sparkprep.operators.profile import categorical_columns, numeric_columns
from sparkprep.operators.stats import quantiles, unpivot_values


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Mapping[str, float],
                     method: str = "exact") -> dict[str, dict]:
    """{column: {name: value, 'n': count}} for the non-null values of each
    column; all columns share one sort. Columns without values are absent."""
    if not cols:
        return {}
    long = unpivot_values(df, cols)
    rows = quantiles(long, "value", probs, ["column_name"], method=method).collect()
    return {r["column_name"]: r.asDict() for r in rows}


def coerce_numeric(df: DataFrame, exclude: Sequence[str] = (), min_ratio: float = 0.8,
                   only_if_fewer_than: int = 5) -> DataFrame:
    """Converts mostly-numeric text columns to double.

    Applies only when the table has fewer than ``only_if_fewer_than`` numeric
    columns (``exclude`` not counted). A string column converts when at least
    ``min_ratio`` of all rows hold an ASCII decimal number after trimming
    spaces (NULL rows count as failures); cells that do not parse become
    NULL. One aggregate decides all columns.
    """
    if len(numeric_columns(df, exclude)) >= only_if_fewer_than:
        return df
    strings = categorical_columns(df, exclude)
    if not strings:
        return df
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(parses_as_number(col_of(c))).alias(f"_p{i}")
                     for i, c in enumerate(strings)]).collect()[0]
    rows = stats["_rows"]
    convert = {c for i, c in enumerate(strings)
               if rows > 0 and stats[f"_p{i}"] >= min_ratio * rows}
    return df.select(*[to_number(col_of(c)).alias(c) if c in convert else col_of(c)
                       for c in df.columns])


def impute_median(df: DataFrame, cols: Sequence[str], method: str = "exact") -> DataFrame:
    """Fills NULLs of each column with its median (linear interpolation);
    a column with no values stays NULL. Filled columns become double."""
    med = column_quantiles(df, cols, {"median": 0.5}, method)
    out = []
    for c in df.columns:
        if c in cols:
            m = med.get(c, {}).get("median")
            v = col_of(c).cast("double")
            out.append((F.coalesce(v, F.lit(m).cast("double")) if m is not None else v).alias(c))
        else:
            out.append(col_of(c))
    return df.select(*out)


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column, smallest value on ties."""
    if not cols:
        return {}
    long = unpivot_values(df, cols, cast="string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("_c")).alias("_neg"), F.col("value"))).alias("mode"))
    found = {r["column_name"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def impute_mode(df: DataFrame, cols: Sequence[str], fallback: str = "unknown") -> DataFrame:
    """Fills NULLs of each column with its mode (smallest value in code-point
    order on ties), or ``fallback`` if the column has no values."""
    modes = column_modes(df, cols)
    return df.select(*[
        F.coalesce(col_of(c), F.lit(modes[c] if modes[c] is not None else fallback)).alias(c)
        if c in cols else col_of(c) for c in df.columns])


def drop_duplicate_rows(df: DataFrame, order_by: str | None = None,
                        cols: Sequence[str] | None = None) -> DataFrame:
    """Keeps one row per group of rows equal in ``cols`` (default: every
    column but ``order_by``); NULL equals NULL. With ``order_by`` the kept row
    carries the group's smallest ``order_by``. Copies are combined map-side,
    so even a very large group of copies leaves each task as one row."""
    if order_by is None:
        return df.dropDuplicates(list(cols) if cols else None)
    keys = list(cols) if cols else [c for c in df.columns if c != order_by]
    kept = df.groupBy(*[col_of(c) for c in keys]).agg(F.min(col_of(order_by)).alias(order_by))
    return kept.select(*[col_of(c) for c in df.columns])


def duplicate_summary(df: DataFrame, order_by: str | None = None) -> DataFrame:
    """Rows before, duplicates removed, rows after and column count, lines
    compared on every column but ``order_by``. One grouped pass: the copies
    of a line are counted map-side, then the groups are summed."""
    keys = [c for c in df.columns if c != order_by]
    groups = df.groupBy(*[col_of(c) for c in keys]).agg(F.count(F.lit(1)).alias("_copies"))
    totals = groups.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_before"),
                        F.count(F.lit(1)).cast("long").alias("rows_after"))
    return totals.select("rows_before", (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed"),
                         "rows_after", F.lit(len(df.columns)).cast("int").alias("columns_after"))


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5,
               method: str = "exact") -> dict[str, tuple[float, float, float, float]]:
    """{column: (q1, q3, lower fence, upper fence)} for columns with values."""
    qs = column_quantiles(df, cols, {"q1": 0.25, "q3": 0.75}, method)
    out = {}
    for c, r in qs.items():
        iqr = r["q3"] - r["q1"]
        out[c] = (r["q1"], r["q3"], r["q1"] - k * iqr, r["q3"] + k * iqr)
    return out


def winsorize(df: DataFrame, cols: Sequence[str], k: float = 1.5, method: str = "exact") -> DataFrame:
    """Clips each column to its fences q1 - k·iqr and q3 + k·iqr; NULLs and
    all-NULL columns are unchanged."""
    fences = iqr_fences(df, cols, k, method)
    out = []
    for c in df.columns:
        if c in fences:
            _, _, lo, hi = fences[c]
            v = col_of(c).cast("double")
            out.append(F.when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi))
                       .otherwise(v).alias(c))
        else:
            out.append(col_of(c))
    return df.select(*out)


def outlier_summary(df: DataFrame, cols: Sequence[str], k: float = 1.5,
                    method: str = "exact") -> DataFrame:
    """Per column with values: fences (3 decimals), count strictly outside
    the unrounded fences, and that count as a percentage of all rows
    (2 decimals)."""
    fences = iqr_fences(df, cols, k, method)
    spark = df.sparkSession
    schema = "column_name string, lower double, upper double, n_outliers long, pct_outliers double"
    present = [c for c in cols if c in fences]
    if not present:
        return spark.createDataFrame([], schema)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(present):
        _, _, lo, hi = fences[c]
        v = col_of(c).cast("double")
        aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"_o{i}"))
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.round(F.lit(fences[c][2]), 3).alias("lower"),
                        F.round(F.lit(fences[c][3]), 3).alias("upper"),
                        F.col(f"_o{i}").cast("long").alias("n_outliers"))
               for i, c in enumerate(present)]
    long = one.select("_rows", F.inline(F.array(*entries)))
    return long.select("column_name", "lower", "upper", "n_outliers",
                       F.round(F.lit(100.0) * F.col("n_outliers") / F.col("_rows"), 2)
                       .alias("pct_outliers"))


def row_sum(cols: Sequence[str]):
    """Sum across columns skipping NULLs; 0 when all are NULL."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(col_of(c).cast("double"), F.lit(0.0))
    return total


def filter_by_total_quantile(df: DataFrame, cols: Sequence[str], q: float = 0.75,
                             total_col: str = "total", method: str = "exact") -> DataFrame:
    """Rows whose total over ``cols`` (NULLs skipped) is at or above the
    q-quantile of all rows' totals; the total is added as ``total_col``."""
    with_total = df.withColumn(total_col, row_sum(cols))
    r = quantiles(with_total, total_col, {"t": q}, method=method).collect()
    if not r:
        return with_total.limit(0)
    return with_total.where(F.col(total_col) >= F.lit(r[0]["t"]))


def filter_above_median(df: DataFrame, cols: Sequence[str], method: str = "exact") -> DataFrame:
    """Rows at or above the median in every listed column; NULL fails."""
    med = column_quantiles(df, cols, {"median": 0.5}, method)
    cond = F.lit(True)
    for c in cols:
        m = med.get(c, {}).get("median")
        cond = cond & (F.lit(False) if m is None else F.coalesce(col_of(c) >= F.lit(m), F.lit(False)))
    return df.where(cond)


def filter_cohort(df: DataFrame, equals: Mapping[str, object] | None = None,
                  ranges: Mapping[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Rows equal to each value in ``equals`` and strictly inside each open
    range (lo, hi) of ``ranges`` (None leaves a side open)."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (col_of(c) == F.lit(v))
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            cond = cond & (col_of(c) > F.lit(lo))
        if hi is not None:
            cond = cond & (col_of(c) < F.lit(hi))
    return df.where(cond)
