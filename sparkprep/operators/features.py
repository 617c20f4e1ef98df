"""Feature engineering: row totals, dominant column, quantile and fixed
bands, keyed Gaussian noise, label and one-hot encodings, combined
categories and code lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions import col_of, keyed_normal
from sparkprep.operators.clean import row_sum
from sparkprep.operators.stats import quantiles, sorted_positions, unpivot_values
from sparkprep.session import stored


def row_total(df: DataFrame, cols: Sequence[str], out: str = "total") -> DataFrame:
    """Adds the sum of ``cols`` per row, NULLs skipped; 0 when all are NULL."""
    return df.withColumn(out, row_sum(cols))


def dominant_column(df: DataFrame, cols: Sequence[str], out: str = "dominant") -> DataFrame:
    """Adds the name of the row's largest non-null column among ``cols``,
    the earliest on ties; NULL when all are NULL."""
    best = None
    best_name = None
    expr_name = F.lit(None).cast("string")
    # Walk left to right keeping the first strict maximum.
    for c in cols:
        v = col_of(c).cast("double")
        if best is None:
            best, best_name = v, F.when(v.isNotNull(), F.lit(c))
            continue
        take = v.isNotNull() & (best.isNull() | (v > best))
        best_name = F.when(take, F.lit(c)).otherwise(best_name)
        best = F.when(take, v).otherwise(best)
    if best_name is not None:
        expr_name = best_name
    return df.withColumn(out, expr_name)


def quantile_bands(df: DataFrame, col: str, labels: Sequence[str], fallback: str,
                   out: str = "band", method: str = "exact") -> DataFrame:
    """Labels ``col`` by quantile bands with right-closed bins, the first one
    holding the minimum. Edges are the 0, 1/k, ..., 1 quantiles for k labels.
    If any two edges coincide (or there is no value), every row gets
    ``fallback``; otherwise a NULL value gets NULL."""
    k = len(labels)
    probs = {f"e{i}": i / k for i in range(k + 1)}
    rows = quantiles(df, col, probs, method=method).collect()
    edges = [rows[0][f"e{i}"] for i in range(k + 1)] if rows else None
    if edges is None or len(set(edges)) < len(edges):
        return df.withColumn(out, F.lit(fallback))
    v = col_of(col).cast("double")
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for i in range(k - 1):
        expr = expr.when(v <= F.lit(edges[i + 1]), F.lit(labels[i]))
    return df.withColumn(out, expr.otherwise(F.lit(labels[-1])))


def fixed_bands(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str],
                out: str = "band", order_out: str | None = None) -> DataFrame:
    """Labels ``col`` with right-closed bins (edges[i], edges[i+1]]; values
    at or below the first edge or above the last get NULL. ``order_out``
    receives the 1-based band number."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    v = col_of(col)
    label = F.lit(None).cast("string")
    order = F.lit(None).cast("int")
    for i in reversed(range(len(labels))):
        inside = (v > F.lit(edges[i])) & (v <= F.lit(edges[i + 1]))
        label = F.when(inside, F.lit(labels[i])).otherwise(label)
        order = F.when(inside, F.lit(i + 1)).otherwise(order)
    out_df = df.withColumn(out, label)
    if order_out:
        out_df = out_df.withColumn(order_out, order)
    return out_df


def add_noise(df: DataFrame, cols: Sequence[str], key: str, level: float = 0.03,
              seed: int = 42, suffix: str = "_noisy") -> DataFrame:
    """Adds ``<col>_noisy`` = col + N(0, (level·s)^2) for each column present,
    where s is the sample standard deviation of its non-null values.
    Columns whose s is undefined or zero get no copy. Draws depend only on
    the seed, the column name and ``key``, never on partitioning."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    stds = df.agg(*[F.stddev_samp(col_of(c).cast("double")).alias(f"_s{i}")
                    for i, c in enumerate(present)]).collect()[0]
    out = df
    for i, c in enumerate(present):
        s = stds[f"_s{i}"]
        if s is None or s != s or s == 0:
            continue
        noise = keyed_normal(seed, F.lit(c), col_of(key)) * F.lit(level * s)
        out = out.withColumn(c + suffix, col_of(c).cast("double") + noise)
    return out


def label_codes(df: DataFrame, cols: Sequence[str], order_by: str) -> DataFrame:
    """(column_name, value, code): the distinct values of each column, NULL
    included, numbered from 0 in order of their smallest ``order_by``."""
    long = unpivot_values(df, cols, keep=[order_by], cast="string")
    first = long.groupBy("column_name", "value").agg(F.min(col_of(order_by)).alias("_first"))
    ranked = sorted_positions(first, [F.col("_first").asc(), F.col("value").asc_nulls_first()],
                              ["column_name"], pos_col="code")
    return ranked.select("column_name", "value", F.col("code").cast("long").alias("code"))


def label_encode(df: DataFrame, cols: Sequence[str], order_by: str,
                 suffix: str = "_label") -> DataFrame:
    """Adds ``<col>_label``: 0-based codes in order of first appearance
    (smallest ``order_by``); NULL gets its own code; values compare exactly."""
    codes = stored(label_codes(df, cols, order_by), "label-codes")
    out = df
    for c in cols:
        cc = codes.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias("_cv"), F.col("code").alias(c + suffix))
        out = out.join(cc, col_of(c).cast("string").eqNullSafe(F.col("_cv")), "left").drop("_cv")
    return out


def one_hot(df: DataFrame, cols: Sequence[str], max_unique: int = 15,
            levels: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Replaces each column with at most ``max_unique`` distinct non-null
    values by boolean columns ``<col>_<value>`` (NULL is all false). Columns
    in ``levels`` use the given levels, so unused ones still get a column.
    Levels are collected only for columns already known to be small. A name
    that another column has, but for its case, gets a number."""
    levels = dict(levels or {})
    todo = [c for c in cols if c not in levels]
    if todo:
        counts = df.agg(*[F.count_distinct(col_of(c)).alias(f"_d{i}")
                          for i, c in enumerate(todo)]).collect()[0]
        small = [c for i, c in enumerate(todo) if counts[f"_d{i}"] <= max_unique]
        if small:
            got = df.agg(*[F.array_sort(F.collect_set(col_of(c).cast("string"))).alias(f"_l{i}")
                           for i, c in enumerate(small)]).collect()[0]
            for i, c in enumerate(small):
                levels[c] = list(got[f"_l{i}"])
    out = []
    taken = {c.lower() for c in df.columns if c not in levels}
    for c in df.columns:
        if c in levels:
            for lv in levels[c]:
                name = base = f"{c}_{lv}"
                n = 1
                while name.lower() in taken:
                    n += 1
                    name = f"{base}_{n}"
                taken.add(name.lower())
                out.append(F.coalesce(col_of(c).cast("string") == F.lit(lv), F.lit(False)).alias(name))
        else:
            out.append(col_of(c))
    return df.select(*out)


def combine_categories(df: DataFrame, a: str, b: str, out: str, fallback: str,
                       sep: str = " / ", null_text: str = "nan") -> DataFrame:
    """Adds ``a + sep + b`` with NULL written as ``null_text``; if either
    column is absent, every row gets ``fallback``."""
    if a not in df.columns or b not in df.columns:
        return df.withColumn(out, F.lit(fallback))
    return df.withColumn(out, F.concat(
        F.coalesce(col_of(a).cast("string"), F.lit(null_text)), F.lit(sep),
        F.coalesce(col_of(b).cast("string"), F.lit(null_text))))


def map_codes(df: DataFrame, col: str, mapping: Mapping, out: str,
              default: str | None = None) -> DataFrame:
    """Adds display names for codes; unmapped codes and NULL get ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return df.withColumn(out, F.coalesce(F.try_element_at(lookup, col_of(col)),
                                         F.lit(default).cast("string")))
