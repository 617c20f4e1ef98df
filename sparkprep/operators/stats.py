"""Distributed statistics shared by every domain: ordered positions, exact and
approximate quantiles, equal-width histograms, box-plot numbers, ranked value
counts and shares.

None of these gathers a whole group into one task. Exact quantiles are selected
by counting around their sketched positions, without a sort; global positions
come from a range-partitioned sort whose per-partition counts become rank
offsets; ranked top-k lists use ``row_number() <= k`` so that Spark limits each
group map-side before the shuffle. Tables of figures per group are stored before
rows are joined with them, so that the planner knows whether they are small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.session import durable, stored

# Rank error, as a share of a group, of the sketches that bracket its exact quantiles.
SKETCH_ERROR = 1 / 20_000


def allow_group_limit(spark, k: int) -> None:
    """Lets Spark cut ranked groups map-side for limits up to ``k``.

    Spark only inserts its per-task group limit below the shuffle of a
    ``rank() <= k`` filter when k is within a session threshold (1000 by
    default); this raises the threshold when needed, never lowers it.
    """
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if 0 <= current < k:
        spark.conf.set(key, str(k))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL; the keys appear once."""
    if not keys:
        raise ValueError("a join needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def sorted_positions(df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = (),
                     pos_col: str = "_pos", n_col: str = "_n") -> DataFrame:
    """Adds the 0-based position of each row within its ``by`` group under
    ``order_by``, and the group size.

    Rows are range-partitioned on (by, order) and sorted within partitions, so
    a large group spreads over many tasks. Counts per (partition, group) — at
    most partitions + groups rows — give each partition's starting offset.
    The order should be total (ties broken) unless tied rows are identical.
    The sorted rows are checkpointed, which also cuts their lineage.
    """
    keys = [F.col(b).asc_nulls_first() for b in by] + list(order_by)
    # Both the counts and the rows must see the same partitions, so the
    # sorted rows are written once to the checkpoint folder.
    s = durable(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("__sp_pid", F.spark_partition_id())
                .withColumn("__sp_rid", F.monotonically_increasing_id()))
    counts = s.groupBy("__sp_pid", *by).agg(F.count(F.lit(1)).alias("__sp_cnt"),
                                         F.min("__sp_rid").alias("__sp_first"))
    grp = Window.partitionBy(*[F.col(b) for b in by]) if by else Window.partitionBy()
    before = grp.orderBy("__sp_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts
                     .withColumn("__sp_start", F.coalesce(F.sum("__sp_cnt").over(before), F.lit(0)))
                     .withColumn(n_col, F.sum("__sp_cnt").over(grp))
                     .drop("__sp_cnt"), "rank-offsets")
    out = _null_safe_join(s, offsets, ["__sp_pid", *by])
    return (out.withColumn(pos_col, F.col("__sp_start") + F.col("__sp_rid") - F.col("__sp_first"))
            .drop("__sp_pid", "__sp_rid", "__sp_first", "__sp_start"))


def quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
              by: Sequence[str] = (), method: str = "exact",
              accuracy: int = 10000) -> DataFrame:
    """Quantiles of the non-null values of ``value`` per ``by`` group.

    Returns one row per group with ``n`` (the non-null count) and one column
    per entry of ``probs``. ``method='exact'`` interpolates linearly between
    the two nearest order statistics (position p·(n-1)); ``method='approx'``
    uses ``percentile_approx`` with the given accuracy, in a single pass.
    NaN sorts above every number, as in Spark.

    Exact quantiles take two passes whatever the size of a group. Sketches
    first give two values that enclose each quantile. Then rows are counted:
    one by one value between these, and all together elsewhere. Both passes
    combine rows in each task, so equal values never meet as rows.
    """
    d = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    names = list(probs)
    if method == "approx":
        agg = d.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("_v", [float(probs[k]) for k in names], accuracy).alias("_q"))
        return agg.select(*by, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
    if method != "exact":
        raise ValueError(f"unknown quantile method {method!r}")
    around = [min(1.0, max(0.0, float(probs[k]) + side * 3 * SKETCH_ERROR)) for k in names for side in (-1, 1)]
    sketched = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.nanvl("_v", F.lit(float("inf"))), around, int(1 / SKETCH_ERROR)).alias("_edges"))
    if by:
        bounded = _null_safe_join(d, stored(sketched, "quantile-brackets"), by)
    else:
        one = sketched.first()
        edges = F.array(*map(F.lit, one["_edges"] or [None] * len(around))).cast("array<double>")
        bounded = d.withColumn("n", F.lit(one["n"])).withColumn("_edges", edges)
    v, edge = F.col("_v"), [F.col("_edges")[i] for i in range(len(around))]
    inside = F.isnan(v)
    for low, high in zip(edge[::2], edge[1::2]):
        inside = inside | v.between(low, high)
    # values outside count together at the next edge below them, after the edge's own rows
    place = F.when(inside, v).otherwise(F.greatest(*[F.when(v > e, e) for e in edge]))
    counts = (bounded.select(*by, "n", "_v", inside.alias("_in"), place.alias("_at")).groupBy(*by, "n", "_in", "_at")
              .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_low"), F.max("_v").alias("_high")))
    upto = Window.partitionBy(*by).orderBy(F.col("_at").asc_nulls_first(), F.col("_in").desc())
    ranked = counts.withColumn("_upto", F.sum("_c").over(upto.rowsBetween(Window.unboundedPreceding, 0)))

    def statistic(position: Column) -> Column:
        """The value at a position of the sorted group; the ends of a run outside the brackets are known too."""
        here = (F.col("_upto") > position) & (F.col("_upto") - F.col("_c") <= position)
        value = (F.when(F.col("_low") == F.col("_high"), F.col("_low"))
                 .when(F.col("_upto") - F.col("_c") == position, F.col("_low"))
                 .when(F.col("_upto") - 1 == position, F.col("_high"))
                 .otherwise(F.raise_error(F.lit("a quantile lies outside its sketched bounds"))))
        return F.max(F.when(here, value))

    positions = {k: F.lit(float(probs[k])) * (F.col("n") - F.lit(1)) for k in names}
    aggs = [F.coalesce(F.max("n"), F.lit(0)).alias("n")]
    for k, h in positions.items():
        aggs += [statistic(F.floor(h)).alias(f"_lo_{k}"), statistic(F.ceil(h)).alias(f"_hi_{k}")]
    outs = []
    for k, h in positions.items():
        lo, hi = F.col(f"_lo_{k}"), F.col(f"_hi_{k}")
        interp = (F.ceil(h) - h) * lo + (h - F.floor(h)) * hi
        outs.append(F.when((F.floor(h) == F.ceil(h)) | (lo == hi), lo).otherwise(interp).alias(k))
    return ranked.groupBy(*by).agg(*aggs).select(*by, "n", *outs)


def unpivot_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
                   name_col: str = "column_name", value_col: str = "value",
                   cast: str | None = "double") -> DataFrame:
    """Long form (keep..., name, value) of the listed columns, one pass."""
    from sparkprep.functions import col_of
    entries = [F.struct(F.lit(c).alias(name_col),
                        (col_of(c).cast(cast) if cast else col_of(c)).alias(value_col))
               for c in cols]
    return df.select(*[col_of(k) for k in keep], F.inline(F.array(*entries)))


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of v among ``bins`` equal-width bins on [lo, hi].

    Edges are lo + i·width with the last edge exactly hi; the index from the
    scaled offset is corrected by one where v falls outside its bin's edges,
    so values on an edge land where the edges say; the maximum goes in the
    last bin.
    """
    width = (hi - lo) / F.lit(float(bins))
    i0 = F.floor((v - lo) * (F.lit(float(bins)) / (hi - lo)))
    i0 = F.when(i0 >= bins, F.lit(bins - 1)).when(i0 < 0, F.lit(0)).otherwise(i0)

    def edge(i: Column) -> Column:
        return F.when(i >= bins, hi).otherwise(lo + i * width)

    i1 = (F.when(v < edge(i0), i0 - 1)
          .when((v >= edge(i0 + 1)) & (i0 != bins - 1), i0 + 1)
          .otherwise(i0))
    return F.greatest(F.least(i1, F.lit(bins - 1)), F.lit(0)).cast("int")


def value_ranges(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group min and max, widened by ±0.5 when the two are equal."""
    r = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.min(value).alias("_lo0"), F.max(value).alias("_hi0"), F.count(F.lit(1)).alias("_cnt"))
    same = F.col("_lo0") == F.col("_hi0")
    return (r.withColumn("_lo", F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")))
             .withColumn("_hi", F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")))
             .drop("_lo0", "_hi0"))


def histogram(df: DataFrame, value: str, by: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histogram of ``value`` per group on the group's own range.

    Output: by..., bin, lower, upper, count, with empty bins included; the
    counts of a group sum to its non-null count. A group without non-null
    values gives no rows. ``by`` must name at least one column.
    """
    if not by:
        raise ValueError("histogram needs a group column; add a literal label")
    d = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranges = stored(value_ranges(d, "_v", by), "value-ranges")
    binned = _null_safe_join(d, ranges, list(by)).select(
        *by, bin_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    grid = ranges.select(*by, "_lo", "_hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select(
        *by, "bin",
        (F.col("_lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("_hi"))
         .otherwise(F.col("_lo") + (F.col("bin") + 1) * width).alias("upper"))
    out = _null_safe_join(grid, counts, [*by, "bin"], "left")
    return out.select(*by, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def boxplot_stats(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5,
                  method: str = "exact") -> DataFrame:
    """Box-plot numbers per group: q1, median, q3, whiskers and outlier count.

    Fences are q1 - k·iqr and q3 + k·iqr. The lower whisker is the smallest
    value at or above the lower fence, never above q1; the upper whisker the
    largest at or below the upper fence, never below q3. Outliers lie strictly
    outside the fences.
    """
    d = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    q = quantiles(d, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by, method=method)
    iqr = F.col("q3") - F.col("q1")
    q = stored(q.withColumn("_lf", F.col("q1") - F.lit(k) * iqr).withColumn("_uf", F.col("q3") + F.lit(k) * iqr), "fences")
    j = _null_safe_join(d, q.select(*by, "_lf", "_uf"), list(by))
    agg = j.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).alias("_lw"),
        F.max(F.when(F.col("_v") <= F.col("_uf"), F.col("_v"))).alias("_uw"),
        F.count_if((F.col("_v") < F.col("_lf")) | (F.col("_v") > F.col("_uf"))).alias("n_outliers"))
    out = _null_safe_join(q, agg, list(by))
    return out.select(
        *by, "q1", "median", "q3",
        F.when(F.col("_lw").isNull() | (F.col("_lw") > F.col("q1")), F.col("q1"))
         .otherwise(F.col("_lw")).alias("lower_whisker"),
        F.when(F.col("_uw").isNull() | (F.col("_uw") < F.col("q3")), F.col("q3"))
         .otherwise(F.col("_uw")).alias("upper_whisker"),
        F.col("n_outliers").cast("long").alias("n_outliers"))


def ranked_counts(df: DataFrame, value: str, by: Sequence[str] = (), k: int | None = None,
                  null_label: str | None = None, keep_nulls: bool = False) -> DataFrame:
    """Counts per (by, value), ranked within ``by`` by count descending, then
    value ascending in code-point order (a NULL value last on ties).

    With ``k`` only ranks 1..k are kept, limited map-side per group. With
    ``null_label`` NULL is counted and shown as that label. Output columns:
    by..., rank, value, count.
    """
    d = df.select(*by, F.col(value).alias("_val"))
    if not keep_nulls and null_label is None:
        d = d.where(F.col("_val").isNotNull())
    counts = d.groupBy(*by, "_val").agg(F.count(F.lit(1)).alias("count"))
    w = (Window.partitionBy(*[F.col(b) for b in by]) if by else Window.partitionBy()).orderBy(
        F.col("count").desc(), F.col("_val").isNull().asc(), F.col("_val").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    shown = F.col("_val") if null_label is None else F.coalesce(F.col("_val"), F.lit(null_label))
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), shown.alias("value"),
                         F.col("count").cast("long").alias("count"))


def class_balance(df: DataFrame, col: str) -> DataFrame:
    """Count and percentage per non-null class, with rank 1 the largest count
    (ties by class ascending)."""
    d = df.select(F.col(col).cast("string").alias("class")).where(F.col("class").isNotNull())
    counts = d.groupBy("class").agg(F.count(F.lit(1)).alias("count"))
    total = Window.partitionBy()
    order = Window.partitionBy().orderBy(F.col("count").desc(), F.col("class").asc())
    return counts.select(
        "class", F.col("count").cast("long").alias("count"),
        (F.lit(100.0) * F.col("count") / F.sum("count").over(total)).alias("pct"),
        F.row_number().over(order).cast("int").alias("rank"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (diagonal included) over
    rows where both values are non-null, in one aggregate. NULL when fewer
    than two such rows or either column is constant over them."""
    from sparkprep.functions import col_of
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        both = col_of(a).isNotNull() & col_of(b).isNotNull()
        va = F.when(both, col_of(a).cast("double"))
        vb = F.when(both, col_of(b).cast("double"))
        aggs.append(F.try_divide(F.covar_samp(va, vb),
                                 F.stddev_samp(va) * F.stddev_samp(vb)).alias(f"_r{i}"))
        aggs.append(F.count_if(both).alias(f"_n{i}"))
    for i, a in enumerate(cols):
        aggs.append(F.stddev_samp(col_of(a).cast("double")).alias(f"_s{i}"))
        aggs.append(F.count(col_of(a)).alias(f"_c{i}"))
    one = df.agg(*aggs)
    entries = []

    def r_expr(i):
        r = F.col(f"_r{i}")
        return F.when((F.col(f"_n{i}") < 2) | F.isnan(r), F.lit(None).cast("double")).otherwise(r)

    for i, (a, b) in enumerate(pairs):
        for x, y in ((a, b), (b, a)):
            entries.append(F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"),
                                    r_expr(i).alias("r")))
    for i, a in enumerate(cols):
        ok = (F.col(f"_c{i}") >= 2) & (F.col(f"_s{i}") > 0)
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(a).alias("col_b"),
                                F.when(ok, F.lit(1.0)).otherwise(F.lit(None).cast("double")).alias("r")))
    return one.select(F.inline(F.array(*entries)))


def pair_density(df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 30,
                 by: Sequence[str] = (), entity: str | None = None, most_entities: int = 12) -> DataFrame:
    """Joint bin counts of each (x, y) pair over rows where both are non-null.

    Each data set, a group of ``by``, has its own bins over the range of its
    counted rows. If it has 1 to ``most_entities`` distinct non-null values of
    ``entity``, its counts are split by them and rows without one are left out;
    otherwise ``entity`` is NULL and all rows count. Returns by..., x_col, y_col,
    entity (if given), x_bin, y_bin and count, without empty cells.
    """
    from sparkprep.functions import col_of
    entries = [F.struct(F.lit(x).alias("x_col"), F.lit(y).alias("y_col"),
                        col_of(x).cast("double").alias("_x"), col_of(y).cast("double").alias("_y"))
               for x, y in pairs]
    split = [entity] if entity else []
    if entity:
        # a row for each data set and entity, then for each data set
        found = df.where(col_of(entity).isNotNull()).groupBy(*by, entity).agg(F.lit(1).alias("_one"))
        found = found.groupBy(*by).agg((F.count("*") <= most_entities).alias("_split"))
        if by:
            df = _null_safe_join(df, stored(found, "entity-counts"), by, "left")
        else:
            one = found.first()
            df = df.withColumn("_split", F.lit(bool(one and one["_split"]) and df.where(col_of(entity).isNotNull()).limit(1).count() > 0))
        df = df.withColumn("_split", F.coalesce("_split", F.lit(False))).where(~F.col("_split") | col_of(entity).isNotNull())
        df = df.withColumn(entity, F.when(F.col("_split"), col_of(entity)))
    long = df.select(*by, *split, F.inline(F.array(*entries))).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    keys = [*by, "x_col", "y_col"]
    limits = [f(c).alias(n) for c, low, high in (("_x", "_xlo", "_xhi"), ("_y", "_ylo", "_yhi")) for f, n in ((F.min, low), (F.max, high))]
    ranges = stored(long.groupBy(*keys).agg(*limits), "pair-ranges")

    def binned(v: str, low: str, high: str) -> Column:
        half = F.when(F.col(low) == F.col(high), F.lit(0.5)).otherwise(F.lit(0.0))
        return bin_index(F.col(v), F.col(low) - half, F.col(high) + half, bins)

    cells = _null_safe_join(long, ranges, keys).select(
        *keys, *split, binned("_x", "_xlo", "_xhi").alias("x_bin"), binned("_y", "_ylo", "_yhi").alias("y_bin"))
    return cells.groupBy(*keys, *split, "x_bin", "y_bin").agg(F.count(F.lit(1)).cast("long").alias("count"))


def crosstab(df: DataFrame, row: str, col: str, levels: Sequence[str]) -> DataFrame:
    """Contingency counts: one row per ``row`` value with at least one
    counted row, one column per level of ``col``; NULL keys are dropped and
    empty cells are 0. Levels are given, so no extra pass finds them."""
    d = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    p = d.groupBy(row).pivot(col, list(levels)).agg(F.count(F.lit(1)))
    counted = d.where(F.col(col).isin(list(levels))).select(row).distinct()
    p = p.join(counted, row, "left_semi")
    return p.select(row, *[F.coalesce(F.col(f"`{lv}`"), F.lit(0)).cast("long").alias(lv)
                           for lv in levels])


def crosstab_row_pct(counts: DataFrame, row: str, levels: Sequence[str]) -> DataFrame:
    """Each cell of a contingency table as a percentage of its row total."""
    total = None
    for lv in levels:
        total = F.col(f"`{lv}`") if total is None else total + F.col(f"`{lv}`")
    return counts.select(row, *[(F.lit(100.0) * F.col(f"`{lv}`") / total).alias(f"{lv}_pct")
                                for lv in levels])


def pivot_mean(df: DataFrame, index: str, columns: str, value: str,
               prefix: str | None = None, levels: Sequence | None = None) -> DataFrame:
    """Mean of ``value`` per (index, columns) cell, one column per level of
    ``columns`` (named ``<prefix><level>``); NULL where a cell has no value.
    Levels are found with one small distinct query unless given."""
    d = df.where(F.col(columns).isNotNull())
    if levels is None:
        levels = sorted(r[0] for r in d.select(columns).distinct().collect())
    p = d.groupBy(index).pivot(columns, list(levels)).agg(F.avg(value))
    name = prefix if prefix is not None else f"{columns}_"
    return p.select(index, *[F.col(f"`{lv}`").alias(f"{name}{lv}") for lv in levels])
