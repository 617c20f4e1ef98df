"""Jobs over the population table (``population_by_age``).

Each public function takes a SparkSession and the folder holding the tables
and returns a DataFrame. They apply the generic operators with this table's
roles: ``row_id`` is the line number (never a measure or a category), the
measures are the three age groups and the urban share, and the string
columns are categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators import clean, features, profile, sampling, stats
from sparkprep.session import run_folder, stored
from sparkprep.sources import files
from sparkprep.sources.tables import POPULATION_SCHEMA, read_population, read_table

LINE = "row_id"
AGE_GROUPS = ["pop_0_14", "pop_15_64", "pop_65_plus"]
MEASURES = ["pop_0_14", "pop_15_64", "pop_65_plus", "urban_pct"]
CATEGORIES = ["country", "continent", "income_group", "notes"]
NOISE_COLUMNS = ["pop_0_14", "pop_15_64"]

# Band labels of the total population and of the young population.
TOTAL_BANDS = ["low", "below average", "above average", "high"]
TOTAL_BANDS_FALLBACK = "mixed"
YOUNG_BANDS = ["low", "medium-low", "medium-high", "high"]
YOUNG_BANDS_FALLBACK = "undetermined"
PROFILE_FALLBACK = "basic profile"


def raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_population(spark, tables)


def coerced(spark: SparkSession, tables: str) -> DataFrame:
    return clean.coerce_numeric(raw(spark, tables), exclude=[LINE])


def coerce_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """The raw table with mostly-numeric text columns turned into numbers."""
    return coerced(spark, tables)


def impute_median(spark: SparkSession, tables: str) -> DataFrame:
    """Measures with gaps filled by each measure's median."""
    df = clean.impute_median(coerced(spark, tables), MEASURES)
    return df.select(LINE, *MEASURES)


def impute_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Categories with gaps filled by each column's most frequent value."""
    df = clean.impute_mode(coerced(spark, tables), CATEGORIES)
    return df.select(LINE, *CATEGORIES)


def winsorized(spark: SparkSession, tables: str) -> DataFrame:
    return clean.winsorize(coerced(spark, tables), MEASURES)


def winsorize(spark: SparkSession, tables: str) -> DataFrame:
    """Measures clipped to their 1.5·IQR fences."""
    return winsorized(spark, tables).select(LINE, *MEASURES)


def with_total(df: DataFrame) -> DataFrame:
    return features.row_total(df, AGE_GROUPS, "total_population")


def row_total(spark: SparkSession, tables: str) -> DataFrame:
    """Total population of each line (age groups summed, gaps skipped)."""
    return with_total(coerced(spark, tables)).select(LINE, "total_population")


def dominant_column(spark: SparkSession, tables: str) -> DataFrame:
    """Name of each line's largest age group."""
    df = features.dominant_column(coerced(spark, tables), AGE_GROUPS, "dominant_age_group")
    return df.select(LINE, "dominant_age_group")


def with_total_band(df: DataFrame) -> DataFrame:
    return features.quantile_bands(with_total(df), "total_population", TOTAL_BANDS,
                                   TOTAL_BANDS_FALLBACK, "population_band")


def quantile_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Quartile band of each line's total population."""
    return with_total_band(coerced(spark, tables)).select(LINE, "total_population", "population_band")


def add_noise(spark: SparkSession, tables: str) -> DataFrame:
    """Noisy copies of the young and working-age measures."""
    df = features.add_noise(coerced(spark, tables), NOISE_COLUMNS, key=LINE)
    noisy = [c + "_noisy" for c in NOISE_COLUMNS if c + "_noisy" in df.columns]
    return df.select(LINE, *NOISE_COLUMNS, *noisy)


def label_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of country, continent and income group in order of first line."""
    cols = ["country", "continent", "income_group"]
    df = features.label_encode(raw(spark, tables), cols, LINE)
    return df.select(LINE, *[c + "_label" for c in cols])


def combine_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Demographic profile: population band and dominant age group together."""
    df = with_total_band(coerced(spark, tables))
    df = features.dominant_column(df, AGE_GROUPS, "dominant_age_group")
    df = features.combine_categories(df, "population_band", "dominant_age_group",
                                     "demographic_profile", PROFILE_FALLBACK)
    return df.select(LINE, "demographic_profile")


def filter_by_total_quantile(spark: SparkSession, tables: str) -> DataFrame:
    """Clipped lines whose total is at or above the 75th percentile."""
    df = clean.filter_by_total_quantile(winsorized(spark, tables), AGE_GROUPS, 0.75, "total")
    return df.select(LINE, "total")


def filter_above_median(spark: SparkSession, tables: str) -> DataFrame:
    """Clipped lines at or above the median in young and working-age population."""
    df = clean.filter_above_median(winsorized(spark, tables), ["pop_0_14", "pop_15_64"])
    return df.select(LINE, "pop_0_14", "pop_15_64")


def basic_info(spark: SparkSession, tables: str) -> DataFrame:
    """Schema, roles and null counts of the raw table."""
    return profile.basic_info(raw(spark, tables), no_role=[LINE])


def detect_entity_column(spark: SparkSession, tables: str) -> DataFrame:
    """The column naming each line's entity, among those that the table itself has."""
    return profile.detect_entity_column(read_table(spark, tables, "population_by_age"))


def describe_features(spark: SparkSession, tables: str) -> DataFrame:
    """Type, distinct count and first examples of every column."""
    return profile.describe_features(raw(spark, tables), LINE)


def missing_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Null count and percentage per column of the raw table."""
    return profile.missing_summary(raw(spark, tables))


def missing_map(spark: SparkSession, tables: str) -> DataFrame:
    """Null share per block of 1,000 line numbers and per column."""
    return profile.missing_map(raw(spark, tables), LINE, 1000)


def category_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Thirty most frequent values of each category, missing shown as 'nan'."""
    df = coerced(spark, tables)
    return profile.category_catalog(df, profile.categorical_columns(df, [LINE]), 30)


def numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, median, minimum and maximum of each measure."""
    return profile.numeric_summary(coerced(spark, tables),
                                   ["pop_0_14", "pop_15_64", "urban_pct", "pop_65_plus"])


def duplicate_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows before and after removing repeated lines."""
    return clean.duplicate_summary(raw(spark, tables), LINE)


def drop_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated lines removed, keeping the first of each."""
    return clean.drop_duplicate_rows(raw(spark, tables), LINE)


def outlier_summary(spark: SparkSession, tables: str) -> DataFrame:
    """IQR fences and outlier counts of each measure."""
    return clean.outlier_summary(coerced(spark, tables), MEASURES)


def measures_long(spark: SparkSession, tables: str) -> DataFrame:
    return stats.unpivot_values(coerced(spark, tables), MEASURES)


def histogram(spark: SparkSession, tables: str) -> DataFrame:
    """30-bin histogram of each measure."""
    return stats.histogram(measures_long(spark, tables), "value", ["column_name"], 30)


def boxplot_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of each measure."""
    return stats.boxplot_stats(measures_long(spark, tables), "value", ["column_name"])


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of every pair of measures after median imputation."""
    cols = ["year", "pop_0_14", "pop_15_64", "pop_65_plus", "urban_pct"]
    df = clean.impute_median(coerced(spark, tables), MEASURES)
    return stats.correlation_matrix(df, cols)


def pair_density(spark: SparkSession, tables: str) -> DataFrame:
    """30×30 joint bin counts of adjacent measure pairs."""
    pairs = [("pop_0_14", "pop_15_64"), ("pop_15_64", "pop_65_plus"), ("pop_65_plus", "urban_pct")]
    return stats.pair_density(coerced(spark, tables), pairs, 30)


def rare_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Category values rarer than 3% of lines, up to twenty per column."""
    return sampling.rare_categories(coerced(spark, tables), CATEGORIES)


def top_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Fifteen most frequent values of the first five categories."""
    df = coerced(spark, tables)
    return sampling.top_categories(df, profile.categorical_columns(df, [LINE])[:5], 15)


def preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first twenty lines."""
    return sampling.preview(raw(spark, tables), LINE, 20)


def sorted_series(spark: SparkSession, tables: str) -> DataFrame:
    """Working-age against young population, ordered by young population."""
    return sampling.sorted_series(raw(spark, tables), "pop_0_14", "pop_15_64", LINE, "country")


def compare_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """25-bin histograms of the young population before and after noise."""
    df = features.add_noise(coerced(spark, tables), NOISE_COLUMNS, key=LINE)
    series = [F.struct(F.lit("before").alias("series"), F.col("pop_0_14").alias("value"))]
    if "pop_0_14_noisy" in df.columns:  # a constant measure gets no noise
        series.append(F.struct(F.lit("after").alias("series"), F.col("pop_0_14_noisy").alias("value")))
    long = df.select(F.inline(F.array(*series)))
    return stats.histogram(long, "value", ["series"], 25)


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct non-null values of every column from mergeable
    HyperLogLog sketches (2^14 buckets, about 0.8% relative error): one pass,
    fixed memory per column whatever the table size."""
    return profile.approx_distinct_counts(raw(spark, tables))


def one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """Boolean indicator columns for every category with at most 15 values,
    the population band included with all four of its labels."""
    df = features.dominant_column(with_total_band(coerced(spark, tables)), AGE_GROUPS,
                                  "dominant_age_group")
    cats = profile.categorical_columns(df, [LINE])
    encoded = features.one_hot(df.select(LINE, *cats), cats, 15,
                               levels={"population_band": TOTAL_BANDS + [TOTAL_BANDS_FALLBACK]})
    return encoded


# --- the prepared table and its report ---------------------------------------


PREPARED_COLUMNS = ["row_id", "country", "continent", "income_group", "year", *MEASURES, "notes",
                    "total_population", "population_band", "dominant_age_group",
                    "pop_0_14_noisy", "pop_15_64_noisy", "pop_0_14_band", "demographic_profile"]


@dataclass
class Prepared:
    """The written prepared table, the figures of each stage, and the roles of the raw columns."""
    table: DataFrame
    stages: DataFrame  # position, stage, rows, columns, null_cells
    numeric_columns: list[str]
    categorical_columns: list[str]


def null_counts(df: DataFrame) -> dict[str, int]:
    """NULL cells of each column, and the rows under an empty name, in one pass."""
    counts = df.agg(F.count("*"), *[F.count_if(F.col(c).isNull()) for c in df.columns]).first()
    return dict(zip(["", *df.columns], counts))


def prepare(df_raw: DataFrame, out: str) -> Prepared:
    """Parse numbers, derive total, band and dominant group, fill gaps,
    drop repeated lines, clip outliers, add noisy copies, band the young
    population and combine the categories, in that order.

    Writes the raw profile, the prepared table and the figures of every stage
    to the folder ``out``. The deduplicated table is stored on the way: later
    statistics read it instead of parsing and shuffling again.
    """
    spark = df_raw.sparkSession
    profile.basic_info(df_raw, no_role=[LINE]).coalesce(1).write.parquet(f"{out}/raw_profile")
    parsed = clean.coerce_numeric(df_raw, exclude=[LINE])
    derived = features.dominant_column(with_total_band(parsed), AGE_GROUPS, "dominant_age_group")
    filled = clean.impute_mode(clean.impute_median(derived, MEASURES), CATEGORIES)
    clipped = clean.winsorize(stored(clean.drop_duplicate_rows(filled, LINE), "deduplicated"), MEASURES)
    noisy = features.add_noise(clipped, NOISE_COLUMNS, key=LINE)
    banded = features.quantile_bands(noisy, "pop_0_14", YOUNG_BANDS, YOUNG_BANDS_FALLBACK,
                                     "pop_0_14_band")
    final = features.combine_categories(banded, "population_band", "dominant_age_group",
                                        "demographic_profile", PROFILE_FALLBACK)
    final.select(*[c for c in PREPARED_COLUMNS if c in final.columns]).write.parquet(f"{out}/prepared")
    table = spark.read.parquet(f"{out}/prepared")

    # Stages that only add columns share a pass: their figures are sums over the columns that they had.
    info = spark.read.parquet(f"{out}/raw_profile").select("column_name", "null_count", "row_count").collect()
    raw_nulls = {r["column_name"]: r["null_count"] for r in info} | {"": info[0]["row_count"]}
    open_gaps, no_gaps, last = null_counts(derived), null_counts(filled), null_counts(table)
    added = [c for c in derived.columns if c not in parsed.columns]
    after = [c for c in table.columns if c not in derived.columns]
    figures = [("raw", df_raw.columns, raw_nulls), ("numbers parsed", parsed.columns, open_gaps)]
    figures += [(f"{c} added", [*parsed.columns, *added[:i + 1]], open_gaps) for i, c in enumerate(added)]
    figures += [("medians filled in", derived.columns, open_gaps | {c: no_gaps[c] for c in MEASURES}), ("modes filled in", derived.columns, no_gaps),
                ("repeated lines dropped", derived.columns, last), ("outliers clipped", derived.columns, last)]
    figures += [(f"{c} added", [*derived.columns, *after[:i + 1]], last) for i, c in enumerate(after)]
    rows = [(i, stage, nulls[""], len(columns), sum(nulls[c] for c in columns)) for i, (stage, columns, nulls) in enumerate(figures)]
    stages = spark.createDataFrame(rows, "position int, stage string, rows long, columns int, null_cells long")
    stages.coalesce(1).write.parquet(f"{out}/stages")
    return Prepared(table, spark.read.parquet(f"{out}/stages"), sorted(profile.numeric_columns(parsed, [LINE])),
                    sorted(profile.categorical_columns(parsed, [LINE])))


def prepare_population_table(spark: SparkSession, tables: str) -> DataFrame:
    """The prepared population table, written to a run folder and read back.

    The raw table's basic profile and the rows, columns and NULL cells of each
    stage go beside it.
    """
    return prepare(raw(spark, tables), run_folder(spark, "population")).table


def report_row(prepared: Prepared, entity: str | None) -> DataFrame:
    """The report from the figures that the stages left and one pass over the prepared table."""
    stages = {r["stage"]: r for r in prepared.stages.collect()}
    first, kept = stages["raw"], stages["repeated lines dropped"]
    table = prepared.table  # its measures are the clipped ones
    total = clean.row_sum(AGE_GROUPS)
    least = stats.quantiles(table.withColumn("total", total), "total", {"q": 0.75}).first()["q"]
    median = clean.column_quantiles(table, ["pop_0_14", "pop_15_64"], {"q": 0.5})
    above = [F.col(c) >= F.lit(median.get(c, {}).get("q")).cast("double") for c in ("pop_0_14", "pop_15_64")]
    counts = table.agg(F.count_if(total >= F.lit(least).cast("double")), F.count_if(above[0]), F.count_if(above[0] & above[1])).first()
    row = (first["rows"], first["columns"], kept["rows"], len(table.columns),
           prepared.numeric_columns, prepared.categorical_columns, entity,
           first["rows"] - kept["rows"], first["null_cells"], *counts)
    schema = ("raw_rows long, raw_columns int, prepared_rows long, prepared_columns int, "
              "numeric_columns array<string>, categorical_columns array<string>, "
              "entity_column string, duplicates_removed long, raw_null_cells long, "
              "total_q75_rows long, above_median_one_rows long, above_median_two_rows long")
    return table.sparkSession.createDataFrame([row], schema)


def population_report(spark: SparkSession, tables: str) -> DataFrame:
    """One-row comparison of the raw and prepared tables, written as JSON."""
    out = run_folder(spark, "population-report")
    entity = detect_entity_column(spark, tables).first()["entity_column"]
    report = report_row(prepare(raw(spark, tables), out), entity)
    files.write_report(report, f"{out}/report.json")
    return spark.read.schema(report.schema).json(f"{out}/report.json")


CSV_COLUMNS = ["row_id", "country", "continent", "income_group", "year", "total_population",
               "population_band", "dominant_age_group", "demographic_profile"]


def population_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the prepared table as a CSV folder and reads it back.

    Raises if the row count read back differs from the count written.
    """
    out = run_folder(spark, "population-csv")
    prepared = prepare(raw(spark, tables), out).table
    files.write_csv(prepared, f"{out}/csv")
    back = files.read_csv_typed(spark, f"{out}/csv", prepared.schema)
    written, read_back = prepared.count(), back.count()
    if written != read_back:
        raise RuntimeError(f"CSV round trip lost rows: wrote {written}, read {read_back}")
    return back.select(*CSV_COLUMNS)


__all__ = [n for n in dir() if not n.startswith("_")]
__all__ += ["POPULATION_SCHEMA"]
