"""Jobs over the face-photo folder (``face_photos``: path, modification
time, length and file bytes).

The catalog reads age, gender and race from each ``.bmp`` file's name and
never opens the files; pixel metrics decode only catalogued files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators import clean, features, images, sampling, stats
from sparkprep.session import run_folder
from sparkprep.sources import files
from sparkprep.sources.tables import read_photos

IMAGE_SUFFIX = ".bmp"
CATALOG_COLUMNS = ["path", "age", "gender", "race", "gender_name"]

# Display names of the race codes.
RACE_NAMES = {0: "White", 1: "Black", 2: "Asian", 3: "Indian", 4: "Others"}
# Right-closed age bands (a, b] and their labels; the dash is U+2013.
AGE_EDGES = [0, 12, 18, 30, 45, 60, 100]
AGE_LABELS = ["0–12", "13–18", "19–30", "31–45", "46–60", "61+"]
COHORT_AGES = (10, 70)
AUDIT_DRAWS = {0: list(range(0, 6)), 1: list(range(6, 12))}


def listed(spark: SparkSession, tables: str, with_content: bool = False) -> DataFrame:
    """The photo files whose name ends in the image suffix (case-sensitive)."""
    df = read_photos(spark, tables).where(F.col("path").endswith(IMAGE_SUFFIX))
    cols = ["path", "modified_at", "length"] + (["content"] if with_content else [])
    return df.select(*cols)


def with_gender_name(df: DataFrame) -> DataFrame:
    return df.withColumn("gender_name", F.when(F.col("gender") == 0, F.lit("male"))
                         .when(F.col("gender").isNotNull(), F.lit("female")))


def parsed(spark: SparkSession, tables: str, with_content: bool = False) -> DataFrame:
    return with_gender_name(images.parse_image_names(listed(spark, tables, with_content)))


def catalog(spark: SparkSession, tables: str, with_content: bool = False) -> DataFrame:
    """Accepted photos with their labels."""
    extra = ["content"] if with_content else []
    return parsed(spark, tables, with_content).where(F.col("reject_reason").isNull()) \
        .select(*CATALOG_COLUMNS, *extra)


def face_catalog_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the catalog and the rejected paths with their reason; returns
    the written catalog."""
    out = run_folder(spark, "face-catalog")
    p = parsed(spark, tables)
    p.where(F.col("reject_reason").isNotNull()).select("path", "reject_reason") \
        .write.parquet(f"{out}/rejected")
    p.where(F.col("reject_reason").isNull()).select(*CATALOG_COLUMNS).write.parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Photos per gender name, largest first."""
    return stats.class_balance(catalog(spark, tables), "gender_name")


def with_race_name(df: DataFrame) -> DataFrame:
    return features.map_codes(df, "race", RACE_NAMES, "race_name")


def map_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Race codes replaced by display names."""
    return with_race_name(catalog(spark, tables)).select("path", "race", "race_name")


def race_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Photos per race name, largest first."""
    return stats.class_balance(with_race_name(catalog(spark, tables)), "race_name")


def age_histogram_by_gender(spark: SparkSession, tables: str) -> DataFrame:
    """30-bin age histogram per gender on each gender's own range."""
    return stats.histogram(catalog(spark, tables), "age", ["gender_name"], 30) \
        .where(F.col("gender_name").isNotNull())


def with_age_band(df: DataFrame) -> DataFrame:
    return features.fixed_bands(df, "age", AGE_EDGES, AGE_LABELS, "age_band", "band_order")


def fixed_age_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Fixed age band of every catalogued photo."""
    return with_age_band(catalog(spark, tables)).select("path", "age", "age_band", "band_order")


def age_band_gender_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    """Photos by age band and gender."""
    return stats.crosstab(with_age_band(catalog(spark, tables)), "age_band", "gender_name",
                          ["female", "male"])


def age_band_gender_pct(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each gender within each age band, in percent."""
    ct = age_band_gender_crosstab(spark, tables)
    return stats.crosstab_row_pct(ct, "age_band", ["female", "male"])


def cohorts(spark: SparkSession, tables: str) -> DataFrame:
    cat = catalog(spark, tables)
    lo, hi = COHORT_AGES
    parts = [clean.filter_cohort(cat, {"gender": g}, {"age": (lo, hi)}) for g in (0, 1)]
    return parts[0].unionByName(parts[1]).select("path", "age", "gender", "race")


def filter_cohort(spark: SparkSession, tables: str) -> DataFrame:
    """Audit cohorts: each gender code 0 and 1, aged strictly 10 to 70."""
    return cohorts(spark, tables)


def audit_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Six one-photo draws per gender from the audit cohort."""
    return sampling.audit_sample(cohorts(spark, tables), "gender", "path", AUDIT_DRAWS, 7) \
        .select("gender", "draw", "path", "age", "race")


def sample_n(spark: SparkSession, tables: str) -> DataFrame:
    """500 catalogued photos drawn without replacement under seed 42."""
    return sampling.sample_n(catalog(spark, tables), "path", 500, 42).select("path", "age", "gender", "race")


def stratified_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Six photos per gender name under seed 0."""
    cat = catalog(spark, tables).where(F.col("gender_name").isNotNull())
    return sampling.stratified_sample(cat, "gender_name", "path", 6, 0) \
        .select("gender_name", "path", "age", "race")


def metrics(spark: SparkSession, tables: str) -> DataFrame:
    return images.image_metrics(catalog(spark, tables, with_content=True))


def image_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Width, height, brightness and contrast of every decodable catalogued photo."""
    return metrics(spark, tables)


def resolution_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded photos per image size."""
    return images.resolution_counts(metrics(spark, tables))


def image_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded photos passing each quality gate and all three."""
    return images.image_quality_gate(metrics(spark, tables))


def brightness_contrast_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """25-bin histograms of brightness and contrast with their means."""
    m = metrics(spark, tables)
    long = m.select(F.inline(F.array(
        F.struct(F.lit("brightness").alias("metric"), F.col("brightness").alias("value")),
        F.struct(F.lit("contrast").alias("metric"), F.col("contrast").alias("value")))))
    h = stats.histogram(long, "value", ["metric"], 25)
    means = long.groupBy("metric").agg(F.avg("value").alias("mean"))
    return h.join(means, "metric")


def duplicate_photo_content(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogued photos whose bytes repeat another photo's."""
    return images.duplicate_contents(catalog(spark, tables, with_content=True))


def report_row(spark: SparkSession, tables: str) -> DataFrame:
    cat = catalog(spark, tables)
    counts = cat.agg(F.count(F.lit(1)).alias("n_images"),
                     F.count_if(F.col("gender") == 0).alias("n_male"),
                     F.count_if(F.col("gender") == 1).alias("n_female"),
                     F.min("age").alias("age_min"), F.max("age").alias("age_max")).collect()[0]
    flags = images.quality_flags(metrics(spark, tables))
    m = flags.agg(F.count(F.lit(1)).alias("n_measured"),
                  F.round(F.avg("brightness"), 1).alias("mean_brightness"),
                  F.round(F.lit(100.0) * F.avg(F.col("pass_all").cast("double")), 1).alias("pass_pct")
                  ).collect()[0]
    row = (counts["n_images"], counts["n_male"], counts["n_female"], counts["age_min"],
           counts["age_max"], m["n_measured"], m["mean_brightness"], m["pass_pct"])
    schema = ("n_images long, n_male long, n_female long, age_min long, age_max long, "
              "n_measured long, mean_brightness double, pass_pct double")
    return spark.createDataFrame([row], schema)


def face_image_report(spark: SparkSession, tables: str) -> DataFrame:
    """One-row summary of the collection, written as JSON."""
    out = run_folder(spark, "face-report")
    report = report_row(spark, tables)
    files.write_report(report, f"{out}/report.json")
    return spark.read.schema(report.schema).json(f"{out}/report.json")
