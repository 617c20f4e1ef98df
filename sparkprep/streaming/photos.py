"""Photo files as a stream: each micro-batch catalogues the new files,
decodes the catalogued ones and counts, per UTC arrival day, files,
catalogued files, decoded files and files passing every quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.operators import images
from sparkprep.plans.faces import CATALOG_COLUMNS, IMAGE_SUFFIX, with_gender_name
from sparkprep.session import run_folder
from sparkprep.sources.tables import PHOTOS_SCHEMA
from sparkprep.streaming.common import run_available, utc_date, write_version

DAY_COUNTS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("n_files", T.LongType()),
    T.StructField("n_catalogued", T.LongType()), T.StructField("n_decoded", T.LongType()),
    T.StructField("pass_all", T.LongType()),
])


def run_photo_stream(spark: SparkSession, folder: str, out: str, glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> None:
    """Consumes the photo files available now; appends accepted files to
    ``catalog`` and each batch's per-day counts to ``counts``. ``folder`` may be
    a pattern that names files or folders; ``glob`` selects files by their own name."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.withColumn("day", utc_date(F.col("modified_at")))
        named = files.where(F.col("path").endswith(IMAGE_SUFFIX))
        parsed = with_gender_name(images.parse_image_names(named))
        cat = parsed.where(F.col("reject_reason").isNull())
        write_version(cat.select(*CATALOG_COLUMNS), f"{out}/catalog", batch_id)
        metrics = images.quality_flags(images.image_metrics(cat)).join(cat.select("path", "day"), "path")
        per_day = files.groupBy("day").agg(F.count(F.lit(1)).alias("n_files"))
        per_cat = cat.groupBy("day").agg(F.count(F.lit(1)).alias("n_catalogued"))
        per_dec = metrics.groupBy("day").agg(F.count(F.lit(1)).alias("n_decoded"),
                                             F.count_if("pass_all").alias("pass_all"))
        counts = per_day.join(per_cat, "day", "left").join(per_dec, "day", "left").select(
            "day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                     for c in ("n_files", "n_catalogued", "n_decoded", "pass_all")])
        write_version(counts, f"{out}/counts", batch_id)

    reader = (spark.readStream.schema(PHOTOS_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(reader.parquet(folder), handle, f"{out}/checkpoint")


def day_counts(spark: SparkSession, out: str) -> DataFrame:
    c = spark.read.schema(DAY_COUNTS_SCHEMA).parquet(f"{out}/counts")
    return c.groupBy("day").agg(*[F.sum(x).cast("long").alias(x)
                                  for x in ("n_files", "n_catalogued", "n_decoded", "pass_all")])


def photo_stream_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day catalogue, decode and quality-gate counts from the photo stream."""
    out = run_folder(spark, "photo-stream")
    run_photo_stream(spark, f"{tables.rstrip('/')}/face_photos*.parquet", out)
    return day_counts(spark, out)
