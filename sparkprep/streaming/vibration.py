"""Vibration samples as a stream: the recordings table kept current, the
segment features maintained, and quality counts per class and hour.

The samples folder is read as a file stream in arrival order; the file
catalog is re-read at every micro-batch, since files are catalogued while
their samples keep arriving. Samples of files not yet catalogued are held,
and retried in every later batch and once more when the stream has been
consumed. A repeated sample is written again only when it wins over the copy
written before, by the rule of the batch ingest; readers take the winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions import is_finite
from sparkprep.operators import signals as S
from sparkprep.session import durable, run_folder, stored
from sparkprep.sources.tables import SAMPLES_SCHEMA, SIGNAL_FILES_SCHEMA
from sparkprep.streaming.common import (last_version, latest, latest_before, run_available, utc_hour,
                                        versions_before, with_batch, write_version)

WRITTEN_SCHEMA = T.StructType([
    T.StructField("recording_id", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("load", T.IntegerType()), T.StructField("file_id", T.LongType()),
    T.StructField("sample_idx", T.LongType()), T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("hour", T.TimestampType()),
    T.StructField("n_samples", T.LongType()), T.StructField("n_nonfinite", T.LongType()),
])
FEATURES_SCHEMA = T.StructType([
    T.StructField("recording_id", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("load", T.IntegerType()), T.StructField("n_used", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("std", T.DoubleType()),
    T.StructField("rms", T.DoubleType()), T.StructField("peak", T.DoubleType()),
    T.StructField("kurtosis", T.DoubleType()), T.StructField("skewness", T.DoubleType()),
    T.StructField("crest_factor", T.DoubleType()),
])
RECORDING_COLUMNS = ["recording_id", "file_id", "label", "load", "sample_idx", "value"]


def sample_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(SAMPLES_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _written_copies(written: DataFrame, rows: DataFrame) -> DataFrame:
    """The winning written copy of samples within each file's index range in ``rows``."""
    ranges = rows.groupBy("file_id").agg(F.min("sample_idx").alias("low"), F.max("sample_idx").alias("high"))
    first, last = rows.agg(F.min("file_id"), F.max("file_id")).first()
    near = (written.where(F.col("file_id").between(first, last)).join(ranges, "file_id")
            .where("sample_idx between low and high"))
    return S.dedupe_samples(near).select("file_id", "sample_idx", F.struct("value", "received_at").alias("stored"))


def run_sample_stream(spark: SparkSession, samples_folder: str, files_path: str, out: str,
                      glob: str = "*.parquet", segment: int = S.SEGMENT,
                      keep_features: bool = False, max_files_per_trigger: int | None = None) -> None:
    """Consumes the samples available now into the tables under ``out``:
    ``recordings`` (one row per written sample), ``held`` (samples of
    uncatalogued files), ``rejected`` (files giving no recording), ``counts``
    (quality counts of each batch's new samples by class and hour) and, with
    ``keep_features``, the ``segments`` and ``features`` of the recordings that
    each batch changed. Running it again with the same ``out`` resumes from its checkpoint.
    ``samples_folder`` may be a pattern that names files or folders."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        catalog = S.parse_recording_names(s.read.schema(SIGNAL_FILES_SCHEMA).parquet(files_path))
        write_version(S.rejected_files(catalog).coalesce(1), f"{out}/rejected", batch_id)
        held = latest_before(s, f"{out}/held", SAMPLES_SCHEMA, batch_id)
        rows = batch.select(*SAMPLES_SCHEMA.names).unionByName(held)
        write_version(rows.join(catalog.select("file_id"), "file_id", "left_anti"), f"{out}/held", batch_id)
        winners = durable(S.dedupe_samples(S.channel_samples(rows, S.accepted_files(catalog))))
        written = versions_before(s, f"{out}/recordings", WRITTEN_SCHEMA, batch_id)
        wins = (S.winner_key(F.col("value"), F.col("received_at"))
                < S.winner_key(F.col("stored.value"), F.col("stored.received_at")))
        changed = durable(winners.join(_written_copies(written, winners), ["file_id", "sample_idx"], "left")
                          .where(F.col("stored").isNull() | wins))
        write_version(changed.select(*WRITTEN_SCHEMA.names).sortWithinPartitions("file_id", "sample_idx"),
                      f"{out}/recordings", batch_id)
        new = s.read.schema(WRITTEN_SCHEMA).parquet(f"{out}/recordings/batch_id={batch_id}")
        replaced = changed.where("stored is not null").select("label", "stored.value", "stored.received_at", F.lit(-1).alias("n"))
        counted = changed.select("label", "value", "received_at", F.lit(1).alias("n")).union(replaced)
        counts = counted.groupBy("label", utc_hour(F.col("received_at")).alias("hour")).agg(
            F.sum("n").alias("n_samples"),
            F.sum(F.when(~is_finite(F.col("value")), F.col("n")).otherwise(0)).alias("n_nonfinite"))
        write_version(counts, f"{out}/counts", batch_id)
        if keep_features:
            # only recordings that received samples; earlier versions of their segments merge like repeated samples
            touched = stored(new.select("file_id").distinct(), "touched-recordings")
            previous = versions_before(s, f"{out}/segments", WRITTEN_SCHEMA, batch_id).join(touched, "file_id", "left_semi")
            seg = S.leading_segment(previous.unionByName(new), segment).select(*WRITTEN_SCHEMA.names)
            write_version(seg, f"{out}/segments", batch_id)
            seg = s.read.schema(WRITTEN_SCHEMA).parquet(f"{out}/segments/batch_id={batch_id}")
            write_version(S.segment_features(seg).select(*FEATURES_SCHEMA.names), f"{out}/features", batch_id)

    stream = sample_stream(spark, samples_folder, glob, max_files_per_trigger)
    # stream batches write even versions; the odd one after the last of them settles held samples,
    # and a later run without new samples writes that version again from the same state
    run_available(stream, lambda batch, batch_id: handle(batch, 2 * batch_id), f"{out}/checkpoint")
    last = last_version(spark, f"{out}/held")
    if last is not None and not latest(spark, f"{out}/held", SAMPLES_SCHEMA).isEmpty():
        handle(spark.createDataFrame([], SAMPLES_SCHEMA), last - last % 2 + 1)


def written_recordings(spark: SparkSession, out: str) -> DataFrame:
    return S.dedupe_samples(spark.read.schema(WRITTEN_SCHEMA).parquet(f"{out}/recordings")).select(*RECORDING_COLUMNS)


def stream_quality(spark: SparkSession, out: str) -> DataFrame:
    if last_version(spark, f"{out}/counts") is None:  # no file has arrived
        return spark.createDataFrame([], COUNTS_SCHEMA)
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{out}/counts")
    return counts.groupBy("label", "hour").agg(F.sum("n_samples").cast("long").alias("n_samples"),
                                               F.sum("n_nonfinite").cast("long").alias("n_nonfinite")) \
                 .where("n_samples > 0")


def stream_features(spark: SparkSession, out: str) -> DataFrame:
    """The features of each recording as the last batch that changed it left them."""
    if last_version(spark, f"{out}/features") is None:
        return spark.createDataFrame([], FEATURES_SCHEMA)
    versions = spark.read.schema(with_batch(FEATURES_SCHEMA)).parquet(f"{out}/features")
    return versions.groupBy("recording_id").agg(F.max_by(F.struct(*FEATURES_SCHEMA.names), "batch_id").alias("last")).select("last.*")


def _tables_stream(spark: SparkSession, tables: str, name: str, features: bool) -> str:
    out = run_folder(spark, name)
    folder = tables.rstrip("/")
    # every file of the table counts, whatever its name
    run_sample_stream(spark, f"{folder}/vibration_samples*.parquet", f"{folder}/signal_files.parquet", out, glob="*",
                      keep_features=features)
    return out


def vibration_incremental_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The recordings table built from the sample stream of a tables folder."""
    return written_recordings(spark, _tables_stream(spark, tables, "vibration-stream", False))


def vibration_stream_features(spark: SparkSession, tables: str) -> DataFrame:
    """Segment features maintained over the sample stream of a tables folder."""
    return stream_features(spark, _tables_stream(spark, tables, "vibration-features", True))


def vibration_stream_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Samples and non-finite samples per class and arrival hour, from the stream."""
    return stream_quality(spark, _tables_stream(spark, tables, "vibration-quality", False))
