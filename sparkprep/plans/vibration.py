"""Jobs over the bearing vibration data (``signal_files`` and
``vibration_samples``).

The ingest turns the file catalog and the decoded samples into one
drive-end signal per classified recording: files are classified by name,
the channel is chosen per file, and repeated deliveries of a sample are
reduced to one winner. Every other job reads that result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions import is_finite
from sparkprep.operators import signals as S
from sparkprep.operators.stats import boxplot_stats, pivot_mean
from sparkprep.session import durable, run_folder, stored
from sparkprep.sources import files
from sparkprep.sources.tables import read_samples, read_signal_files, read_table

RECORDING_COLUMNS = ["recording_id", "file_id", "label", "load", "sample_idx", "value"]


def parsed_files(spark: SparkSession, tables: str) -> DataFrame:
    return S.parse_recording_names(read_signal_files(spark, tables))


def channel_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Samples of the chosen channel of every classified file, repeats in."""
    return S.channel_samples(read_samples(spark, tables), S.accepted_files(parsed_files(spark, tables)))


def recordings(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (file_id, sample_idx) of every classified recording."""
    return S.dedupe_samples(channel_rows(spark, tables)).select(*RECORDING_COLUMNS)


def segments(spark: SparkSession, tables: str, n: int = S.SEGMENT) -> DataFrame:
    return S.leading_segment(channel_rows(spark, tables), n)


def signal_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Samples of the uploaded recording files, decoded from their bytes.

    Writes the samples and, beside them, each rejected ``.mat`` file with the
    reason: its name matches no class, the file is damaged, or the signal is
    not a real numeric array. Files of other kinds are passed over. Each file
    is decoded once; only classified ones are decoded at all.
    """
    out = run_folder(spark, "signal-decode")
    uploads = read_table(spark, tables, "recording_uploads").where(F.col("path").endswith(".mat"))
    label = S.class_of(F.substring_index("path", "/", -1))
    # small partitions: a row holds a whole file, which decodes to many more bytes
    files.decoded_signals(uploads.where(label.isNotNull()).repartition("path")).write.parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    failed = decoded.where("error is not null").select("path", F.col("error").alias("reason"))
    unnamed = uploads.where(label.isNull()).select("path", F.lit("name matches no class").alias("reason"))
    failed.union(unnamed).write.parquet(f"{out}/rejected_files")
    return decoded.where("error is null").select("path", "recording_id", "label", "load", "sample_idx", "value")


def vibration_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Builds the recordings table, partitioned by class, in a run folder.

    Beside it go the rejected files with their reason and the accepted
    files whose channel has no samples. Returns the written table.
    """
    out = run_folder(spark, "vibration-ingest")
    parsed = parsed_files(spark, tables)
    S.rejected_files(parsed).coalesce(1).write.parquet(f"{out}/rejected_files")
    rec = recordings(spark, tables)
    rec.write.partitionBy("label").parquet(f"{out}/recordings")
    written = spark.read.parquet(f"{out}/recordings")
    present = written.select("file_id").distinct()
    S.accepted_files(parsed).join(present, "file_id", "left_anti") \
        .select("file_id", "recording_id", "channel").coalesce(1).write.parquet(f"{out}/empty_channels")
    return written.select(*RECORDING_COLUMNS)


def recording_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Recordings, samples and duration per fault class."""
    return S.recording_inventory(recordings(spark, tables))


def representative_recordings(spark: SparkSession, tables: str) -> DataFrame:
    """First recording by name at load 0 for each fault class."""
    return S.representative_recordings(channel_rows(spark, tables), 0)


def _representative_rows(spark: SparkSession, tables: str) -> DataFrame:
    rows = channel_rows(spark, tables)
    # a row for each class; repeated samples don't change which files have any
    chosen = stored(S.representative_recordings(rows, 0).select("file_id"), "representatives")
    return rows.join(chosen, "file_id", "left_semi")


def leading_segment(spark: SparkSession, tables: str) -> DataFrame:
    """First 4,096 samples of each representative recording with time and RMS."""
    seg = S.leading_segment(_representative_rows(spark, tables), S.SEGMENT)
    v = F.when(is_finite(F.col("value")), F.col("value"))
    rms = seg.groupBy("file_id").agg(F.sqrt(F.avg(v * v)).alias("segment_rms"))
    return seg.join(rms, "file_id").select(
        "recording_id", "label", "sample_idx",
        (F.col("sample_idx") / F.lit(float(S.SAMPLING_RATE_HZ)) * F.lit(1000.0)).alias("time_ms"),
        "value", "segment_rms")


def features_table(spark: SparkSession, tables: str) -> DataFrame:
    return S.segment_features(segments(spark, tables))


def signal_features(spark: SparkSession, tables: str) -> DataFrame:
    """Statistical features of each recording's leading 4,096 samples."""
    return features_table(spark, tables).select(
        "recording_id", "label", "load", "n_used", "mean", "std", "rms", "peak",
        "kurtosis", "skewness", "crest_factor")


def nonfinite_share(spark: SparkSession, tables: str) -> DataFrame:
    """Missing or non-finite samples per fault class over whole recordings."""
    return S.nonfinite_share(recordings(spark, tables))


def signal_outlier_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of pooled samples outside 3·IQR fences per fault class."""
    return S.signal_outlier_share(recordings(spark, tables), 3.0).select(
        "label", "n_finite", "lower", "upper", "n_outside", "pct_outside")


def approx_signal_outlier_share(spark: SparkSession, tables: str) -> DataFrame:
    """As the exact share, with sketch quartiles (rank error 1e-4)."""
    return S.signal_outlier_share(recordings(spark, tables), 3.0, method="approx", accuracy=10000)


def approx_class_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch quartiles and median of pooled finite samples per fault class."""
    return S.class_quartiles(recordings(spark, tables), method="approx", accuracy=10000)


def power_spectrum(spark: SparkSession, tables: str) -> DataFrame:
    """Power spectrum of the first 16,384 samples of each representative recording."""
    seg = S.leading_segment(_representative_rows(spark, tables), S.SPECTRUM_SEGMENT)
    return S.power_spectrum(seg)


def amplitude_density(spark: SparkSession, tables: str) -> DataFrame:
    """Unit-area 60-bin amplitude histogram of each recording's segment."""
    return S.amplitude_density(segments(spark, tables), 60)


def snr_table(spark: SparkSession, tables: str) -> DataFrame:
    # The variances feed both the noise level and the ratios; they are
    # one row per recording and are written once.
    return S.signal_snr(durable(S.segment_variance(segments(spark, tables))), "Normal")


def signal_snr(spark: SparkSession, tables: str) -> DataFrame:
    """Signal-to-noise ratio of each recording against healthy recordings."""
    return snr_table(spark, tables).select("recording_id", "label", "variance", "snr_db")


def class_feature_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean segment RMS and kurtosis per fault class."""
    return features_table(spark, tables).groupBy("label").agg(
        F.avg("rms").alias("mean_rms"), F.avg("kurtosis").alias("mean_kurtosis"))


def rms_by_class_and_load(spark: SparkSession, tables: str) -> DataFrame:
    """Mean segment RMS with fault classes as rows and loads as columns."""
    return pivot_mean(features_table(spark, tables), "label", "load", "rms", prefix="load_")


def feature_boxplot_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Box-plot numbers of segment RMS, kurtosis and SNR per fault class."""
    # Segments (at most 4,096 samples per recording) feed the features, the
    # noise level and the ratios; they are written once.
    seg = durable(segments(spark, tables))
    feats = S.segment_features(seg)
    snr = S.signal_snr(S.segment_variance(seg), "Normal")
    long = feats.select("label", F.inline(F.array(
        F.struct(F.lit("rms").alias("feature"), F.col("rms").alias("value")),
        F.struct(F.lit("kurtosis").alias("feature"), F.col("kurtosis").alias("value")))))
    long = long.unionByName(snr.select("label", F.lit("snr_db").alias("feature"),
                                       F.col("snr_db").alias("value")))
    return boxplot_stats(long, "value", ["label", "feature"])


def report_row(spark: SparkSession, tables: str) -> DataFrame:
    per_rec = channel_rows(spark, tables).groupBy("label", "file_id", "load").agg(F.count(F.lit(1)).alias("_n"))
    feats = features_table(spark, tables)
    by_class = per_rec.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set(F.when(F.col("load").isNotNull(), F.col("load"))).alias("_loads"))
    means = feats.groupBy("label").agg(F.round(F.avg("rms"), 4).alias("rms"),
                                       F.round(F.avg("kurtosis"), 2).alias("kurt"))
    classes = by_class.join(means, "label", "left").orderBy("label")
    one = classes.agg(
        F.sum("n").cast("long").alias("n_recordings"),
        F.map_from_entries(F.collect_list(F.struct("label", F.col("n").cast("long")))).alias("recordings_per_class"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_loads")))).alias("loads"),
        F.map_from_entries(F.collect_list(F.struct("label", "rms"))).alias("mean_rms"),
        F.map_from_entries(F.collect_list(F.struct("label", "kurt"))).alias("mean_kurtosis"))
    return one.select(
        "n_recordings", "recordings_per_class", F.lit(S.SAMPLING_RATE_HZ).alias("sampling_rate_hz"),
        "loads", "mean_rms", "mean_kurtosis")


def vibration_report(spark: SparkSession, tables: str) -> DataFrame:
    """One-row summary of the vibration data set, written as JSON."""
    out = run_folder(spark, "vibration-report")
    report = report_row(spark, tables)
    files.write_report(report, f"{out}/report.json")
    return spark.read.schema(report.schema).json(f"{out}/report.json")
