"""Vibration signals: recording names, drive-end channel selection,
sample deduplication, leading segments, features, quality shares, spectra
and signal-to-noise ratios.

Samples live in a long table (one row per recording and sample index); no
recording is ever assembled as a whole array. Only the spectrum gathers a
bounded segment (at most ``n`` samples) per recording for the FFT.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions import is_finite
from sparkprep.operators.stats import _null_safe_join, allow_group_limit, histogram, quantiles
from sparkprep.session import stored

SAMPLING_RATE_HZ = 12000
SEGMENT = 4096
SPECTRUM_SEGMENT = 16384

# File-name prefixes of the fault classes (case-sensitive) and their labels.
CLASS_PREFIXES = (("No", "Normal"), ("IR", "IR"), ("OR", "OR"), ("B0", "B"))


def class_of(name: Column) -> Column:
    """Fault class from the case-sensitive file-name prefix; NULL if none."""
    expr = None
    for prefix, label in CLASS_PREFIXES:
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def parse_recording_names(files: DataFrame, name_col: str = "file_name",
                          channel: str = "DE_time") -> DataFrame:
    """Adds recording_id (name without its last extension), label, load
    (the digits after the stem's last '_', else NULL) and the channel to
    read: the first variable containing ``channel``, else the first not
    starting with '_'. Rejected files keep a NULL label."""
    name = F.col(name_col)
    rid = F.regexp_replace(name, r"\.[^.]*$", "")
    tail = F.when(F.instr(rid, "_") > 0, F.substring_index(rid, "_", -1))
    load = F.when(tail.rlike(r"^[0-9]+\z"), tail.try_cast("int"))
    variables = F.col("variables")
    chan = F.coalesce(
        F.try_element_at(F.filter(variables, lambda v: v.contains(channel)), F.lit(1)),
        F.try_element_at(F.filter(variables, lambda v: ~v.startswith("_")), F.lit(1)))
    return (files.withColumn("recording_id", rid)
                 .withColumn("label", class_of(name))
                 .withColumn("load", load)
                 .withColumn("channel", chan))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files that give no recording, with the reason."""
    reason = (F.when(F.col("label").isNull(), F.lit("name matches no class"))
               .when(F.col("channel").isNull(), F.lit("no signal variable")))
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
                 .select("file_id", "file_name", "reason")


def accepted_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("label").isNotNull() & F.col("channel").isNotNull()) \
                 .select("file_id", "recording_id", "label", "load", "channel")


def channel_samples(samples: DataFrame, accepted: DataFrame) -> DataFrame:
    """Samples of each accepted file's chosen channel, repeats still in.

    The catalog side is tiny (one row per file) and is broadcast by the
    planner's size check; the samples stream past it map-side."""
    chan = accepted.select("file_id", F.col("channel").alias("variable"),
                           "recording_id", "label", "load")
    return samples.join(chan, ["file_id", "variable"])


def winner_key(value: Column, received_at: Column) -> Column:
    """Ordering that picks the copy of a repeated sample: earliest arrival,
    then numbers before NaN before NULL, then the smaller number."""
    kind = F.when(value.isNull(), F.lit(2)).when(F.isnan(value), F.lit(1)).otherwise(F.lit(0))
    return F.struct(received_at.alias("t"), kind.alias("k"), value.alias("v"))


def dedupe_samples(rows: DataFrame, keys: Sequence[str] = ("file_id", "sample_idx"),
                   carry: Sequence[str] = ("recording_id", "label", "load")) -> DataFrame:
    """One row per sample key; the winner is chosen by :func:`winner_key`.
    Combined map-side, so repeated deliveries never pile up in one task."""
    best = rows.groupBy(*keys).agg(
        F.min(winner_key(F.col("value"), F.col("received_at"))).alias("_w"),
        *[F.first(c).alias(c) for c in carry])
    return best.select(*carry, *keys, F.col("_w.v").alias("value"),
                       F.col("_w.t").alias("received_at"))


def leading_rows(rows: DataFrame, n: int, key: str = "file_id") -> DataFrame:
    """Rows (repeats still in) of the ``n`` smallest distinct sample indexes
    of each recording. ``dense_rank() <= n`` lets Spark cut each recording to
    n indexes per task before the shuffle, so a very long recording never
    reaches one task whole."""
    allow_group_limit(rows.sparkSession, n)
    w = Window.partitionBy(key).orderBy("sample_idx")
    return rows.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= n).drop("_dr")


def leading_segment(rows: DataFrame, n: int = SEGMENT, key: str = "file_id",
                    carry: Sequence[str] = ("recording_id", "label", "load")) -> DataFrame:
    """The deduplicated first ``n`` samples (by index) of each recording."""
    return dedupe_samples(leading_rows(rows, n, key), (key, "sample_idx"), carry)


def recording_inventory(recordings: DataFrame, fs: int = SAMPLING_RATE_HZ) -> DataFrame:
    """Per class: recordings with samples, samples and duration in seconds."""
    return recordings.groupBy("label").agg(
        F.count_distinct("file_id").alias("n_recordings"),
        F.count(F.lit(1)).alias("n_samples")).select(
        "label", F.col("n_recordings").cast("long"), F.col("n_samples").cast("long"),
        (F.col("n_samples") / F.lit(float(fs))).alias("duration_s"))


def representative_recordings(recordings: DataFrame, load: int = 0) -> DataFrame:
    """Per class, the recording with the smallest id among those at ``load``."""
    per_rec = (recordings.where(F.col("load") == F.lit(load))
               .groupBy("label", "recording_id", "file_id").agg(F.count(F.lit(1)).alias("_n")))
    return per_rec.groupBy("label").agg(
        F.min_by(F.struct("recording_id", "file_id"),
                 F.struct("recording_id", "file_id")).alias("_r")).select(
        "label", F.col("_r.recording_id").alias("recording_id"), F.col("_r.file_id").alias("file_id"))


def segment_features(segment: DataFrame, by: Sequence[str] = ("recording_id", "label", "load")) -> DataFrame:
    """Per recording, over finite values: n_used, mean, population std, RMS,
    peak |x|, biased excess kurtosis, biased skewness and crest factor
    peak / (rms + 1e-9). Moments are NULL when undefined."""
    v = F.when(is_finite(F.col("value")), F.col("value"))
    agg = segment.groupBy(*by).agg(
        F.count(v).alias("n_used"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
        F.sqrt(F.avg(v * v)).alias("rms"), F.max(F.abs(v)).alias("peak"),
        F.kurtosis(v).alias("kurtosis"), F.skewness(v).alias("skewness"))
    return agg.withColumn("crest_factor", F.col("peak") / (F.col("rms") + F.lit(1e-9))) \
              .withColumn("n_used", F.col("n_used").cast("long"))


def nonfinite_share(recordings: DataFrame) -> DataFrame:
    """Per class: samples, NULL/NaN/infinite samples and their percentage."""
    agg = recordings.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(~is_finite(F.col("value"))).alias("n_nonfinite"))
    return agg.select("label", F.col("n_samples").cast("long"), F.col("n_nonfinite").cast("long"),
                      (F.lit(100.0) * F.col("n_nonfinite") / F.col("n_samples")).alias("pct_nonfinite"))


def signal_outlier_share(recordings: DataFrame, k: float = 3.0, method: str = "exact",
                         accuracy: int = 10000) -> DataFrame:
    """Per class, the share of pooled finite samples strictly outside
    q1 - k·iqr and q3 + k·iqr. With ``method='approx'`` the quartiles come
    from a mergeable sketch (rank error 1/accuracy); the counts stay exact
    for the returned fences."""
    finite = recordings.where(is_finite(F.col("value"))).select("label", "value")
    q = quantiles(finite, "value", {"q1": 0.25, "q3": 0.75}, ["label"], method=method,
                  accuracy=accuracy)
    iqr = F.col("q3") - F.col("q1")
    q = stored(q.withColumn("lower", F.col("q1") - F.lit(k) * iqr)
               .withColumn("upper", F.col("q3") + F.lit(k) * iqr), "fences")
    j = finite.join(q.select("label", "lower", "upper"), "label")
    counts = j.groupBy("label").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
        .alias("n_outside"))
    out = q.join(counts, "label", "left").select(
        "label", F.col("n").cast("long").alias("n_finite"), "q1", "q3", "lower", "upper",
        F.coalesce(F.col("n_outside"), F.lit(0)).cast("long").alias("n_outside"))
    return out.withColumn("pct_outside", F.lit(100.0) * F.col("n_outside") / F.col("n_finite"))


def class_quartiles(recordings: DataFrame, method: str = "approx", accuracy: int = 10000) -> DataFrame:
    """Per class, quartiles and median of the pooled finite samples."""
    finite = recordings.where(is_finite(F.col("value"))).select("label", "value")
    q = quantiles(finite, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["label"],
                  method=method, accuracy=accuracy)
    return q.select("label", F.col("n").cast("long").alias("n_finite"), "q1", "median", "q3")


def _power_of(pdf: pd.DataFrame, fs: float) -> pd.DataFrame:
    pdf = pdf.sort_values("sample_idx")
    x = pdf["value"].to_numpy(dtype="float64")
    n = len(x)
    k = np.arange(n // 2 + 1)
    if n and np.all(np.isfinite(x)):
        power = np.abs(np.fft.rfft(x)) ** 2 / n
    else:
        power = np.full(len(k), np.nan)
    out = pd.DataFrame({"k": k.astype("int32"), "freq_hz": k * fs / max(n, 1), "power": power})
    for c in ("recording_id", "label"):
        out[c] = pdf[c].iloc[0]
    out["_nan"] = ~np.isfinite(power)
    return out[["recording_id", "label", "k", "freq_hz", "power", "_nan"]]


def power_spectrum(segment: DataFrame, fs: int = SAMPLING_RATE_HZ) -> DataFrame:
    """Power |rfft(x)|²/N at k·fs/N for k = 0..N//2 per recording, where x is
    the segment in index order (no window, detrending or doubling). A
    segment with a non-finite value gets NULL power. Each group is one
    bounded segment, handed to NumPy through Arrow."""
    schema = T.StructType([
        T.StructField("recording_id", T.StringType()), T.StructField("label", T.StringType()),
        T.StructField("k", T.IntegerType()), T.StructField("freq_hz", T.DoubleType()),
        T.StructField("power", T.DoubleType()), T.StructField("_nan", T.BooleanType())])
    out = segment.select("recording_id", "label", "sample_idx", "value") \
                 .groupBy("recording_id").applyInPandas(lambda p: _power_of(p, float(fs)), schema)
    return out.withColumn("power", F.when(F.col("_nan"), F.lit(None).cast("double"))
                          .otherwise(F.col("power"))).drop("_nan")


def amplitude_density(segment: DataFrame, bins: int = 60, by: str = "recording_id") -> DataFrame:
    """Per recording, a histogram of the finite segment values on their own
    range, scaled to unit area: count / (n·width)."""
    finite = segment.where(is_finite(F.col("value"))).select(by, "value")
    h = histogram(finite, "value", [by], bins)
    n = finite.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    j = h.join(n, by)
    return j.select(by, "bin", "lower", "upper",
                    (F.col("count") / (F.col("_n") * (F.col("upper") - F.col("lower")))).alias("density"))


def segment_variance(segment: DataFrame, by: Sequence[str] = ("recording_id", "label")) -> DataFrame:
    v = F.when(is_finite(F.col("value")), F.col("value"))
    return segment.groupBy(*by).agg(F.var_pop(v).alias("variance"))


def signal_snr(variances: DataFrame, baseline: str = "Normal") -> DataFrame:
    """10·log10(variance / (noise + 1e-9)) per recording, where noise is the
    unweighted mean variance of the baseline class's recordings. NULL when
    a term is undefined or the ratio is not positive."""
    noise = variances.where(F.col("label") == F.lit(baseline)).agg(F.avg("variance")).collect()[0][0]
    if noise is None:
        return variances.withColumn("snr_db", F.lit(None).cast("double"))
    ratio = F.col("variance") / (F.lit(noise) + F.lit(1e-9))
    return variances.withColumn("snr_db", F.when(ratio > 0, F.lit(10.0) * F.log10(ratio)))
