"""File sources and sinks: CSV in and out, JSON reports, image folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions import col_of, parses_as_number
from sparkprep.sources.csv_files import MISSING


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a CSV folder: UTF-8 without byte-order mark, one header line,
    comma separators, RFC 4180 quoting (fields with commas, quotes or line
    breaks are quoted, inner quotes doubled). NULL is an empty unquoted
    field; an empty string is written as "" so the two stay apart. Leading
    and trailing spaces are kept."""
    (df.write.mode("errorifexists")
       .option("header", True)
       .option("encoding", "UTF-8")
       .option("quote", '"')
       .option("escape", '"')
       .option("nullValue", None)
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a folder written by :func:`write_csv` back with known types."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a headed CSV. With no schema, every column is read as text, the
    missing-value tokens become NULL, and a column becomes long or double
    when all its non-missing cells parse as numbers (decided in one
    aggregate). Dates stay text."""
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", True).option("mode", "FAILFAST"))
    if schema is not None:
        return reader.schema(schema).csv(path)
    raw = reader.option("inferSchema", False).csv(path)
    cols = raw.columns
    cleaned = raw.select(*[F.when(col_of(c).isin(MISSING), F.lit(None))
                           .otherwise(col_of(c)).alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        v = col_of(c)
        aggs.append(F.count_if(v.isNotNull() & ~parses_as_number(v)).alias(f"bad{i}"))
        aggs.append(F.count_if(v.isNotNull() & ~F.trim(v).rlike(r"^[+-]?[0-9]+$")).alias(f"nonint{i}"))
        aggs.append(F.count(v).alias(f"n{i}"))
    stats = cleaned.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(cols):
        v = col_of(c)
        if stats[f"n{i}"] > 0 and stats[f"bad{i}"] == 0:
            kind = "long" if stats[f"nonint{i}"] == 0 else "double"
            out.append(F.trim(v).cast(kind).alias(c))
        else:
            out.append(v.alias(c))
    return cleaned.select(*out)


def write_report(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Writes a report table as one JSON-lines file or as text lines."""
    one = df.coalesce(1)
    if fmt == "json":
        one.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    elif fmt == "text":
        one.select(F.to_json(F.struct(*[col_of(c) for c in df.columns])).alias("value")) \
           .write.mode("errorifexists").text(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def read_image_files(spark: SparkSession, folder: str, glob: str = "*.bmp",
                     with_content: bool = True) -> DataFrame:
    """Lists an image folder recursively as (path, modified_at, length,
    content), the same shape as a stored photo table. Only names matching
    ``glob`` are listed; leave out the content when only names are needed."""
    df = (spark.read.format("binaryFile")
          .option("pathGlobFilter", glob)
          .option("recursiveFileLookup", True)
          .load(folder))
    cols = [F.col("path"), F.col("modificationTime").alias("modified_at"), F.col("length")]
    if with_content:
        cols.append(F.col("content"))
    return df.select(*cols)


SAMPLE_ROWS = "path string, variable string, sample_idx long, value double, error string"
# Samples of one record batch at most.
BATCH_SAMPLES = 1_000_000


def decoded_file(path: str, content: bytes, channel: str):
    """Sample rows of one recording file, or a row with the reason why it gives none.

    Arrow batches keep NaN apart from NULL.
    """
    import struct

    import numpy as np
    import pyarrow as pa

    from sparkprep.functions.matfile import choose_channel, read_variables

    def rows(chosen, first, values, error):
        n = len(values)
        return pa.record_batch({
            "path": pa.array([path] * n, pa.string()), "variable": pa.array([chosen] * n, pa.string()),
            "sample_idx": pa.array([None] if error else np.arange(first, first + n), pa.int64()),
            "value": pa.array(values, pa.float64()), "error": pa.array([error] * n, pa.string())})

    chosen, values, error = None, None, "the signal is not a real numeric array"
    try:
        variables = read_variables(content)
        chosen = choose_channel([n for n, _ in variables], channel)
        values = next((v for n, v in variables if n == chosen), None)
    except (ValueError, struct.error, IndexError) as exc:
        error = str(exc) or type(exc).__name__
    if values is None:
        yield rows(None, None, [None], error)
    else:
        for first in range(0, len(values), BATCH_SAMPLES):
            yield rows(chosen, first, values[first:first + BATCH_SAMPLES], None)


def _decode_signal_batches(batches, channel: str):
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            yield from decoded_file(path.as_py(), content.as_py() or b"", channel)


def decoded_signals(files: DataFrame, channel: str = "DE_time") -> DataFrame:
    """Sample rows of recording files given as (path, content).

    The signal is the first variable whose name contains ``channel``, else the
    first not starting with '_'. Returns path, recording_id, label, load (these
    from the file name), variable, sample_idx, value and error; a file that
    gives no signal is one row with ``error`` set.
    """
    from sparkprep.operators.signals import parse_recording_names

    rows = files.select("path", "content").mapInArrow(
        lambda it: _decode_signal_batches(it, channel), SAMPLE_ROWS)
    named = rows.withColumn("file_name", F.substring_index(F.col("path"), "/", -1)).withColumn("variables", F.array())
    return parse_recording_names(named).select("path", "recording_id", "label", "load", "variable", "sample_idx", "value", "error")


def read_signal_files(spark: SparkSession, folder: str, channel: str = "DE_time",
                      glob: str = "*.mat") -> DataFrame:
    """Decodes a folder of Level 5 MAT recordings into long sample rows.

    Each file is listed by Spark's binary file source, decoded on an
    executor, and its chosen variable (the first whose name contains
    ``channel``, else the first not starting with '_') flattened into
    (recording_id, label, load, sample_idx, value) rows; label and load come
    from the file name. Files that cannot be read come back as one row with
    ``error`` set and no samples, so nothing is dropped silently.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", True).load(folder))
    return decoded_signals(listing, channel)
