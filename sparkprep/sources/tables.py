"""Readers for the input tables, each with an explicit schema.

Reading with a declared schema skips inference, fixes column order and types,
and lets Spark push filters and column selection into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POPULATION_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("income_group", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("pop_0_14", T.DoubleType()),
    T.StructField("pop_15_64", T.DoubleType()),
    T.StructField("pop_65_plus", T.StringType()),
    T.StructField("urban_pct", T.DoubleType()),
    T.StructField("notes", T.StringType()),
])

SAMPLES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("variable", T.StringType()),
    T.StructField("sample_idx", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

SIGNAL_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("variables", T.ArrayType(T.StringType())),
    T.StructField("rpm", T.IntegerType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

PHOTOS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

MAIL_QUERIES_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("text", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``, with a schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_population(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "population_by_age", POPULATION_SCHEMA)


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vibration_samples", SAMPLES_SCHEMA)


def read_signal_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signal_files", SIGNAL_FILES_SCHEMA)


def read_photos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "face_photos", PHOTOS_SCHEMA)


def read_mail_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The wide mail matrix; its term columns are only known from the file,
    so its schema is read from the Parquet footer."""
    return read_table(spark, folder, "mail_word_matrix")


def read_mail_queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mail_queries", MAIL_QUERIES_SCHEMA)
