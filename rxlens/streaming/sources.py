"""Streaming sources: landing folders where till exports and case files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rxlens.catalog import CATEGORY_NAMES

# Raw till rows as exported: the sale time is text and is parsed downstream.
RAW_SALES_SCHEMA = StructType(
    [StructField("sale_id", LongType()), StructField("datum", StringType()),
     StructField("state", StringType()), StructField("city", StringType()),
     StructField("location", StringType())]
    + [StructField(c, DoubleType()) for c in CATEGORY_NAMES]
    + [StructField("received_at", TimestampNTZType())])

# Symptom cases as submitted.
CASES_SCHEMA = StructType([
    StructField("case_id", LongType()), StructField("submitted_at", TimestampNTZType()),
    StructField("channel", StringType()), StructField("symptoms", ArrayType(StringType()))])


def landing_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet tables named like ``pattern`` in ``folder``, read as a stream, oldest first.

    A table may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def till_stream(spark: SparkSession, folder: str, pattern: str = "pharmacy_sales*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw till rows arriving in ``folder``."""
    return landing_stream(spark, folder, pattern, RAW_SALES_SCHEMA, max_files_per_trigger)


def case_stream(spark: SparkSession, folder: str, pattern: str = "symptom_cases*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Symptom cases arriving in ``folder``."""
    return landing_stream(spark, folder, pattern, CASES_SCHEMA, max_files_per_trigger)
