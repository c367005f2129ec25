"""Table access by name, with schema checks made before any row is read."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> None:
    """Fail with one message naming every required column the frame lacks.

    Columns are bound by name, so order and extra columns do not matter.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def table_version(spark: SparkSession, base_dir: str, name: str) -> str:
    """A short key for a table and the present state of its files, to find what was derived from it."""
    files = read_table(spark, base_dir, name).select(
        F.struct("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size").alias("file"))
    state = files.distinct().agg(F.bit_xor(F.xxhash64("file"))).first()[0]
    return hashlib.sha1(f"{base_dir.rstrip('/')}/{name} {state}".encode()).hexdigest()[:16]
