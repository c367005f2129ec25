"""Streaming jobs over the tables in a folder, run until the available input is done.

Each call starts the stream with an available-now trigger, waits for it, and returns the
job's output table. Calling again with the same ``run_dir`` resumes the stream where it stopped;
without one, each call starts anew in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlens.plans.diagnosis import stored_model
from rxlens.session import run_folder
from rxlens.streaming import cases as case_jobs
from rxlens.streaming import sales as sales_jobs
from rxlens.streaming.sources import case_stream, till_stream


def _paths(spark: SparkSession, name: str, run_dir: str | None) -> sales_jobs.StreamPaths:
    root = run_dir.rstrip("/") if run_dir else run_folder(spark, name)
    return sales_jobs.StreamPaths(f"{root}/output", f"{root}/checkpoint")


def sales_stream_ingest(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Parse and price till rows as they arrive; return the enriched rows appended so far."""
    paths = _paths(spark, "sales_stream_ingest", run_dir)
    sales_jobs.start_sales_ingest(till_stream(spark, base_dir),
                                  paths).awaitTermination()
    return sales_jobs.read_batches(spark, f"{paths.output}/enriched")


def sales_stream_daily_revenue(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep daily rows, revenue and units current as till rows arrive, however late."""
    paths = _paths(spark, "sales_stream_daily_revenue", run_dir)
    sales_jobs.start_daily_revenue(till_stream(spark, base_dir),
                                   paths).awaitTermination()
    return sales_jobs.latest_version(spark, paths.output)


def sales_stream_location_totals(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep per-store rows, revenue, units and latest sale current as till rows arrive."""
    paths = _paths(spark, "sales_stream_location_totals", run_dir)
    sales_jobs.start_location_totals(till_stream(spark, base_dir),
                                     paths).awaitTermination()
    return sales_jobs.latest_version(spark, paths.output)


def sales_stream_hourly_windows(spark: SparkSession, base_dir: str,
                                lateness: str = "1 day", run_dir: str | None = None) -> DataFrame:
    """Hourly event-time revenue windows, each written once when the watermark closes it."""
    paths = _paths(spark, "sales_stream_hourly_windows", run_dir)
    sales_jobs.start_hourly_windows(till_stream(spark, base_dir),
                                    paths, lateness).awaitTermination()
    sales_jobs.start_early_arrivals(till_stream(spark, base_dir), sales_jobs.StreamPaths(
        f"{paths.output}-early", f"{paths.checkpoint}-early")).awaitTermination()
    return spark.read.parquet(paths.output)


def case_stream_scoring(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Score each newly submitted case once with the stored classifier, as cases arrive."""
    model = stored_model(spark, base_dir)
    paths = _paths(spark, "case_stream_scoring", run_dir)
    case_jobs.start_case_scoring(case_stream(spark, base_dir),
                                 model, paths).awaitTermination()
    return spark.read.parquet(paths.output)
