"""Till rows processed continuously: enrichment, running totals and event-time windows.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off. Outputs are written per micro-batch into a folder named after the batch id and
replaced if that batch runs again, which makes the writes idempotent: after a restart
no row is lost and none is written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxlens.functions.expressions import sum_or_zero
from rxlens.session import matching_paths
from rxlens.sources.ingest import SALES_CTE, enrich_sales, split_readable


@dataclass(frozen=True)
class StreamPaths:
    """Output and checkpoint folders of one streaming job."""

    output: str
    checkpoint: str


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:010d}"


def _start(writer, paths: StreamPaths, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_sales_ingest(stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Parse and price till rows as they arrive.

    Readable rows are appended to ``<output>/enriched``, unreadable ones, raw, to
    ``<output>/quarantine``. Repeated rows are kept, however late they arrive. Both tables are
    written straight from the source: a batch may be far larger than the memory to cache it.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        enrich_sales(batch).write.mode("overwrite").parquet(
            _batch_folder(f"{paths.output}/enriched", batch_id))
        _, quarantine = split_readable(batch)
        quarantine.write.mode("overwrite").parquet(
            _batch_folder(f"{paths.output}/quarantine", batch_id))

    return _start(stream.writeStream.foreachBatch(write_batch), paths, available_now,
                  processing_time)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows written by a batch-folder stream sink, without the batch column."""
    return spark.read.parquet(folder).drop("batch")


def _start_running_totals(aggregated: DataFrame, paths: StreamPaths, available_now: bool,
                          processing_time: str | None) -> StreamingQuery:
    # The aggregate lives in the state store; every batch writes the complete table as a
    # new version folder, and readers take the latest one.
    def write_version(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(_batch_folder(paths.output, batch_id))

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(write_version)
    return _start(writer, paths, available_now, processing_time)


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent complete result written by a running-totals stream."""
    written = matching_paths(spark, f"{folder}/batch=*/_SUCCESS")
    return spark.read.parquet(written[-1].rpartition("/")[0])


def daily_revenue_totals(enriched: DataFrame) -> DataFrame:
    """Rows, revenue and units per calendar date of the sale time."""
    return (enriched.groupBy(F.to_date("datum").alias("date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                 sum_or_zero("total_cost").alias("total_sales"),
                 sum_or_zero("total_units").alias("total_units")))


def start_daily_revenue(stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keep daily totals current; a row arriving any number of days late still counts."""
    return _start_running_totals(daily_revenue_totals(enrich_sales(stream)), paths,
                                 available_now, processing_time)


def location_totals(enriched: DataFrame) -> DataFrame:
    """Rows, revenue, units and latest sale per store label (non-null, exact)."""
    return (enriched.where(F.col("location").isNotNull()).groupBy("location")
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                 sum_or_zero("total_cost").alias("total_sales"),
                 sum_or_zero("total_units").alias("total_units"),
                 F.max("datum").alias("last_sale")))


def start_location_totals(stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep per-store running totals current for the live map."""
    return _start_running_totals(location_totals(enrich_sales(stream)), paths,
                                 available_now, processing_time)


def hourly_windows(enriched: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Revenue per event-time hour, closed once the watermark passes the hour's end.

    Rows arriving after their window closed (later than ``lateness`` behind the latest
    sale time seen) are dropped; state is bounded by the open windows. Watermarks need a
    TIMESTAMP, so the wall-clock sale time is read in the session time zone (use UTC to
    keep every hour exactly one window across daylight-saving changes).
    """
    return (enriched.withColumn("event_time", F.col("datum").cast("timestamp"))
            .withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                 sum_or_zero("total_cost").alias("total_sales"),
                 sum_or_zero("total_units").alias("total_units"))
            .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("window.end").cast("timestamp_ntz").alias("window_end"),
                    "transactions", "total_sales", "total_units"))


def _arrived_early() -> Column:
    return F.coalesce(F.col("datum") > F.col("received_at"), F.lit(False))


def start_early_arrivals(stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append the rows that arrived before their sale time to a table for follow-up."""
    writer = (enrich_sales(stream).where(_arrived_early()).writeStream
              .outputMode("append").format("parquet").option("path", paths.output))
    return _start(writer, paths, available_now, processing_time)


def start_hourly_windows(stream: DataFrame, paths: StreamPaths, lateness: str = "1 day",
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append each closed hourly window once, to a Parquet table (exactly once).

    Rows that arrived before their sale time have a misread time. One of them would move the
    watermark ahead and close windows too soon, so they are left to ``start_early_arrivals``.
    """
    on_time = enrich_sales(stream).where(~_arrived_early())
    writer = (hourly_windows(on_time, lateness).writeStream
              .outputMode("append").format("parquet").option("path", paths.output))
    return _start(writer, paths, available_now, processing_time)


# Reference SQL: the final daily totals, as a batch over the enriched rows.
SALES_STREAM_DAILY_REVENUE_SQL = SALES_CTE + """
SELECT CAST(datum AS DATE) AS date, CAST(COUNT(*) AS BIGINT) AS transactions,
  COALESCE(SUM(total_cost), 0) AS total_sales, COALESCE(SUM(total_units), 0) AS total_units
FROM sales GROUP BY 1"""

# Reference SQL: the final per-store totals, as a batch over the enriched rows.
SALES_STREAM_LOCATION_TOTALS_SQL = SALES_CTE + """
SELECT location, CAST(COUNT(*) AS BIGINT) AS transactions,
  COALESCE(SUM(total_cost), 0) AS total_sales, COALESCE(SUM(total_units), 0) AS total_units,
  MAX(datum) AS last_sale
FROM sales WHERE location IS NOT NULL GROUP BY 1"""
