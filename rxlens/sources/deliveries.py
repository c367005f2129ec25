"""A stored sales table that takes deliveries and holds every sale once.

The table is a set of month folders and a list that says which folder holds which month. A delivery
writes new folders for the months it touches, each with the old and the new sales merged, and
then a new list. Readers follow the latest complete list, so they see all of a delivery or
nothing of it. A load that broke off leaves folders that no list names; loading the delivery again is safe,
as is loading one twice. Two loads at the same time cannot both write the next list: the later one fails and can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.session import matching_paths, remove_own
from rxlens.sources.ingest import (
    DERIVED_COLUMNS,
    MONTH_PARTITION,
    REQUIRED_SALES_COLUMNS,
    SALE_TIME,
    IngestResult,
    enrich_sales,
    record_run,
    sale_month,
    stage_rows,
    with_prices,
    write_months,
)
from rxlens.sources.tables import require_columns

FIRST_ARRIVAL, LAST_ARRIVAL = "received_at", "last_received_at"
#: A month with more sales than this is written by several tasks.
SHARE_ROWS = 100_000
_SHARE = "__share"


def _month_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """The month folders of an enriched table by month."""
    return {path.rpartition("=")[2]: path for path in matching_paths(spark, f"{folder}/{MONTH_PARTITION}=*")}


def _latest(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """The number of the latest complete list of months, and that list. There is one row per calendar month."""
    complete = matching_paths(spark, f"{root}/versions/*/_SUCCESS")
    if not complete:
        return 0, {}
    version = complete[-1].removesuffix("/_SUCCESS")
    return int(version.rpartition("/")[2]), {r.month: r.folder for r in spark.read.parquet(version).collect()}


def _single_sales(rows: DataFrame) -> DataFrame:
    """Rows that differ in their arrival alone become one, with the first and the last arrival; dealt to tasks by ``sale_month``.

    Equal rows have the same month and share of it, so one shuffle serves both to find them and to write the months.
    Prices follow from the units and are worked out after it.
    """
    rows = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c not in DERIVED_COLUMNS]).withColumn(MONTH_PARTITION, sale_month())
    busiest = rows.groupBy(MONTH_PARTITION).count().agg(F.max("count")).first()[0]
    rows = rows.withColumn(_SHARE, F.pmod(F.xxhash64(SALE_TIME, "location"), F.lit(busiest // SHARE_ROWS + 1)))
    own = [F.col(f"`{c}`") for c in rows.columns if c not in (FIRST_ARRIVAL, LAST_ARRIVAL)]
    merged = rows.repartition(MONTH_PARTITION, _SHARE).groupBy(*own).agg(
        F.min(FIRST_ARRIVAL).alias(FIRST_ARRIVAL), F.max(LAST_ARRIVAL).alias(LAST_ARRIVAL))
    return with_prices(merged.drop(_SHARE))


def merge_delivery(delivery: DataFrame, root: str) -> IngestResult:
    """Add the raw till rows of ``delivery`` to the table under ``root``.

    Rows equal in all but ``received_at`` are one sale, nulls being equal, whether they come in one delivery or in several. Only
    the months in the delivery are read and written. Rows with an unreadable sale time go to a quarantine table of the load.
    """
    spark, root, load = delivery.sparkSession, root.rstrip("/"), uuid.uuid4().hex[:12]
    require_columns(delivery, (*REQUIRED_SALES_COLUMNS, FIRST_ARRIVAL), "sales delivery")
    version, months = _latest(spark, root)
    parsed, result = stage_rows(delivery, f"{root}/loads/{load}")
    rows = enrich_sales(parsed).withColumn(LAST_ARRIVAL, F.col(FIRST_ARRIVAL))
    if touched := [r[0] for r in rows.select(sale_month()).distinct().collect()]:
        if before := [months[m] for m in touched if m in months]:
            rows = rows.unionByName(spark.read.parquet(*before))
        write_months(_single_sales(rows), f"{root}/months/{load}")
        months |= _month_folders(spark, f"{root}/months/{load}")
    remove_own(spark, f"{root}/loads/{load}/parsed")
    record_run(spark, result, f"{root}/loads/{load}")
    if months:
        spark.createDataFrame(list(months.items()), "month string, folder string").coalesce(1).write.mode("errorifexists").parquet(
            f"{root}/versions/{version + 1:08d}")
    return result


def read_deliveries(spark: SparkSession, root: str, first_month: str = "", last_month: str = "9999-12") -> DataFrame:
    """All sales of the table, or those of some months (``yyyy-MM``), after the latest complete delivery."""
    _, months = _latest(spark, root.rstrip("/"))
    chosen = [folder for month, folder in months.items() if first_month <= month <= last_month]
    if not months:
        raise ValueError(f"no delivery has been loaded into {root}")
    return spark.read.parquet(*chosen) if chosen else spark.read.parquet(next(iter(months.values()))).where("false")
