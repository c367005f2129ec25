"""Approximate summaries that stay cheap over the full history.

Distinct counts use HyperLogLog++ sketches merged across tasks; quantiles use
Greenwald-Khanna summaries. Neither shuffles the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.functions.expressions import month_text, sum_or_zero
from rxlens.operators.common import top_k
from rxlens.sources.ingest import SALES_CTE


def approx_monthly_location_counts(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month with rows: estimated distinct stores (relative error ``rsd``) and exact rows."""
    return (sales.groupBy(month_text(F.col("datum")).alias("month"))
            .agg(F.approx_count_distinct("location", rsd).cast("bigint").alias("locations"),
                 F.count(F.lit(1)).cast("bigint").alias("transactions")))


def daily_revenue_quantiles(sales: DataFrame, quantiles=(0.1, 0.25, 0.5, 0.75, 0.9),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of revenue per calendar date (rank error about n / accuracy)."""
    daily = (sales.groupBy(F.to_date("datum").alias("date"))
             .agg(sum_or_zero("total_cost").alias("daily_revenue")))
    qs = list(quantiles)
    values = daily.agg(F.percentile_approx("daily_revenue", qs, accuracy).alias("v"))
    return values.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
        F.col("v").alias("daily_revenue"))))


def top_locations(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the most rows, in one aggregation pass.

    Counting per store with map-side partial aggregation is a single pass whose shuffle
    carries one row per store per task, so the counts are exact at the cost of a
    sketch; ties go to the smaller store label.
    """
    counts = (sales.where(F.col("location").isNotNull()).groupBy("location")
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    ranked = top_k(counts, [F.col("rows").desc(), F.col("location").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "location", "rows")


# Reference SQL: the ten stores with most rows, exact counts.
TOP_LOCATIONS_SQL = SALES_CTE + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY "rows" DESC, location) AS INTEGER) AS rank,
  location, "rows" FROM (SELECT location, CAST(COUNT(*) AS BIGINT) AS "rows" FROM sales
  WHERE location IS NOT NULL GROUP BY 1)) WHERE rank <= 10"""
