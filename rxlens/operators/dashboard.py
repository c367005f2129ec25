"""All reports of the sales dashboard at once, from two small aggregates of the chosen rows.

Sums per sale time and sums per store hold all that the reports need but the correlation of
single sales, so the rows are read twice however many reports there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORY_NAMES
from rxlens.functions.expressions import sum_or_zero
from rxlens.operators import categories, overview, rankings, stock, temporal, trend
from rxlens.operators.common import unit_sums
from rxlens.session import stored

#: The columns that name a row of each report.
REPORT_KEYS = {
    "sales_overview": [], "cost_breakdown": ["category"], "category_totals": ["category"], "top_cities_by_revenue": ["rank"],
    "monthly_sales": ["month"], "weekday_pattern": ["day_index"], "hourly_pattern": ["hour"], "day_hour_grid": ["day_index", "hour"],
    "daily_category_series": ["date"], "category_correlation": ["category_a", "category_b"], "top_cities_for_category": ["rank"],
    "market_trend": [], "peak_months": ["rank"], "market_leaders": ["rank"], "stock_report": ["category"],
    "ranked_adjustments": ["category", "rank"]}

_PLACE = ["state", "city", "location"]


def dashboard_reports(sales: DataFrame) -> dict[str, DataFrame]:
    """Every report of the dashboard over the enriched rows ``sales``, by name."""
    sums = stored(sales.groupingSets([["datum"], _PLACE], "datum", *_PLACE).agg(
        F.grouping("datum").alias("is_place"), F.count(F.lit(1)).alias("rows"), F.count("total_cost").alias("cost_rows"),
        F.sum("total_cost").alias("total_cost"), *unit_sums()), "dashboard-sums")
    times = sums.where("is_place = 0").drop("is_place", *_PLACE)
    places = sums.where("is_place = 1").drop("is_place", "datum")
    overall = times.groupBy(F.lit(0).alias("all")).agg(*unit_sums()).drop("all")  # no row if there are no sales
    by_state = places.where("state is not null").groupBy("state").agg(*unit_sums())
    points = times.select("datum", *CATEGORY_NAMES)

    figures = [F.sum("rows").alias("rows"), sum_or_zero("total_cost").alias("day_sales"), *unit_sums()]
    by_date = times.groupBy(F.to_date("datum").alias("date")).agg(*figures).withColumn("_set", F.lit(1))
    by_store = places.groupBy("location").agg(*figures).withColumn("_set", F.lit(2))
    return {
        "sales_overview": overview.overview_of_sums(by_date.unionByName(by_store, allowMissingColumns=True)),
        "cost_breakdown": categories.cost_breakdown(times),
        "category_totals": categories.category_totals(times),
        "top_cities_by_revenue": rankings.top_cities_by_revenue(places),
        "monthly_sales": temporal.monthly_sales(times),
        "weekday_pattern": temporal.weekday_pattern(times),
        "hourly_pattern": temporal.hourly_pattern(times),
        "day_hour_grid": temporal.day_hour_grid(times),
        "daily_category_series": temporal.daily_category_series(times),
        "category_correlation": categories.category_correlation(sales),
        "top_cities_for_category": rankings.top_cities_for_category(places),
        "market_trend": trend.market_trend(times),
        "peak_months": temporal.peak_months(times),
        "market_leaders": stock.market_leaders_of_sums(overall, points),
        "stock_report": stock.stock_report_of_sums(overall, by_state, points),
        "ranked_adjustments": stock.ranked_adjustments(places)}


def write_reports(reports: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each report as the table ``<out_dir>/<name>`` and return the written tables."""
    written = {}
    for name, report in reports.items():
        report.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        written[name] = report.sparkSession.read.schema(report.schema).parquet(f"{out_dir}/{name}")
    return written


def _figures_of(name: str, report: DataFrame) -> DataFrame:
    keys = REPORT_KEYS[name]
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    figures = []
    for column, kind in report.dtypes:
        if column not in keys:
            number = kind in ("int", "bigint", "double")
            figures.append(F.struct(F.lit(column).alias("measure"), (F.col(column) if number else F.lit(None)).cast("double").alias("value"),
                                    (F.lit(None) if number else F.col(column)).cast("string").alias("text")))
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(F.array(*figures)))


def long_form(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per report, row and figure: numbers in ``value``, text, dates and flags in ``text``."""
    return reduce(DataFrame.union, [_figures_of(name, report) for name, report in reports.items()])
