"""Sales dashboard and stock-advice jobs over the raw till table.

Most jobs parse and price ``pharmacy_sales`` in the same plan as their aggregate, so
filters and column pruning reach the Parquet scan. Jobs over a date range read the stored
enriched table, which holds a folder for each month.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rxlens.operators import (
    categories,
    dashboard,
    demand,
    forecast,
    geo,
    overview,
    quality,
    rankings,
    repair,
    stock,
    temporal,
    trend,
)
from rxlens.session import checkpoint_root, matching_paths, run_folder
from rxlens.sources.export import filter_sales
from rxlens.sources.ingest import enrich_sales, ingest_sales, read_enriched
from rxlens.sources.tables import read_table, table_version

SALES_TABLE = "pharmacy_sales"


def load_sales(spark: SparkSession, base_dir: str, categories_=None) -> DataFrame:
    """Enriched sales rows (readable sale time, priced) from the raw till table."""
    return enrich_sales(read_table(spark, base_dir, SALES_TABLE), categories_)


def stored_sales(spark: SparkSession, base_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Enriched sales rows from the stored table, which is written first if there is none for the present till table.

    Only the months between the two dates are read. A load that broke off has no ``run`` table and is passed over.
    """
    root = f"{checkpoint_root(spark)}/rxlens/tables/sales-{table_version(spark, base_dir, SALES_TABLE)}"
    if not (runs := matching_paths(spark, f"{root}/*/run/_SUCCESS")):
        ingest_sales(spark, read_table(spark, base_dir, SALES_TABLE), f"{root}/{uuid.uuid4().hex[:12]}")
        runs = matching_paths(spark, f"{root}/*/run/_SUCCESS")
    return read_enriched(spark, f"{runs[0].removesuffix('/run/_SUCCESS')}/enriched", start, end)


def filtered_dashboard(spark: SparkSession, base_dir: str, start: str | None = "2023-03-01", end: str | None = "2023-08-31",
                       states=("TX", "OR")) -> DataFrame:
    """All reports of the dashboard for a date range and some states, each also written as a table of its own."""
    rows = filter_sales(stored_sales(spark, base_dir, start, end), states=list(states or []))
    written = dashboard.write_reports(dashboard.dashboard_reports(rows), run_folder(spark, "dashboard"))
    return dashboard.long_form(written)


def reorder_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock each store needs per season and category to get through a week's demand."""
    return demand.reorder_levels(repair.repair_sales(read_table(spark, base_dir, SALES_TABLE)))


def regional_demand_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly sales per state and category beside what the state usually buys, unusual weeks marked."""
    return demand.regional_demand_alerts(repair.repair_sales(read_table(spark, base_dir, SALES_TABLE)))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly demand per store and category: a trial over the last six months and a forecast of the next six."""
    return forecast.demand_forecast(load_sales(spark, base_dir))


def sales_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of headline figures."""
    return overview.sales_overview(load_sales(spark, base_dir))


def six_month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline revenue figures over the first ``months`` months of data."""
    return overview.six_month_summary(load_sales(spark, base_dir))


def category_subset_overview(spark: SparkSession, base_dir: str,
                             chosen=("n02be", "anxiolytics", "antihistamines")) -> DataFrame:
    """Headline figures with totals and the top category limited to ``chosen``."""
    return overview.sales_overview(load_sales(spark, base_dir, list(chosen)), list(chosen))


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per calendar month (``yyyy-MM``) that has rows; gaps are not filled."""
    return temporal.monthly_sales(load_sales(spark, base_dir))


def monthly_category_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per month and category in long form, eight rows per month with rows."""
    return temporal.monthly_category_units(load_sales(spark, base_dir))


def daily_category_series(spark: SparkSession, base_dir: str, category: str = "n02be") -> DataFrame:
    """Units of one category per calendar date that has rows."""
    return temporal.daily_category_series(load_sales(spark, base_dir), category)


def hourly_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean revenue per row for each hour of day that has rows (date-only times are hour 0)."""
    return temporal.hourly_pattern(load_sales(spark, base_dir))


def weekday_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean revenue per row for each weekday that has rows, Monday 0 first."""
    return temporal.weekday_pattern(load_sales(spark, base_dir))


def weekday_pattern_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`weekday_pattern` but always seven rows; days without revenue are NULL."""
    return temporal.weekday_pattern_dense(load_sales(spark, base_dir))


def day_hour_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean revenue per row in all 168 weekday x hour cells."""
    return temporal.day_hour_grid(load_sales(spark, base_dir))


def day_hour_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday rows by 24 hour columns ``h00``..``h23`` of mean revenue per row."""
    return temporal.day_hour_pivot(load_sales(spark, base_dir))


def seasonal_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per season and category, years pooled (December joins the next Winter)."""
    return temporal.seasonal_units(load_sales(spark, base_dir))


def peak_months(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` months of the year with the most units, years pooled; ties to the lower
    month."""
    return temporal.peak_months(load_sales(spark, base_dir), k)


def weekday_category_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per weekday and category, with units per row of that weekday."""
    return temporal.weekday_category_units(load_sales(spark, base_dir))


def monthly_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's percent share of the month's units; NULL when the month sums to 0."""
    return temporal.monthly_market_share(load_sales(spark, base_dir))


def state_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, revenue and units per state (non-null, exact) and month that has rows."""
    return temporal.state_monthly_revenue(load_sales(spark, base_dir))


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per category with rank 1.. by units descending, ties by catalog order."""
    return categories.category_totals(load_sales(spark, base_dir))


def category_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of category unit columns."""
    return categories.category_correlation(load_sales(spark, base_dir))


def cost_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, list price and units x price per category, regardless of row totals."""
    return categories.cost_breakdown(load_sales(spark, base_dir))


def category_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change in units from the first to the last month with rows, per category."""
    return categories.category_growth(load_sales(spark, base_dir))


def moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing ``window``-point mean at every distinct instant, for ``all`` and each
    category."""
    return trend.moving_average(load_sales(spark, base_dir))


def market_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: recent and early moving average of all units, and Upward or Downward."""
    return trend.market_trend(load_sales(spark, base_dir))


def category_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent and early moving-average units per category (per group) and their growth."""
    return trend.category_momentum(load_sales(spark, base_dir))


def market_leaders(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` largest categories by share, with label and growth trajectory."""
    return stock.market_leaders(load_sales(spark, base_dir), k)


def regional_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's share of a category against an even split, in percentage points."""
    return stock.regional_adjustments(load_sales(spark, base_dir))


def ranked_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjustments per category by absolute size, with an up / down / neutral band."""
    return stock.ranked_adjustments(load_sales(spark, base_dir))


def stock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: share, momentum, strongest state and the stock action."""
    return stock.stock_report(load_sales(spark, base_dir))


def stock_report_daily_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock report with momentum over calendar days, so the time of day has no weight."""
    return stock.stock_report(load_sales(spark, base_dir), grain="day")


def stock_report_previous_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock report whose momentum compares the latest moving averages with those just before."""
    return stock.stock_report(load_sales(spark, base_dir), baseline="previous")


def store_category_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly units and assortment share per store and category."""
    return rankings.store_category_trends(load_sales(spark, base_dir))


def state_stock_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock report for every state (non-null, compared exactly)."""
    return stock.state_stock_reports(load_sales(spark, base_dir))


def location_stock_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock report for every store label (non-null, compared exactly)."""
    return stock.location_stock_reports(load_sales(spark, base_dir))


def distinct_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null state values, compared exactly (``tx`` and ``TX`` differ)."""
    return rankings.distinct_states(load_sales(spark, base_dir))


def location_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, units per category, leading category and revenue per unit of each place."""
    return geo.location_profile(load_sales(spark, base_dir))


def location_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's percent of a place's units, one decimal, halves to even."""
    return geo.location_category_mix(load_sales(spark, base_dir))


def state_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per state with marker radius sqrt(revenue) / 100 and its map position."""
    return geo.state_revenue(load_sales(spark, base_dir),
                             read_table(spark, base_dir, "state_centroids"))


def state_top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-selling category by units in each state; ties to catalog order."""
    return geo.state_top_category(load_sales(spark, base_dir))


def category_leading_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each category the states where it leads; a category leading nowhere gets one row
    with NULL state and units."""
    return geo.category_leading_states(load_sales(spark, base_dir))


def city_top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-selling category by units in each ``(city, state)`` place."""
    return geo.city_top_category(load_sales(spark, base_dir))


def geocode_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of every selling place the gazetteer names exactly."""
    return geo.geocode_places(load_sales(spark, base_dir), read_table(spark, base_dir, "gazetteer"))


def unresolved_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selling places the gazetteer cannot resolve, listed for follow-up."""
    return geo.unresolved_places(load_sales(spark, base_dir),
                                 read_table(spark, base_dir, "gazetteer"))


def sales_heat_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat-map points: gazetteer position, revenue weight, radius sqrt(weight) / 50."""
    return geo.sales_heat_points(load_sales(spark, base_dir),
                                 read_table(spark, base_dir, "gazetteer"))


def category_volume_tiers(spark: SparkSession, base_dir: str, category: str = "n02be") -> DataFrame:
    """Places selling the category, tiered by units against the best place."""
    return geo.category_volume_tiers(load_sales(spark, base_dir),
                                     read_table(spark, base_dir, "state_centroids"), category)


def category_state_units(spark: SparkSession, base_dir: str, category: str = "n02be") -> DataFrame:
    """One category's units per state, with the largest state value on every row."""
    return geo.category_state_units(load_sales(spark, base_dir), category)


def category_highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best state, best place and share of a peer group for one category, as one row."""
    return geo.category_highlights(load_sales(spark, base_dir))


def top_cities_by_revenue(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most revenue; ties to the smaller name."""
    return rankings.top_cities_by_revenue(load_sales(spark, base_dir), k)


def top_cities_by_units(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` cities with the most units, from the place profile merged by city name."""
    return rankings.top_cities_by_units(load_sales(spark, base_dir), k)


def top_cities_for_category(spark: SparkSession, base_dir: str,
                            category: str = "anxiolytics", k: int = 10) -> DataFrame:
    """The ``k`` city names selling the most units of one category."""
    return rankings.top_cities_for_category(load_sales(spark, base_dir), category, k)


def top_places_for_category(spark: SparkSession, base_dir: str,
                            category: str = "airway_disease_medications",
                            k: int = 10) -> DataFrame:
    """The ``k`` ``(city, state)`` places selling the most of one category; ties to the
    smaller (state, city)."""
    return rankings.top_places_for_category(load_sales(spark, base_dir), category, k)


def top_city_trends(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Monthly revenue of the ``k`` cities with the most revenue."""
    return rankings.top_city_trends(load_sales(spark, base_dir), k)


def state_seasonal_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per state (non-null, exact), season and category, years pooled."""
    return temporal.state_seasonal_units(load_sales(spark, base_dir))


def arrival_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per band of arrival delay, to size the lateness allowance of the streams."""
    return quality.arrival_delay_report(load_sales(spark, base_dir))


def store_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store: rows, revenue, units, first and last sale, best-selling category."""
    return rankings.store_profile(load_sales(spark, base_dir))
