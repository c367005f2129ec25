"""Every sales report against its reference SQL, run by DuckDB over the same tables.

Runs on the sf0.01 tables and on the small table copy that carries nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from rxlens.operators import categories, geo, overview, quality, rankings, stock, temporal, trend
from rxlens.plans import sales as jobs
from tests.compare import assert_same_rows, duck_rows

REPORTS = {
    "sales_overview": overview.SALES_OVERVIEW_SQL,
    "category_subset_overview": overview.CATEGORY_SUBSET_OVERVIEW_SQL,
    "six_month_summary": overview.SIX_MONTH_SUMMARY_SQL,
    "monthly_sales": temporal.MONTHLY_SALES_SQL,
    "monthly_category_units": temporal.MONTHLY_CATEGORY_UNITS_SQL,
    "daily_category_series": temporal.DAILY_CATEGORY_SERIES_SQL,
    "hourly_pattern": temporal.HOURLY_PATTERN_SQL,
    "weekday_pattern": temporal.WEEKDAY_PATTERN_SQL,
    "weekday_pattern_dense": temporal.WEEKDAY_PATTERN_DENSE_SQL,
    "day_hour_grid": temporal.DAY_HOUR_GRID_SQL,
    "day_hour_pivot": temporal.DAY_HOUR_PIVOT_SQL,
    "seasonal_units": temporal.SEASONAL_UNITS_SQL,
    "peak_months": temporal.PEAK_MONTHS_SQL,
    "weekday_category_units": temporal.WEEKDAY_CATEGORY_UNITS_SQL,
    "monthly_market_share": temporal.MONTHLY_MARKET_SHARE_SQL,
    "state_monthly_revenue": temporal.STATE_MONTHLY_REVENUE_SQL,
    "category_totals": categories.CATEGORY_TOTALS_SQL,
    "cost_breakdown": categories.COST_BREAKDOWN_SQL,
    "category_correlation": categories.CATEGORY_CORRELATION_SQL,
    "category_growth": categories.CATEGORY_GROWTH_SQL,
    "location_profile": geo.LOCATION_PROFILE_SQL,
    "location_category_mix": geo.LOCATION_CATEGORY_MIX_SQL,
    "state_revenue": geo.STATE_REVENUE_SQL,
    "state_top_category": geo.STATE_TOP_CATEGORY_SQL,
    "category_leading_states": geo.CATEGORY_LEADING_STATES_SQL,
    "city_top_category": geo.CITY_TOP_CATEGORY_SQL,
    "geocode_places": geo.GEOCODE_PLACES_SQL,
    "sales_heat_points": geo.SALES_HEAT_POINTS_SQL,
    "category_volume_tiers": geo.CATEGORY_VOLUME_TIERS_SQL,
    "category_state_units": geo.CATEGORY_STATE_UNITS_SQL,
    "category_highlights": geo.CATEGORY_HIGHLIGHTS_SQL,
    "top_cities_by_revenue": rankings.TOP_CITIES_BY_REVENUE_SQL,
    "top_cities_by_units": rankings.TOP_CITIES_BY_UNITS_SQL,
    "top_cities_for_category": rankings.TOP_CITIES_FOR_CATEGORY_SQL,
    "top_places_for_category": rankings.TOP_PLACES_FOR_CATEGORY_SQL,
    "top_city_trends": rankings.TOP_CITY_TRENDS_SQL,
    "store_profile": rankings.STORE_PROFILE_SQL,
    "distinct_states": rankings.DISTINCT_STATES_SQL,
    "category_momentum": trend.CATEGORY_MOMENTUM_SQL,
    "market_trend": trend.MARKET_TREND_SQL,
    "moving_average": trend.MOVING_AVERAGE_SQL,
    "regional_adjustments": stock.REGIONAL_ADJUSTMENTS_SQL,
    "ranked_adjustments": stock.RANKED_ADJUSTMENTS_SQL,
    "stock_report": stock.STOCK_REPORT_SQL,
    "stock_report_daily_grain": stock.STOCK_REPORT_DAILY_SQL,
    "stock_report_previous_baseline": stock.STOCK_REPORT_PREVIOUS_SQL,
    "store_category_trends": rankings.STORE_CATEGORY_TRENDS_SQL,
    "state_stock_reports": stock.STATE_STOCK_REPORTS_SQL,
    "location_stock_reports": stock.LOCATION_STOCK_REPORTS_SQL,
    "market_leaders": stock.MARKET_LEADERS_SQL,
    "unresolved_places": geo.UNRESOLVED_PLACES_SQL,
    "state_seasonal_units": temporal.STATE_SEASONAL_UNITS_SQL,
    "arrival_delay_report": quality.ARRIVAL_DELAY_REPORT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, base)
    cols, rows = duck_rows(base, REPORTS[name])
    assert_same_rows(result, cols, rows)
