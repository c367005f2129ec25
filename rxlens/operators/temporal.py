"""Calendar patterns: monthly and daily series, hour and weekday profiles, seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.catalog import resolve_categories
from rxlens.functions.expressions import (
    month_name,
    month_text,
    season,
    sum_or_zero,
    weekday_index,
    weekday_name_of_index,
)
from rxlens.operators.common import to_long, top_k, total_of, unit_sums
from rxlens.sources.ingest import SALES_CTE
from rxlens.sqlparts import NAMES, WEEK_ROWS_SQL, total_sql, unit_sums_sql, unpivot_sql


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month (``yyyy-MM``) that has rows; gaps are not filled."""
    return (sales.groupBy(month_text(F.col("datum")).alias("month"))
            .agg(sum_or_zero("total_cost").alias("total_sales")))


def monthly_category_units(sales: DataFrame, categories=None) -> DataFrame:
    """Units per month and category in long form, eight rows per month with rows."""
    cats = resolve_categories(categories)
    wide = sales.groupBy(month_text(F.col("datum")).alias("month")).agg(*unit_sums(cats))
    return to_long(wide, ["month"], [(c.name, F.col(c.name)) for c in cats])


def daily_category_series(sales: DataFrame, category: str = "n02be") -> DataFrame:
    """Units of one category per calendar date that has rows."""
    (cat,) = resolve_categories([category])
    return (sales.groupBy(F.to_date("datum").alias("date"))
            .agg(sum_or_zero(cat.name).alias("units")))


def _cost_rows(sales: DataFrame) -> Column:
    """Number of rows with revenue; rows that are already sums carry theirs in ``cost_rows``."""
    return F.sum("cost_rows") if "cost_rows" in sales.columns else F.count("total_cost")


def _mean_revenue(sales: DataFrame) -> Column:
    return F.try_divide(F.sum("total_cost"), _cost_rows(sales)).alias("avg_sales")


def hourly_pattern(sales: DataFrame) -> DataFrame:
    """Mean revenue per row for each hour of day that has rows (date-only times are hour 0)."""
    return (sales.groupBy(F.hour("datum").cast("int").alias("hour"))
            .agg(_mean_revenue(sales)))


def _weekday_cells(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(weekday_index(F.col("datum")).cast("int").alias("day_index"),
                          F.hour("datum").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("total_cost").alias("cost_sum"),
                 _cost_rows(sales).alias("cost_rows")))


def weekday_pattern(sales: DataFrame) -> DataFrame:
    """Mean revenue per row for each weekday that has rows, Monday 0 first."""
    return (sales.groupBy(weekday_index(F.col("datum")).cast("int").alias("day_index"))
            .agg(_mean_revenue(sales))
            .select("day_index", weekday_name_of_index(F.col("day_index")).alias("day"),
                    "avg_sales"))


def _week(spark) -> DataFrame:
    return spark.range(7).select(F.col("id").cast("int").alias("day_index")).select(
        "day_index", weekday_name_of_index(F.col("day_index")).alias("day"))


def weekday_pattern_dense(sales: DataFrame) -> DataFrame:
    """As :func:`weekday_pattern` but always seven rows; days without revenue are NULL."""
    means = (sales.groupBy(weekday_index(F.col("datum")).cast("int").alias("day_index"))
             .agg(_mean_revenue(sales)))
    # Seven rows on each side: the week table is built in code and broadcast.
    return (F.broadcast(_week(sales.sparkSession)).join(means, "day_index", "left")
            .select("day_index", "day", "avg_sales"))


def day_hour_grid(sales: DataFrame) -> DataFrame:
    """Mean revenue per row in all 168 weekday x hour cells.

    A cell without rows is 0; a cell whose rows all lack revenue is NULL.
    """
    grid = sales.sparkSession.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("day_index"),
        (F.col("id") % 24).cast("int").alias("hour"))
    grid = grid.withColumn("day", weekday_name_of_index(F.col("day_index")))
    cells = _weekday_cells(sales)
    avg = F.col("cost_sum") / F.col("cost_rows")
    return (F.broadcast(grid).join(cells, ["day_index", "hour"], "left")
            .select("day_index", "day", "hour",
                    F.when(F.col("rows").isNull(), F.lit(0.0))
                    .when(F.col("cost_rows") > 0, avg).alias("avg_sales")))


def day_hour_pivot(sales: DataFrame) -> DataFrame:
    """Weekday rows by 24 hour columns ``h00``..``h23`` of mean revenue per row."""
    cells = _weekday_cells(sales).select(
        "day_index", "hour",
        F.when(F.col("cost_rows") > 0, F.col("cost_sum") / F.col("cost_rows")).alias("avg"))
    wide = cells.groupBy("day_index").pivot("hour", list(range(24))).agg(F.first("avg"))
    hours = [F.col(str(h)).alias(f"h{h:02d}") for h in range(24)]
    return (F.broadcast(_week(sales.sparkSession)).join(wide, "day_index", "left")
            .select("day_index", "day", *hours))


def seasonal_units(sales: DataFrame, categories=None) -> DataFrame:
    """Units per season and category, years pooled (December joins the next Winter)."""
    cats = resolve_categories(categories)
    wide = sales.groupBy(season(F.col("datum")).alias("season")).agg(*unit_sums(cats))
    return to_long(wide, ["season"], [(c.name, F.col(c.name)) for c in cats])


def peak_months(sales: DataFrame, k: int = 3, categories=None) -> DataFrame:
    """The ``k`` months of the year with the most units, years pooled; ties to the lower month."""
    cats = resolve_categories(categories)
    monthly = (sales.groupBy(F.month("datum").cast("int").alias("month"))
               .agg(*unit_sums(cats)).select("month", total_of(cats).alias("units")))
    ranked = top_k(monthly, [F.col("units").desc(), F.col("month").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "month",
                         month_name(F.col("month")).alias("month_name"), "units")


def weekday_category_units(sales: DataFrame, categories=None) -> DataFrame:
    """Units per weekday and category, with units per row of that weekday."""
    cats = resolve_categories(categories)
    wide = (sales.groupBy(weekday_index(F.col("datum")).cast("int").alias("day_index"))
            .agg(F.count(F.lit(1)).alias("rows"), *unit_sums(cats)))
    long = to_long(wide, ["day_index", "rows"], [(c.name, F.col(c.name)) for c in cats])
    return long.select("day_index", weekday_name_of_index(F.col("day_index")).alias("day"),
                       "category", "units", (F.col("units") / F.col("rows")).alias("avg_units"))


def monthly_market_share(sales: DataFrame, categories=None) -> DataFrame:
    """Each category's percent share of the month's units; NULL when the month sums to 0."""
    cats = resolve_categories(categories)
    wide = (sales.groupBy(month_text(F.col("datum")).alias("month"))
            .agg(*unit_sums(cats)).withColumn("month_units", total_of(cats)))
    long = to_long(wide, ["month", "month_units"], [(c.name, F.col(c.name)) for c in cats])
    return long.select("month", "category", "units",
                       F.try_divide(F.lit(100.0) * F.col("units"), F.col("month_units"))
                       .alias("share_pct"))


def state_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Rows, revenue and units per state (non-null, exact) and month that has rows."""
    return (sales.where(F.col("state").isNotNull())
            .groupBy("state", month_text(F.col("datum")).alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                 sum_or_zero("total_cost").alias("total_sales"),
                 sum_or_zero("total_units").alias("total_units")))



_MONTH = "strftime(datum, '%Y-%m')"
_DAY_INDEX = "CAST(isodow(datum) - 1 AS INTEGER)"
_SEASON = ("CASE WHEN month(datum) IN (12, 1, 2) THEN 'Winter' WHEN month(datum) IN (3, 4, 5) "
           "THEN 'Spring' WHEN month(datum) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END")

# Reference SQL: revenue per month with rows.
MONTHLY_SALES_SQL = SALES_CTE + f"""
SELECT {_MONTH} AS month, COALESCE(SUM(total_cost), 0) AS total_sales FROM sales GROUP BY 1"""

# Reference SQL: units per month and category.
MONTHLY_CATEGORY_UNITS_SQL = SALES_CTE + f"""
SELECT month, category, units FROM {unpivot_sql(
    f"SELECT {_MONTH} AS month, {unit_sums_sql()} FROM sales GROUP BY 1")}"""

# Reference SQL: n02be units per calendar date with rows.
DAILY_CATEGORY_SERIES_SQL = SALES_CTE + """
SELECT CAST(datum AS DATE) AS date, COALESCE(SUM(n02be), 0) AS units FROM sales GROUP BY 1"""

# Reference SQL: mean revenue per row by hour of day.
HOURLY_PATTERN_SQL = SALES_CTE + """
SELECT CAST(hour(datum) AS INTEGER) AS hour, AVG(total_cost) AS avg_sales FROM sales GROUP BY 1"""

# Reference SQL: mean revenue per row by weekday present.
WEEKDAY_PATTERN_SQL = SALES_CTE + f"""
SELECT {_DAY_INDEX} AS day_index, dayname(datum) AS day, AVG(total_cost) AS avg_sales
FROM sales GROUP BY 1, 2"""

# Reference SQL: mean revenue per row for all seven weekdays.
WEEKDAY_PATTERN_DENSE_SQL = SALES_CTE + f"""
SELECT week.day_index, week.day, a.avg_sales FROM {WEEK_ROWS_SQL}
LEFT JOIN (SELECT {_DAY_INDEX} AS day_index, AVG(total_cost) AS avg_sales FROM sales GROUP BY 1) a
USING (day_index)"""

# Reference SQL: the 168-cell weekday x hour grid; empty cells 0.
DAY_HOUR_GRID_SQL = SALES_CTE + f"""
SELECT week.day_index, week.day, h.hour,
  CASE WHEN c.n IS NULL THEN 0.0 ELSE c.a END AS avg_sales
FROM {WEEK_ROWS_SQL} CROSS JOIN (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
LEFT JOIN (SELECT {_DAY_INDEX} AS day_index, CAST(hour(datum) AS INTEGER) AS hour,
             COUNT(*) AS n, AVG(total_cost) AS a FROM sales GROUP BY 1, 2) c
ON c.day_index = week.day_index AND c.hour = h.hour"""

# Reference SQL: weekday rows by 24 hour columns.
DAY_HOUR_PIVOT_SQL = SALES_CTE + f"""
SELECT week.day_index, week.day, {', '.join(f'p.h{h:02d}' for h in range(24))}
FROM {WEEK_ROWS_SQL} LEFT JOIN (
  SELECT {_DAY_INDEX} AS day_index,
    {', '.join(f'AVG(CASE WHEN hour(datum) = {h} THEN total_cost END) AS h{h:02d}' for h in range(24))}
  FROM sales GROUP BY 1) p USING (day_index)"""

# Reference SQL: units per season and category, years pooled.
SEASONAL_UNITS_SQL = SALES_CTE + f"""
SELECT season, category, units FROM {unpivot_sql(
    f"SELECT {_SEASON} AS season, {unit_sums_sql()} FROM sales GROUP BY 1")}"""

# Reference SQL: the three months of the year with most units.
PEAK_MONTHS_SQL = SALES_CTE + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY units DESC, month) AS INTEGER) AS rank, month,
    monthname(make_date(2000, month, 1)) AS month_name, units
  FROM (SELECT CAST(month(datum) AS INTEGER) AS month,
          {' + '.join(f'COALESCE(SUM({n}), 0)' for n in NAMES)} AS units
        FROM sales GROUP BY 1)) WHERE rank <= 3"""

# Reference SQL: units per weekday and category, with units per row.
WEEKDAY_CATEGORY_UNITS_SQL = SALES_CTE + f"""
SELECT day_index, day, category, units, units / n AS avg_units FROM {unpivot_sql(
    f"SELECT {_DAY_INDEX} AS day_index, dayname(datum) AS day, COUNT(*) AS n, {unit_sums_sql()} "
    "FROM sales GROUP BY 1, 2")}"""

# Reference SQL: monthly share of units per category.
MONTHLY_MARKET_SHARE_SQL = SALES_CTE + f"""
SELECT month, category, units, 100.0 * units / NULLIF(month_units, 0) AS share_pct FROM {unpivot_sql(
    f"SELECT *, {total_sql()} AS month_units FROM "
    f"(SELECT {_MONTH} AS month, {unit_sums_sql()} FROM sales GROUP BY 1)")}"""

# Reference SQL: rows, revenue and units per state and month.
STATE_MONTHLY_REVENUE_SQL = SALES_CTE + f"""
SELECT state, {_MONTH} AS month, CAST(COUNT(*) AS BIGINT) AS transactions,
  COALESCE(SUM(total_cost), 0) AS total_sales, COALESCE(SUM(total_units), 0) AS total_units
FROM sales WHERE state IS NOT NULL GROUP BY 1, 2"""


def state_seasonal_units(sales: DataFrame, categories=None) -> DataFrame:
    """Units per state (non-null, exact), season and category, years pooled."""
    cats = resolve_categories(categories)
    wide = (sales.where(F.col("state").isNotNull())
            .groupBy("state", season(F.col("datum")).alias("season")).agg(*unit_sums(cats)))
    return to_long(wide, ["state", "season"], [(c.name, F.col(c.name)) for c in cats])


# Reference SQL: units per state, season and category.
STATE_SEASONAL_UNITS_SQL = SALES_CTE + f"""
SELECT state, season, category, units FROM {unpivot_sql(
    f"SELECT state, {_SEASON} AS season, {unit_sums_sql()} FROM sales "
    "WHERE state IS NOT NULL GROUP BY 1, 2")}"""
