"""Headline dashboard figures.

All figures come from one daily aggregate: the scan is shuffled once by calendar date
(with map-side partial sums) and everything else is computed from one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.catalog import UNIT_PRICES, resolve_categories
from rxlens.functions.expressions import arg_max_category, sum_or_zero
from rxlens.sources.ingest import SALES_CTE
from rxlens.sqlparts import NAMES, arg_max_sql, unit_sums_sql, unpivot_sql


def daily_totals(sales: DataFrame, categories=None) -> DataFrame:
    """One row per calendar date with rows: row count, revenue and units per category."""
    cats = resolve_categories(categories)
    return (sales.groupBy(F.to_date("datum").alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 sum_or_zero("total_cost").alias("total_sales"),
                 *[sum_or_zero(c.name).alias(c.name) for c in cats]))


def month_over_month(days: Column) -> Column:
    """Percent change in revenue between the two latest months present in ``days``.

    ``days`` is an array of ``(date, total_sales)`` structs, one per calendar date with
    rows, so its size is bounded by the calendar. Months need not be adjacent. 0 with
    fewer than two months or a previous value <= 0. The month keys and their sorted list
    are bound once (one-element lambdas), keeping the work linear in the days.
    """
    keyed = F.transform(days, lambda d: F.struct(
        F.date_format(d["date"], "yyyy-MM").alias("m"), d["total_sales"].alias("v")))

    def growth(b: Column) -> Column:
        months = b["months"]

        def revenue(i: int) -> Column:
            return F.aggregate(F.filter(b["keyed"], lambda x: x["m"] == F.element_at(months, i)),
                               F.lit(0.0), lambda acc, x: acc + x["v"])

        return F.transform(F.array(F.struct(revenue(-1).alias("last"), revenue(-2).alias("prev"))),
                           lambda r: F.when((F.size(months) >= 2) & (r["prev"] > 0),
                                            F.lit(100.0) * (r["last"] - r["prev"]) / r["prev"])
                           .otherwise(F.lit(0.0)))[0]

    def bind(k: Column) -> Column:
        months = F.array_sort(F.array_distinct(F.transform(k, lambda x: x["m"])))
        return F.transform(F.array(F.struct(k.alias("keyed"), months.alias("months"))),
                           growth)[0]

    return F.transform(F.array(keyed), bind)[0]


def _figures_of_days(cats, keep_day: Column | None = None) -> list[Column]:
    """Aggregates over one-row-per-date rows giving the headline revenue figures."""
    def on(c: Column) -> Column:
        return c if keep_day is None else F.when(keep_day, c)

    top = arg_max_category([(c.name, F.coalesce(F.sum(on(F.col(c.name))), F.lit(0.0)))
                            for c in cats])
    return [
        F.coalesce(F.sum(on(F.col("rows"))), F.lit(0)).cast("bigint").alias("transactions"),
        F.min(on(F.col("date"))).alias("first_date"),
        F.max(on(F.col("date"))).alias("last_date"),
        F.coalesce(F.sum(on(F.col("day_sales"))), F.lit(0.0)).alias("total_sales"),
        F.avg(on(F.col("day_sales"))).alias("avg_daily_sales"),
        top["name"].alias("top_category"),
        month_over_month(F.collect_list(on(F.struct(
            F.col("date"), F.col("day_sales").alias("total_sales"))))).alias("mom_growth"),
    ]


def _figures(sales: DataFrame, categories=None) -> DataFrame:
    cats = resolve_categories(categories)
    daily = daily_totals(sales, cats).withColumnRenamed("total_sales", "day_sales")
    return daily.agg(*_figures_of_days(cats))


def sales_overview(sales: DataFrame, categories=None) -> DataFrame:
    """One row of headline figures.

    ``transactions`` counts rows, repeats included; ``locations`` counts distinct non-null
    store labels; ``avg_daily_sales`` is the mean over dates that have rows;
    ``top_category`` has the most units (ties to catalog order); ``mom_growth`` compares
    the two latest months that have rows.

    One scan: grouping sets aggregate by calendar date and by store in a single shuffle,
    and one final aggregate reads both (the per-date rows are bounded by the calendar,
    the per-store rows by the number of stores).
    """
    cats = resolve_categories(categories)
    grouped = (sales.withColumn("date", F.to_date("datum"))
               .groupingSets([["date"], ["location"]], "date", "location")
               .agg(F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("rows"),
                    sum_or_zero("total_cost").alias("day_sales"),
                    *[sum_or_zero(c.name).alias(c.name) for c in cats]))
    return overview_of_sums(grouped, cats)


def overview_of_sums(grouped: DataFrame, categories=None) -> DataFrame:
    """:func:`sales_overview` from rows summed by ``date`` (``_set`` 1) and by ``location`` (``_set`` 2)."""
    cats = resolve_categories(categories)
    by_date = F.col("_set") == 1
    stores = F.count(F.when((F.col("_set") == 2) & F.col("location").isNotNull(), 1))
    figures = _figures_of_days(cats, keep_day=by_date)
    return grouped.agg(*figures, stores.cast("bigint").alias("locations")).select(
        "transactions", "locations", "first_date", "last_date", "total_sales",
        "avg_daily_sales", "top_category", "mom_growth")


def date_bounds(sales: DataFrame) -> DataFrame:
    """One row ``(min_date, max_date)``: first and last calendar date with sales."""
    return sales.agg(F.to_date(F.min("datum")).alias("min_date"),
                     F.to_date(F.max("datum")).alias("max_date"))


def record_counts(sales: DataFrame) -> DataFrame:
    """One row ``(transactions, locations)``: rows, repeats included, and distinct stores."""
    return sales.agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                     F.count_distinct("location").cast("bigint").alias("locations"))


def total_sales(sales: DataFrame) -> DataFrame:
    """One row ``total_sales``: revenue over all rows, 0 when there is none."""
    return sales.agg(sum_or_zero("total_cost").alias("total_sales"))


def avg_daily_sales(sales: DataFrame) -> DataFrame:
    """One row ``avg_daily_sales``: mean daily revenue over dates that have rows."""
    return daily_totals(sales).agg(F.avg("total_sales").alias("avg_daily_sales"))


def top_category(sales: DataFrame, categories=None) -> DataFrame:
    """One row ``top_category``: the category with the most units; ties to catalog order."""
    cats = resolve_categories(categories)
    top = arg_max_category([(c.name, sum_or_zero(c.name)) for c in cats])
    return sales.agg(top["name"].alias("top_category"))


def mom_growth(sales: DataFrame) -> DataFrame:
    """One row ``mom_growth``: revenue change between the two latest months with rows."""
    days = daily_totals(sales)
    return days.agg(month_over_month(F.collect_list(F.struct("date", "total_sales")))
                    .alias("mom_growth"))


def first_months(sales: DataFrame, months: int = 6) -> DataFrame:
    """Rows from the earliest sale time to ``months`` calendar months later, inclusive.

    The end keeps the time of day; a day missing from the target month becomes that
    month's last day. Adds ``window_start`` and ``window_end`` columns.
    """
    start = sales.agg(F.min("datum")).scalar()
    end = start + F.make_ym_interval(F.lit(0), F.lit(months))
    return (sales.withColumn("window_start", start).withColumn("window_end", end)
            .where((F.col("datum") >= F.col("window_start"))
                   & (F.col("datum") <= F.col("window_end"))))


def six_month_summary(sales: DataFrame, months: int = 6) -> DataFrame:
    """Headline revenue figures over the first ``months`` months of data."""
    start = sales.agg(F.min("datum")).scalar()
    end = start + F.make_ym_interval(F.lit(0), F.lit(months))
    figures = _figures(first_months(sales, months))
    return figures.select(
        start.alias("window_start"), end.alias("window_end"), "total_sales",
        "avg_daily_sales", "top_category", "mom_growth")


def _overview_sql(source: str, names: list[str], counts: bool) -> str:
    """Headline figures over the relation ``source`` (DuckDB)."""
    head = ""
    if counts:
        head = (f"CAST((SELECT COUNT(*) FROM {source}) AS BIGINT) AS transactions, "
                f"CAST((SELECT COUNT(DISTINCT location) FROM {source}) AS BIGINT) AS locations, "
                "(SELECT MIN(d) FROM daily) AS first_date, (SELECT MAX(d) FROM daily) AS last_date, ")
    top = arg_max_sql("", unpivot_sql(f"SELECT {unit_sums_sql(names)} FROM {source}",
                                      names=names))
    return f""",
daily AS (SELECT CAST(datum AS DATE) AS d, COALESCE(SUM(total_cost), 0) AS s
          FROM {source} GROUP BY 1),
months AS (SELECT strftime(d, '%Y-%m') AS m, SUM(s) AS s,
             row_number() OVER (ORDER BY strftime(d, '%Y-%m') DESC) AS r FROM daily GROUP BY 1)
SELECT {head}
  (SELECT COALESCE(SUM(s), 0) FROM daily) AS total_sales,
  (SELECT AVG(s) FROM daily) AS avg_daily_sales,
  (SELECT category FROM {top}) AS top_category,
  COALESCE((SELECT CASE WHEN p.s > 0 THEN 100.0 * (l.s - p.s) / p.s ELSE 0 END
            FROM months l, months p WHERE l.r = 1 AND p.r = 2), 0.0) AS mom_growth
"""


# Reference SQL: one row of headline figures over the enriched sales rows.
SALES_OVERVIEW_SQL = SALES_CTE + _overview_sql("sales", NAMES, True)

_SUBSET = ["n02be", "anxiolytics", "antihistamines"]
# Reference SQL: headline figures with totals and top category from three categories.
CATEGORY_SUBSET_OVERVIEW_SQL = SALES_CTE + f""", chosen AS (
  SELECT * REPLACE (
    {' + '.join(f'COALESCE({n}, 0)' for n in _SUBSET)} AS total_units,
    {' + '.join(f'{n} * {UNIT_PRICES[n]}' for n in _SUBSET)} AS total_cost) FROM sales)
""".rstrip() + _overview_sql("chosen", _SUBSET, True)

# Reference SQL: headline revenue figures over the first six months from the first sale.
SIX_MONTH_SUMMARY_SQL = SALES_CTE + """, bounds AS (
  SELECT MIN(datum) AS window_start, MIN(datum) + INTERVAL 6 MONTH AS window_end FROM sales),
kept AS (SELECT sales.* FROM sales, bounds
         WHERE datum >= window_start AND datum <= window_end)
""".rstrip() + _overview_sql("kept", NAMES, False).replace(
    "SELECT \n", "SELECT (SELECT window_start FROM bounds) AS window_start, "
    "(SELECT window_end FROM bounds) AS window_end,\n", 1)
