"""Top-k rankings of cities, places and stores.

Rankings use a distributed partial top-k: every task keeps its best ``k`` groups and
only those reach the final merge, so no step sorts all groups in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.catalog import resolve_categories
from rxlens.functions.expressions import arg_max_category, month_text, sum_or_zero
from rxlens.operators.common import to_long, top_k, total_of, unit_sums
from rxlens.operators.geo import location_profile
from rxlens.session import stored
from rxlens.sources.ingest import SALES_CTE
from rxlens.sqlparts import NAMES, arg_max_sql, total_sql, unit_sums_sql, unpivot_sql


def _ranked(df: DataFrame, value: str, keys: list[str], k: int) -> DataFrame:
    ranked = top_k(df, [F.col(value).desc(), *[F.col(c).asc() for c in keys]], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), *keys, value)


def city_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per city name, same-named cities in different states merged."""
    return (sales.where(F.col("city").isNotNull()).groupBy("city")
            .agg(sum_or_zero("total_cost").alias("total_cost")))


def top_cities_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most revenue; ties to the smaller name."""
    return _ranked(city_revenue(sales), "total_cost", ["city"], k)


def top_cities_by_units(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the most units, from the place profile merged by city name."""
    by_city = (location_profile(sales).groupBy("city")
               .agg(F.sum("total_units").alias("total_units")))
    return _ranked(by_city, "total_units", ["city"], k)


def top_cities_for_category(sales: DataFrame, category: str = "anxiolytics",
                            k: int = 10) -> DataFrame:
    """The ``k`` city names selling the most units of one category."""
    (cat,) = resolve_categories([category])
    by_city = (sales.where(F.col("city").isNotNull()).groupBy("city")
               .agg(sum_or_zero(cat.name).alias("units")))
    return _ranked(by_city, "units", ["city"], k)


def top_places_for_category(sales: DataFrame, category: str = "airway_disease_medications",
                            k: int = 10) -> DataFrame:
    """The ``k`` ``(city, state)`` places selling the most of one category;
    ties to the smaller (state, city)."""
    (cat,) = resolve_categories([category])
    by_place = (sales.where(F.col("city").isNotNull() & F.col("state").isNotNull())
                .groupBy("city", "state").agg(sum_or_zero(cat.name).alias("units")))
    ranked = top_k(by_place, [F.col("units").desc(), F.col("state"), F.col("city")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "city", "state", "units")


def top_city_trends(sales: DataFrame, k: int = 5) -> DataFrame:
    """Monthly revenue of the ``k`` cities with the most revenue.

    The rows are aggregated once, by city and month; winners and months both come from that.
    The ``k`` winners are a bounded list, so the semi-join is a broadcast.
    """
    monthly = stored(sales.where(F.col("city").isNotNull())
                     .groupBy("city", month_text(F.col("datum")).alias("month"))
                     .agg(sum_or_zero("total_cost").alias("total_sales")), "city-months")
    leaders = top_cities_by_revenue(monthly.withColumnRenamed("total_sales", "total_cost"), k)
    return monthly.join(F.broadcast(leaders.select("city")), "city", "left_semi")


def store_profile(sales: DataFrame, categories=None) -> DataFrame:
    """Per store: rows, revenue, units, first and last sale, best-selling category."""
    cats = resolve_categories(categories)
    wide = (sales.where(F.col("location").isNotNull()).groupBy("location")
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                 sum_or_zero("total_cost").alias("total_sales"),
                 sum_or_zero("total_units").alias("total_units"),
                 F.min("datum").alias("first_sale"), F.max("datum").alias("last_sale"),
                 *unit_sums(cats)))
    top = arg_max_category([(c.name, F.col(c.name)) for c in cats])
    return wide.select("location", "transactions", "total_sales", "total_units",
                       "first_sale", "last_sale", top["name"].alias("top_medication"))


def store_category_trends(sales: DataFrame) -> DataFrame:
    """Units and share of every category per store and month, with the store's units overall.

    A month without net units has no shares. The window runs over one row per store and month.
    """
    cats = resolve_categories(None)
    monthly = (sales.where(F.col("location").isNotNull())
               .groupBy("location", month_text(F.col("datum")).alias("month")).agg(*unit_sums(cats))
               .withColumn("month_units", total_of(cats))
               .withColumn("store_units", F.sum("month_units").over(Window.partitionBy("location"))))
    long = to_long(monthly, ["location", "month", "month_units", "store_units"], [(c.name, F.col(c.name)) for c in cats])
    return long.select("location", "month", "category", "units",
                       F.try_divide(F.lit(100.0) * F.col("units"), F.col("month_units")).alias("share_pct"), "store_units")


def distinct_states(sales: DataFrame) -> DataFrame:
    """Distinct non-null state values, compared exactly (``tx`` and ``TX`` differ)."""
    return sales.where(F.col("state").isNotNull()).select("state").distinct()


def _top_sql(select: str, order: str, k: int) -> str:
    return (f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, "
            f"* FROM ({select})) WHERE rank <= {k}")


# Reference SQL: the ten cities with most revenue.
TOP_CITIES_BY_REVENUE_SQL = SALES_CTE + _top_sql(
    "SELECT city, COALESCE(SUM(total_cost), 0) AS total_cost FROM sales WHERE city IS NOT NULL "
    "GROUP BY 1", "total_cost DESC, city", 10)

# Reference SQL: the five cities with most units, places merged by name.
TOP_CITIES_BY_UNITS_SQL = SALES_CTE + _top_sql(
    f"SELECT city, SUM({' + '.join(NAMES)}) AS total_units FROM (SELECT state, city, "
    f"{unit_sums_sql()} FROM sales WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2) "
    "GROUP BY 1", "total_units DESC, city", 5)

# Reference SQL: the ten cities selling the most anxiolytics.
TOP_CITIES_FOR_CATEGORY_SQL = SALES_CTE + _top_sql(
    "SELECT city, COALESCE(SUM(anxiolytics), 0) AS units FROM sales WHERE city IS NOT NULL "
    "GROUP BY 1", "units DESC, city", 10)

# Reference SQL: the ten places selling the most airway disease medications.
TOP_PLACES_FOR_CATEGORY_SQL = SALES_CTE + _top_sql(
    "SELECT city, state, COALESCE(SUM(airway_disease_medications), 0) AS units FROM sales "
    "WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2", "units DESC, state, city", 10)

# Reference SQL: monthly revenue of the five cities with most revenue.
TOP_CITY_TRENDS_SQL = SALES_CTE + f""",
top AS ({_top_sql("SELECT city, COALESCE(SUM(total_cost), 0) AS total_cost FROM sales "
                  "WHERE city IS NOT NULL GROUP BY 1", "total_cost DESC, city", 5)})
SELECT city, strftime(datum, '%Y-%m') AS month, COALESCE(SUM(total_cost), 0) AS total_sales
FROM sales WHERE city IN (SELECT city FROM top) GROUP BY 1, 2"""

# Reference SQL: per-store activity.
STORE_PROFILE_SQL = SALES_CTE + f""",
w AS (SELECT location, CAST(COUNT(*) AS BIGINT) AS transactions,
        COALESCE(SUM(total_cost), 0) AS total_sales, COALESCE(SUM(total_units), 0) AS total_units,
        MIN(datum) AS first_sale, MAX(datum) AS last_sale, {unit_sums_sql()}
      FROM sales WHERE location IS NOT NULL GROUP BY 1)
SELECT w.location, transactions, total_sales, total_units, first_sale, last_sale,
  t.category AS top_medication
FROM w JOIN {arg_max_sql("location", unpivot_sql("SELECT location, " + ", ".join(NAMES) + " FROM w"))} t
USING (location)"""

# Reference SQL: distinct non-null states.
DISTINCT_STATES_SQL = SALES_CTE + "SELECT DISTINCT state FROM sales WHERE state IS NOT NULL"

# Reference SQL: units and shares per store, month and category.
STORE_CATEGORY_TRENDS_SQL = SALES_CTE + f""",
monthly AS (SELECT location, strftime(datum, '%Y-%m') AS month, {unit_sums_sql()}
            FROM sales WHERE location IS NOT NULL GROUP BY ALL),
long AS (SELECT * FROM {unpivot_sql(f"SELECT *, {total_sql()} AS month_units FROM monthly")})
SELECT location, month, category, units, 100.0 * units / nullif(month_units, 0) AS share_pct,
  SUM(units) OVER (PARTITION BY location) AS store_units
FROM long"""
