"""Demand per week: how much stock covers it in a store, and where a state bought unusually much.

Both take repaired sales rows (:func:`rxlens.operators.repair.repair_sales`) and aggregate them to one row
per store and date, or per state and week, before anything else happens. What follows grows with
the calendar, not with the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORY_NAMES
from rxlens.functions.expressions import season
from rxlens.operators.common import to_long, unit_sums
from rxlens.operators.repair import REPAIRED_SALES_SQL, each_sale_once
from rxlens.session import stored

#: Weeks that show what part of a category's sales a state usually has.
WEEKS_BEFORE = 52


def reorder_levels(repaired: DataFrame, days: int = 7, percent: int = 95) -> DataFrame:
    """Per ``store``, ``season`` and ``category`` the stock that covers the demand of ``days`` days in ``percent`` % of all cases.

    Every run of so many dates between a store's first and last sale is a case, dates without sales included, and
    belongs to the season it starts in. Returned units are subtracted; ``level`` is never below 0.
    """
    if days < 1 or not 1 <= percent <= 100:
        raise ValueError("days must be at least 1, percent 1 to 100")
    sold = stored(each_sale_once(repaired.where("store is not null")).groupBy("store", F.to_date("datum").alias("date")).agg(*unit_sums()),
                  "store-dates")
    dates = (sold.groupBy("store").agg(F.min("date").alias("first"), F.max("date").alias("last"))
             .select("store", "last", F.explode(F.sequence("first", "last")).alias("date")))
    ahead = Window.partitionBy("store").orderBy("date").rowsBetween(0, days - 1)
    periods = (dates.join(sold, ["store", "date"], "left")
               .select("store", "date", "last", *[F.coalesce(F.sum(c).over(ahead), F.lit(0.0)).alias(c) for c in CATEGORY_NAMES])
               .where(F.date_add("date", days - 1) <= F.col("last")))
    # A list holds one number per date, so its length is bounded by the calendar.
    lists = periods.groupBy("store", season(F.col("date")).alias("season")).agg(
        F.count(F.lit(1)).alias("periods"), *[F.sort_array(F.collect_list(c)).alias(c) for c in CATEGORY_NAMES])
    rank = F.expr(f"cast(({percent} * periods + 99) div 100 as int)")
    return (to_long(lists, ["store", "season", "periods"], [(c, F.col(c)) for c in CATEGORY_NAMES], value_col="demands")
            .select("store", "season", "category", "periods",
                    (F.aggregate("demands", F.lit(0.0), lambda a, x: a + x) / F.col("periods")).alias("mean_demand"),
                    F.greatest(F.element_at("demands", rank), F.lit(0.0)).alias("level")))


def regional_demand_alerts(repaired: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Weeks in which a state bought unusually much of a category, with all other weeks for comparison.

    One row per state, category and week, from the first week that has 52 others before it. ``sales`` counts the
    sales with any units of the category, so a bulk order counts once. ``expected`` deals out the week's sales of all states by
    their parts in the 52 weeks before: a season that all states share raises no alert. ``score`` is about
    normally distributed for counts that vary by chance, at any size of a state.
    """
    sales = each_sale_once(repaired.where("state is not null"))
    counts = stored(sales.groupBy("state", F.date_trunc("week", "datum").cast("date").alias("week"))
                    .agg(*[F.count(F.when(F.col(c) > 0, 1)).alias(c) for c in CATEGORY_NAMES]), "state-weeks")
    span = counts.agg(F.min("week").alias("first"), F.max("week").alias("last")).first()
    first, last = (F.lit(d).cast("date") for d in span)
    weeks = counts.select("state").distinct().select("state", F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("week"))
    series = to_long(weeks.join(counts, ["state", "week"], "left"), ["state", "week"],
                     [(c, F.coalesce(c, F.lit(0))) for c in CATEGORY_NAMES], value_col="sales")
    before = Window.partitionBy("state", "category").orderBy("week").rowsBetween(-WEEKS_BEFORE, -1)
    everywhere = Window.partitionBy("category", "week")
    score = 2 * (F.sqrt(F.col("sales") + 0.375) - F.sqrt(F.col("expected") + 0.375))
    return (series.withColumn("usual", F.sum("sales").over(before)).where(F.col("week") >= F.date_add(first, 7 * WEEKS_BEFORE))
            .withColumn("expected", F.coalesce(F.try_divide(F.sum("sales").over(everywhere) * F.col("usual"), F.sum("usual").over(everywhere)), F.lit(0.0)))
            .select("state", "category", "week", "sales", "expected", score.alias("score"), (score > threshold).alias("alert")))


_ONCE = f"SELECT DISTINCT * EXCLUDE (received_at) FROM ({REPAIRED_SALES_SQL})"

# Reference SQL: weekly sales per state against its part in the 52 weeks before, by joins on week ranges.
REGIONAL_DEMAND_ALERTS_SQL = f"""
WITH sold AS (SELECT state, category, CAST(date_trunc('week', datum) AS DATE) AS week, units > 0 AS hit
  FROM (UNPIVOT ({_ONCE}) ON {", ".join(CATEGORY_NAMES)} INTO NAME category VALUE units) WHERE state IS NOT NULL),
span AS (SELECT CAST(min(date_trunc('week', datum)) AS DATE) AS lo, CAST(max(date_trunc('week', datum)) AS DATE) AS hi
  FROM ({REPAIRED_SALES_SQL}) WHERE state IS NOT NULL),
weeks AS (SELECT CAST(unnest(generate_series(lo + 364, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM span),
states AS (SELECT DISTINCT state FROM ({REPAIRED_SALES_SQL}) WHERE state IS NOT NULL),
counts AS (SELECT state, category, week, count(*) AS n FROM sold WHERE hit GROUP BY ALL),
cells AS (SELECT state, category, week FROM states, weeks, (SELECT unnest({list(CATEGORY_NAMES)}) AS category)),
figures AS (SELECT c.state, c.category, c.week, COALESCE(sum(n) FILTER (k.week = c.week), 0) AS sales, COALESCE(sum(n) FILTER (k.week < c.week), 0) AS usual
  FROM cells c LEFT JOIN counts k ON k.state = c.state AND k.category = c.category AND k.week BETWEEN c.week - 364 AND c.week GROUP BY ALL),
shared AS (SELECT category, week, sum(sales) AS all_sales, sum(usual) AS all_usual FROM figures GROUP BY ALL),
expected AS (SELECT state, category, week, CAST(sales AS BIGINT) AS sales, COALESCE(CAST(all_sales * usual AS DOUBLE) / NULLIF(all_usual, 0), 0) AS expected
  FROM figures JOIN shared USING (category, week))
SELECT *, 2 * (sqrt(sales + 0.375) - sqrt(expected + 0.375)) AS score, 2 * (sqrt(sales + 0.375) - sqrt(expected + 0.375)) > 3 AS alert FROM expected
"""
