"""Monthly demand forecasts for many stores at once, most of which sell little of a category in a month.

A store's own months are too few and too uneven to show a season. Its level is therefore its mean over the last
year, and season and growth come from all stores together:

    forecast = level of the store x season of the calendar month x growth since the middle of that year

The same rule, applied to sales that end before the last months, gives a trial forecast to set beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORY_NAMES
from rxlens.operators.common import to_long, unit_sums
from rxlens.session import stored

YEAR = 12
#: Growth from one year to the next is held between these factors.
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0


def month_factors(totals: dict[int, float], origin: int, horizon: int) -> dict[int, float]:
    """Season times growth for each month after ``origin``, from the units of all stores per month number.

    Months after ``origin`` are not looked at. With less than a year of sales all factors are 1.
    """
    known = {m: max(0.0, totals.get(m, 0.0)) for m in range(min(totals, default=origin + 1), origin + 1)}
    year = lambda back: sum(known.get(origin - back * YEAR - k, 0.0) for k in range(YEAR))
    whole_years = len(known) // YEAR
    seen = [year(k) for k in range(whole_years)]
    if not seen or min(seen) <= 0:
        return {origin + k: 1.0 for k in range(1, horizon + 1)}
    growth = min(MOST_GROWTH, max(LEAST_GROWTH, seen[0] / seen[1])) if whole_years > 1 else 1.0
    factors = {}
    for step in range(1, horizon + 1):
        # The month's share of each whole year, against an even twelfth; each year has it (12 - step) months before its end.
        shares = [known.get(origin + step - (k + 1) * YEAR, 0.0) * YEAR / total for k, total in enumerate(seen)]
        # Within a growing year, a late month is high by growth alone.
        own_growth = growth ** ((step - (YEAR + 1) / 2) / YEAR)
        factors[origin + step] = sum(shares) / len(shares) / own_growth * growth ** ((step + (YEAR - 1) / 2) / YEAR)
    return factors


def demand_forecast(sales: DataFrame, horizon: int = 6) -> DataFrame:
    """Units per ``location``, ``category`` and ``month`` (``yyyy-MM``): the last ``horizon`` months with a trial forecast, and the next ones.

    The trial uses only sales dated before its months. ``actual`` is 0 in months without sales, and NULL
    after the latest month. Rows without a location are left out.
    """
    if not 1 <= horizon <= YEAR:
        raise ValueError("the horizon is 1 to 12 months")
    number = F.year("datum") * YEAR + F.month("datum") - 1
    monthly = stored(sales.where("location is not null").groupBy("location", number.alias("number")).agg(*unit_sums()), "store-months")
    # One row per calendar month.
    totals = monthly.groupBy("number").agg(*unit_sums()).collect()
    last = max((r.number for r in totals), default=0)
    origins = (last - horizon, last)
    factors = [(origin, name, month, factor) for origin in origins for name in CATEGORY_NAMES
               for month, factor in month_factors({r.number: r[name] for r in totals}, origin, horizon).items()]
    factors = sales.sparkSession.createDataFrame(factors, "origin int, category string, number int, factor double")

    levels = monthly.groupBy("location").agg(*[
        F.coalesce(F.sum(F.when(F.col("number").between(o - YEAR + 1, o), F.col(c))), F.lit(0.0)).alias(f"{c}_{o}")
        for o in origins for c in CATEGORY_NAMES])
    series = levels.select("location", F.inline(F.array(*[
        F.struct(F.lit(o).alias("origin"), F.lit(c).alias("category"), (F.greatest(F.col(f"{c}_{o}"), F.lit(0.0)) / YEAR).alias("level"))
        for o in origins for c in CATEGORY_NAMES])))
    actual = to_long(monthly.where(F.col("number") > last - horizon), ["location", "number"], [(c, F.col(c)) for c in CATEGORY_NAMES])
    # Twelve factors for each category: a bounded broadcast.
    rows = series.join(F.broadcast(factors), ["origin", "category"]).join(actual, ["location", "category", "number"], "left")
    first = F.make_date((F.col("number") / YEAR).cast("int"), F.col("number") % YEAR + 1, F.lit(1))
    return rows.select("location", "category", F.date_format(first, "yyyy-MM").alias("month"),
                       F.when(F.col("number") <= last, F.coalesce("units", F.lit(0.0))).alias("actual"),
                       (F.col("level") * F.col("factor")).alias("forecast"))
