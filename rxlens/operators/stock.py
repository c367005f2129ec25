"""Market shares, regional adjustments and the rule-based stock advice report.

The report for all categories comes from three small aggregates (units per category,
units per state and category, and the edge points of the instant series) joined on
category; the rules are plain column expressions. Reports per state or per store use
the same code with a grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.catalog import resolve_categories
from rxlens.operators.common import catalog_frame, to_long, top_k, total_of, unit_sums
from rxlens.operators.trend import edge_moving_averages, growth_from, momentum_sql, series_time
from rxlens.session import stored
from rxlens.sources.ingest import SALES_CTE
from rxlens.sqlparts import CATALOG_ROWS_SQL, total_sql, unit_sums_sql, unpivot_sql


def trajectory(share: Column, growth: Column) -> Column:
    """Growth trajectory label from market share and growth (both percent)."""
    high = (F.when(growth > 5, "Strong Growth")
            .when(growth > -5, "Stable with High Market Share")
            .otherwise("Slight Volume Adjustment"))
    other = (F.when(growth > 15, "Strong Growth")
             .when(growth > 5, "Moderate Growth")
             .when(growth > -5, "Stable")
             .otherwise("Declining"))
    return F.when(share.isNotNull(), F.when(share > 30, high).otherwise(other))


def stock_action(share: Column, growth: Column) -> tuple[Column, Column]:
    """Action code and suggested percent change (NULL where the rule gives none)."""
    g = growth
    action = F.when(share > 30, F.when(g > 5, "increase_leader")
                    .when(g > -10, "hold_safety_buffer")
                    .otherwise("minor_adjustment")
                    ).otherwise(F.when(g > 15, "increase")
                                .when(g > 5, "increase_gradually")
                                .when(g > -5, F.when(share > 20, "hold_monitor")
                                      .otherwise("hold_spike_buffer"))
                                .when(share > 15, "review_reduce")
                                .otherwise("reduce"))
    change = (F.when(action == "increase_leader", F.least(F.lit(20.0), g))
              .when(action == "increase", F.least(F.lit(30.0), g))
              .when(action == "increase_gradually", F.least(F.lit(15.0), g))
              .when(action == "review_reduce", F.least(F.lit(10.0), -g))
              .when(action == "reduce", F.least(F.lit(15.0), -g)))
    known = share.isNotNull()
    return F.when(known, action), F.when(known, change)


def apply_stock_rules(metrics: DataFrame, share: str = "share_pct",
                      growth: str = "growth_pct") -> DataFrame:
    """Add ``trajectory``, ``action``, ``change_pct`` and ``seasonal_flag`` columns."""
    s, g = F.col(share), F.col(growth)
    action, change = stock_action(s, g)
    return metrics.withColumns({
        "trajectory": trajectory(s, g),
        "action": action,
        "change_pct": change,
        "seasonal_flag": F.abs(g) > 15,
    })


def _shares_from_sums(wide: DataFrame, keys: Sequence[str], cats) -> DataFrame:
    """Long ``(keys..., category, units, share_pct)`` from one row of unit sums per group."""
    keys = list(keys)
    long = to_long(wide.withColumn("_total", total_of(cats)), [*keys, "_total"],
                   [(c.name, F.col(c.name)) for c in cats])
    return long.select(*keys, "category", "units",
                       F.try_divide(F.lit(100.0) * F.col("units"), F.col("_total"))
                       .alias("share_pct"))


def category_shares(sales: DataFrame, keys: Sequence[str] = (), categories=None) -> DataFrame:
    """Units and percent share of each category within each group (NULL on a zero total)."""
    cats = resolve_categories(categories)
    filtered = sales
    for k in keys:
        filtered = filtered.where(F.col(k).isNotNull())
    return _shares_from_sums(filtered.groupBy(*keys).agg(*unit_sums(cats)), keys, cats)


def market_share(sales: DataFrame, categories=None) -> DataFrame:
    """Percent share of all units per category."""
    return category_shares(sales, (), categories).select("category", "share_pct")


def _adjustments_from_state_sums(by_state: DataFrame, cats) -> DataFrame:
    long = to_long(by_state, ["state"], [(c.name, F.col(c.name)) for c in cats])
    per_category = Window.partitionBy("category")
    share = F.try_divide(F.lit(100.0) * F.col("units"), F.sum("units").over(per_category))
    states = F.count(F.lit(1)).over(per_category)
    return long.select("category", "state", "units", share.alias("share_pct"),
                       (share - F.lit(100.0) / states).alias("adjustment"))


def regional_adjustments(sales: DataFrame, categories=None) -> DataFrame:
    """Each state's share of a category against an even split, in percentage points.

    Rows with a NULL state are left out; every state present gets a row per category,
    zero-unit states included.
    """
    cats = resolve_categories(categories)
    by_state = (sales.where(F.col("state").isNotNull()).groupBy("state")
                .agg(*unit_sums(cats)))
    return _adjustments_from_state_sums(by_state, cats)


def ranked_adjustments(sales: DataFrame, categories=None) -> DataFrame:
    """Adjustments per category by absolute size, with an up / down / neutral band."""
    adj = regional_adjustments(sales, categories)
    order = Window.partitionBy("category").orderBy(F.abs(F.col("adjustment")).desc_nulls_last(),
                                                   F.col("state").asc())
    band = (F.when(F.col("adjustment") > 10, "up").when(F.col("adjustment") < -10, "down")
            .otherwise("neutral"))
    return adj.select("category", F.row_number().over(order).cast("int").alias("rank"),
                      "state", "adjustment", band.alias("band"))


def _strongest_states(adjustments: DataFrame) -> DataFrame:
    best = F.min_by(F.struct("state", "share_pct"),
                    F.struct(-F.col("share_pct"), F.col("state")))
    return (adjustments.where(F.col("share_pct").isNotNull()).groupBy("category")
            .agg(best.alias("b")).select("category", F.col("b.state").alias("top_state"),
                                         F.col("b.share_pct").alias("top_share_pct")))


def regional_strength(sales: DataFrame, categories=None) -> DataFrame:
    """The state with the largest share of each category; ties to the smaller code."""
    return _strongest_states(regional_adjustments(sales, categories))


def _momentum_from_points(points: DataFrame, keys: Sequence[str], cats,
                          baseline: str = "early") -> DataFrame:
    figures = edge_moving_averages(points, keys, [c.name for c in cats], baseline=baseline)
    return figures.select(*keys, F.col("series").alias("category"),
                          growth_from(F.col("recent_avg"), F.col("baseline_avg"))
                          .alias("growth_pct"))


def stock_report(sales: DataFrame, categories=None, grain: str = "instant",
                 baseline: str = "early") -> DataFrame:
    """Per category: share, momentum, strongest state and the stock action.

    One scan feeds all three inputs: grouping sets aggregate the units overall, per state
    and per sale instant in a single shuffle. The result is stored, and each part reads its
    own set from there.
    """
    cats = resolve_categories(categories)
    sums = stored(sales.withColumn("datum", series_time(grain))
                  .groupingSets([[], ["state"], ["datum"]], "state", "datum")
                  .agg(F.grouping_id().alias("_set"), *unit_sums(cats)), "stock-sums")
    overall = sums.where(F.col("_set") == 3).select(*[c.name for c in cats])
    by_state = sums.where((F.col("_set") == 1) & F.col("state").isNotNull()).drop("datum", "_set")
    points = sums.where(F.col("_set") == 2).drop("state", "_set")
    return stock_report_of_sums(overall, by_state, points, categories, baseline)


def stock_report_of_sums(overall: DataFrame, by_state: DataFrame, points: DataFrame, categories=None,
                         baseline: str = "early") -> DataFrame:
    """:func:`stock_report` from units summed over all rows, per state (non-null) and per ``datum``."""
    cats = resolve_categories(categories)
    shares = _shares_from_sums(overall, [], cats).select("category", "share_pct")
    growth = _momentum_from_points(points, [], cats, baseline)
    regions = _strongest_states(_adjustments_from_state_sums(by_state, cats))
    metrics = shares.join(growth, "category").join(regions, "category", "left")
    return apply_stock_rules(metrics).select(
        "category", "share_pct", "growth_pct", "trajectory", "top_state", "top_share_pct",
        "action", "change_pct", "seasonal_flag")


def grouped_stock_reports(sales: DataFrame, key: str, categories=None, grain: str = "instant",
                          baseline: str = "early") -> DataFrame:
    """The stock report computed separately inside every value of ``key``.

    Shares use the group's own units and growth the group's own instant series; one scan
    aggregates both levels, and both are read from its stored result.
    """
    cats = resolve_categories(categories)
    sums = stored(sales.where(F.col(key).isNotNull()).withColumn("datum", series_time(grain))
                  .groupingSets([[key], [key, "datum"]], key, "datum")
                  .agg(F.grouping_id().alias("_set"), *unit_sums(cats)), f"stock-sums-{key}")
    per_group = sums.where(F.col("_set") == 1).drop("datum", "_set")
    points = sums.where(F.col("_set") == 0).drop("_set")
    shares = _shares_from_sums(per_group, [key], cats).select(key, "category", "share_pct")
    growth = _momentum_from_points(points, [key], cats, baseline)
    return apply_stock_rules(shares.join(growth, [key, "category"])).select(
        key, "category", "share_pct", "growth_pct", "trajectory", "action", "change_pct",
        "seasonal_flag")


def state_stock_reports(sales: DataFrame, categories=None) -> DataFrame:
    """The stock report for every state (non-null, compared exactly)."""
    return grouped_stock_reports(sales, "state", categories)


def location_stock_reports(sales: DataFrame, categories=None) -> DataFrame:
    """The stock report for every store label (non-null, compared exactly)."""
    return grouped_stock_reports(sales, "location", categories)


def market_leaders(sales: DataFrame, k: int = 3, categories=None) -> DataFrame:
    """The ``k`` largest categories by share, with label and growth trajectory."""
    cats = resolve_categories(categories)
    sums = stored(sales.groupingSets([[], ["datum"]], "datum")
                  .agg(F.grouping_id().alias("_set"), *unit_sums(cats)), "leader-sums")
    overall = sums.where(F.col("_set") == 1).select(*[c.name for c in cats])
    points = sums.where(F.col("_set") == 0).drop("_set")
    return market_leaders_of_sums(overall, points, k, categories)


def market_leaders_of_sums(overall: DataFrame, points: DataFrame, k: int = 3, categories=None) -> DataFrame:
    """:func:`market_leaders` from units summed over all rows and per ``datum``."""
    cats = resolve_categories(categories)
    shares = _shares_from_sums(overall, [], cats).select("category", "share_pct")
    growth = _momentum_from_points(points, [], cats)
    catalog = catalog_frame(overall.sparkSession, categories).select("category", "ord", "label")
    metrics = (shares.join(growth, "category").join(F.broadcast(catalog), "category")
               .withColumn("trajectory", trajectory(F.col("share_pct"), F.col("growth_pct"))))
    ranked = top_k(metrics, [F.col("share_pct").desc_nulls_last(), F.col("ord").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "category", "label",
                         "share_pct", "trajectory")

_TRAJECTORY_SQL = """CASE WHEN share_pct IS NULL THEN NULL WHEN share_pct > 30 THEN
    CASE WHEN growth_pct > 5 THEN 'Strong Growth'
         WHEN growth_pct > -5 THEN 'Stable with High Market Share'
         ELSE 'Slight Volume Adjustment' END
  ELSE CASE WHEN growth_pct > 15 THEN 'Strong Growth' WHEN growth_pct > 5 THEN 'Moderate Growth'
            WHEN growth_pct > -5 THEN 'Stable' ELSE 'Declining' END END"""
_ACTION_SQL = """CASE WHEN share_pct IS NULL THEN NULL WHEN share_pct > 30 THEN
    CASE WHEN growth_pct > 5 THEN 'increase_leader' WHEN growth_pct > -10 THEN 'hold_safety_buffer'
         ELSE 'minor_adjustment' END
  ELSE CASE WHEN growth_pct > 15 THEN 'increase' WHEN growth_pct > 5 THEN 'increase_gradually'
            WHEN growth_pct > -5 THEN CASE WHEN share_pct > 20 THEN 'hold_monitor'
                                           ELSE 'hold_spike_buffer' END
            WHEN share_pct > 15 THEN 'review_reduce' ELSE 'reduce' END END"""
_CHANGE_SQL = """CASE WHEN share_pct IS NULL THEN NULL WHEN share_pct > 30 THEN
    CASE WHEN growth_pct > 5 THEN least(20, growth_pct) END
  ELSE CASE WHEN growth_pct > 15 THEN least(30, growth_pct)
            WHEN growth_pct > 5 THEN least(15, growth_pct)
            WHEN growth_pct > -5 THEN NULL
            WHEN share_pct > 15 THEN least(10, -growth_pct) ELSE least(15, -growth_pct) END END"""
_RULES_SQL = (f"{_TRAJECTORY_SQL} AS trajectory, {_ACTION_SQL} AS action, "
              f"CAST({_CHANGE_SQL} AS DOUBLE) AS change_pct, abs(growth_pct) > 15 AS seasonal_flag")


def _shares_sql(keys: str = "", where: str = "") -> str:
    kc = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return (f"SELECT {kc}category, units, 100.0 * units / NULLIF(total, 0) AS share_pct FROM "
            + unpivot_sql(f"SELECT *, {total_sql()} AS total FROM "
                          f"(SELECT {kc}{unit_sums_sql()} FROM sales {where} {group})"))


_REGIONAL = f"""
SELECT category, state, units, 100.0 * units / NULLIF(SUM(units) OVER (PARTITION BY category), 0)
    AS share_pct,
  100.0 * units / NULLIF(SUM(units) OVER (PARTITION BY category), 0)
    - 100.0 / COUNT(*) OVER (PARTITION BY category) AS adjustment
FROM {unpivot_sql(f"SELECT state, {unit_sums_sql()} FROM sales WHERE state IS NOT NULL GROUP BY 1")}"""

# Reference SQL: state share of each category against an even split.
REGIONAL_ADJUSTMENTS_SQL = SALES_CTE + _REGIONAL

# Reference SQL: adjustments ranked by absolute size, with bands.
RANKED_ADJUSTMENTS_SQL = SALES_CTE + f""", adj AS ({_REGIONAL})
SELECT category, CAST(row_number() OVER (PARTITION BY category
    ORDER BY abs(adjustment) DESC NULLS LAST, state) AS INTEGER) AS rank, state, adjustment,
  CASE WHEN adjustment > 10 THEN 'up' WHEN adjustment < -10 THEN 'down' ELSE 'neutral' END AS band
FROM adj"""


def _report_sql(**momentum: str) -> str:
    return SALES_CTE + momentum_sql(**momentum).rstrip() + f""",
shares AS ({_shares_sql()}),
adj AS ({_REGIONAL}),
best AS (SELECT category, state AS top_state, share_pct AS top_share_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY share_pct DESC, state) AS r
  FROM adj WHERE share_pct IS NOT NULL) WHERE r = 1),
metrics AS (SELECT s.category, s.share_pct, m.growth_pct, b.top_state, b.top_share_pct
            FROM shares s JOIN momentum m USING (category) LEFT JOIN best b USING (category))
SELECT category, share_pct, growth_pct, {_TRAJECTORY_SQL} AS trajectory, top_state, top_share_pct,
  {_ACTION_SQL} AS action, CAST({_CHANGE_SQL} AS DOUBLE) AS change_pct,
  abs(growth_pct) > 15 AS seasonal_flag
FROM metrics"""


# Reference SQL: the per-category stock advice report.
STOCK_REPORT_SQL = _report_sql()

# Reference SQL: the same with momentum over calendar days.
STOCK_REPORT_DAILY_SQL = _report_sql(grain="day")

# Reference SQL: the same against the moving averages just before the recent ones.
STOCK_REPORT_PREVIOUS_SQL = _report_sql(baseline="previous")


def _grouped_report_sql(key: str) -> str:
    where = f"WHERE {key} IS NOT NULL"
    return SALES_CTE + momentum_sql(key, where).rstrip() + f""",
shares AS ({_shares_sql(key, where)}),
metrics AS (SELECT s.{key}, s.category, s.share_pct, m.growth_pct
            FROM shares s JOIN momentum m USING ({key}, category))
SELECT {key}, category, share_pct, growth_pct, {_RULES_SQL} FROM metrics"""


# Reference SQL: the stock report of every state.
STATE_STOCK_REPORTS_SQL = _grouped_report_sql("state")

# Reference SQL: the stock report of every store.
LOCATION_STOCK_REPORTS_SQL = _grouped_report_sql("location")

# Reference SQL: the three largest categories with label and trajectory.
MARKET_LEADERS_SQL = SALES_CTE + momentum_sql().rstrip() + f""",
shares AS ({_shares_sql()}),
metrics AS (SELECT category, s.share_pct, m.growth_pct, ord, label
            FROM shares s JOIN momentum m USING (category) JOIN {CATALOG_ROWS_SQL}
            USING (category))
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY share_pct DESC NULLS LAST, ord) AS INTEGER)
    AS rank, category, label, share_pct, {_TRAJECTORY_SQL} AS trajectory FROM metrics)
WHERE rank <= 3"""
