"""Geography: place and state aggregates, leaders, coordinates and map layers.

Places are ``(state, city)`` pairs compared exactly; rows missing either key are left out.
Dimension tables (state centroids, gazetteer) are joined after aggregation, when one
side has a row per place; Spark broadcasts whichever side its size statistics allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.catalog import DEFAULT_LAT, DEFAULT_LON, resolve_categories
from rxlens.functions.expressions import arg_max_category, round_half_even, sum_or_zero
from rxlens.operators.common import catalog_frame, to_long, total_of, unit_sums
from rxlens.session import stored
from rxlens.sources.ingest import SALES_CTE
from rxlens.sqlparts import (
    CATALOG_ROWS_SQL,
    NAMES,
    arg_max_sql,
    total_sql,
    unit_sums_sql,
    unpivot_sql,
)


def _places(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("state").isNotNull() & F.col("city").isNotNull())


def location_profile(sales: DataFrame, categories=None) -> DataFrame:
    """Revenue, units per category, leading category and revenue per unit of each place."""
    cats = resolve_categories(categories)
    wide = (_places(sales).groupBy("state", "city")
            .agg(sum_or_zero("total_cost").alias("total_cost"), *unit_sums(cats)))
    top = arg_max_category([(c.name, F.col(c.name)) for c in cats])
    return wide.select(
        "state", "city", "total_cost", *[c.name for c in cats],
        total_of(cats).alias("total_units"),
        top["name"].alias("top_medication"), top["value"].alias("top_medication_units")
    ).withColumn("avg_price", F.try_divide(F.col("total_cost"), F.col("total_units")))


def location_category_mix(sales: DataFrame, categories=None) -> DataFrame:
    """Each category's percent of a place's units, one decimal, halves to even."""
    cats = resolve_categories(categories)
    profile = location_profile(sales, [c.name for c in cats])
    values = [(c.name, round_half_even(
        F.try_divide(F.lit(100.0) * F.col(c.name), F.col("total_units")), 1)) for c in cats]
    return to_long(profile, ["state", "city"], values, value_col="pct")


def with_state_position(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the state's map position ``lat``, ``lon``; unknown states get the default point."""
    return _with_centroid(df, centroids)


def _with_centroid(df: DataFrame, centroids: DataFrame) -> DataFrame:
    pos = centroids.select("state", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    return (df.join(pos, "state", "left")
            .withColumn("lat", F.coalesce(F.col("_lat"), F.lit(DEFAULT_LAT)))
            .withColumn("lon", F.coalesce(F.col("_lon"), F.lit(DEFAULT_LON)))
            .drop("_lat", "_lon"))


def _root_over(value: str, divisor: float):
    return F.when(F.col(value) >= 0, F.sqrt(F.col(value)) / F.lit(divisor))


def state_revenue(sales: DataFrame, centroids: DataFrame) -> DataFrame:
    """Revenue per state with marker radius sqrt(revenue) / 100 and its map position.

    States without a centroid (DC, lower-case or unknown codes) sit at the default point.
    """
    totals = (sales.where(F.col("state").isNotNull()).groupBy("state")
              .agg(sum_or_zero("total_cost").alias("total_cost"))
              .withColumn("radius", _root_over("total_cost", 100.0)))
    return _with_centroid(totals, centroids).select("state", "total_cost", "radius", "lat", "lon")


def _top_category(sales: DataFrame, keys: list[str], categories=None) -> DataFrame:
    cats = resolve_categories(categories)
    filtered = sales
    for k in keys:
        filtered = filtered.where(F.col(k).isNotNull())
    wide = filtered.groupBy(*keys).agg(*unit_sums(cats))
    top = arg_max_category([(c.name, F.col(c.name)) for c in cats])
    return wide.select(*keys, top["name"].alias("top_medication"),
                       top["value"].alias("top_medication_units"))


def state_top_category(sales: DataFrame, categories=None) -> DataFrame:
    """Best-selling category by units in each state; ties to catalog order."""
    return _top_category(sales, ["state"], categories)


def city_top_category(sales: DataFrame, categories=None) -> DataFrame:
    """Best-selling category by units in each ``(city, state)`` place."""
    return _top_category(sales, ["city", "state"], categories)


def category_leading_states(sales: DataFrame, categories=None) -> DataFrame:
    """For each category the states where it leads; a category leading nowhere gets one
    row with NULL state and units."""
    leaders = state_top_category(sales, categories).select(
        F.col("top_medication").alias("category"), "state",
        F.col("top_medication_units").alias("units"))
    catalog = catalog_frame(sales.sparkSession, categories).select("category")
    return catalog.join(leaders, "category", "left").select("category", "state", "units")


def distinct_places(sales: DataFrame) -> DataFrame:
    """Distinct ``(state, city)`` pairs that sell, both keys non-null."""
    return _places(sales).select("state", "city").distinct()


def _gazetteer_entries(gazetteer: DataFrame) -> DataFrame:
    # Repeated gazetteer rows are copies of one place.
    return gazetteer.select("state", "city", "lat", "lon").dropDuplicates(["state", "city"])


def geocode_places(sales: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates of every selling place the gazetteer names exactly."""
    return distinct_places(sales).join(_gazetteer_entries(gazetteer), ["state", "city"], "inner")


def unresolved_places(sales: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Selling places the gazetteer cannot resolve, listed for follow-up."""
    return distinct_places(sales).join(
        _gazetteer_entries(gazetteer).select("state", "city"), ["state", "city"], "left_anti")


def sales_heat_points(sales: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Heat-map points: gazetteer position, revenue weight, radius sqrt(weight) / 50."""
    profile = (_places(sales).groupBy("state", "city")
               .agg(sum_or_zero("total_cost").alias("weight")))
    return (profile.join(_gazetteer_entries(gazetteer), ["state", "city"], "inner")
            .select("state", "city", "lat", "lon", "weight",
                    _root_over("weight", 50.0).alias("radius")))


def _place_units(sales: DataFrame, category: str) -> DataFrame:
    (cat,) = resolve_categories([category])
    return _places(sales).groupBy("state", "city").agg(sum_or_zero(cat.name).alias("units"))


def category_volume_tiers(sales: DataFrame, centroids: DataFrame,
                          category: str = "n02be") -> DataFrame:
    """Places selling the category, tiered by units against the best place.

    ratio = units / best; High above 0.8, Medium above 0.5, else Low; radius 10 + 20 x ratio.
    """
    units = _place_units(sales, category)
    best = units.agg(F.max("units")).scalar()
    ratio = F.try_divide(F.col("units"), best)
    tiered = (units.where(F.col("units") > 0)
              .withColumn("ratio", ratio)
              .withColumn("level", F.when(F.col("ratio") > 0.8, "High")
                          .when(F.col("ratio") > 0.5, "Medium").otherwise("Low"))
              .withColumn("radius", F.lit(10.0) + F.lit(20.0) * F.col("ratio")))
    return _with_centroid(tiered, centroids).select(
        "state", "city", "units", "ratio", "level", "radius", "lat", "lon")


def category_state_units(sales: DataFrame, category: str = "n02be") -> DataFrame:
    """One category's units per state, with the largest state value on every row."""
    (cat,) = resolve_categories([category])
    per_state = (sales.where(F.col("state").isNotNull()).groupBy("state")
                 .agg(sum_or_zero(cat.name).alias("units")))
    best = per_state.agg(F.max("units")).scalar()
    return per_state.withColumn("max_units", best)


def category_highlights(sales: DataFrame, category: str = "n02be",
                        peers: list[str] | None = None) -> DataFrame:
    """Best state, best place and share of a peer group for one category, as one row.

    Ties go to the smaller state code, then the smaller (state, city). The rows are aggregated
    once, by place with missing keys kept, and every figure comes from that.
    """
    (cat,) = resolve_categories([category])
    peer_cats = resolve_categories(peers if peers is not None else
                                   ["anti_inflammatory_acetic_acid",
                                    "anti_inflammatory_propionic_acid",
                                    "salicylic_acid_analgesics", "n02be"])
    names = dict.fromkeys([cat.name, *[c.name for c in peer_cats]])
    sales = stored(sales.groupBy("state", "city").agg(*unit_sums(list(names))), "place-units")
    states = (sales.where(F.col("state").isNotNull()).groupBy("state")
              .agg(sum_or_zero(cat.name).alias("units")))
    best_state = states.agg(F.min_by(F.struct("state", "units"),
                                     F.struct(-F.col("units"), F.col("state")))).scalar()
    places = _place_units(sales, cat.name)
    best_place = places.agg(F.min_by(F.struct("state", "city", "units"),
                                     F.struct(-F.col("units"), F.col("state"), F.col("city")))
                            ).scalar()
    overall = sales.agg(sum_or_zero(cat.name).alias("units"), *unit_sums(peer_cats))
    return overall.select(
        best_state["state"].alias("top_state"), best_state["units"].alias("state_units"),
        best_place["city"].alias("top_city"), best_place["state"].alias("top_city_state"),
        best_place["units"].alias("city_units"),
        F.try_divide(F.lit(100.0) * F.col("units"), total_of(peer_cats)).alias("share_pct"))


_PLACES = "sales WHERE state IS NOT NULL AND city IS NOT NULL"
_PLACE_SUMS = (f"SELECT state, city, COALESCE(SUM(total_cost), 0) AS total_cost, {unit_sums_sql()} "
               f"FROM {_PLACES} GROUP BY 1, 2")
_PROFILE_CTE = SALES_CTE + f""",
wide AS ({_PLACE_SUMS}),
top AS {arg_max_sql("state, city", unpivot_sql(
    "SELECT state, city, " + ", ".join(NAMES) + " FROM wide"))}
"""

# Reference SQL: revenue, units, leading category and price per unit of each place.
LOCATION_PROFILE_SQL = _PROFILE_CTE + f"""
SELECT w.state, w.city, w.total_cost, {', '.join('w.' + n for n in NAMES)},
  {total_sql(prefix='w.')} AS total_units, t.category AS top_medication,
  t.units AS top_medication_units,
  w.total_cost / NULLIF({total_sql(prefix='w.')}, 0) AS avg_price
FROM wide w JOIN top t USING (state, city)"""

# Reference SQL: category percent of a place's units, one decimal, halves to even.
LOCATION_CATEGORY_MIX_SQL = SALES_CTE + f"""
SELECT state, city, category,
  round_even(100.0 * units / NULLIF(place_units, 0) * 10, 0) / 10 AS pct
FROM {unpivot_sql(f"SELECT *, {total_sql()} AS place_units FROM ({_PLACE_SUMS})")}"""

_CENTROID = (f"COALESCE(c.lat, {DEFAULT_LAT}) AS lat, COALESCE(c.lon, {DEFAULT_LON}) AS lon")

# Reference SQL: revenue per state with radius and centroid.
STATE_REVENUE_SQL = SALES_CTE + f"""
SELECT s.state, s.total_cost, CASE WHEN s.total_cost >= 0 THEN sqrt(s.total_cost) / 100 END AS radius,
  {_CENTROID}
FROM (SELECT state, COALESCE(SUM(total_cost), 0) AS total_cost FROM sales
      WHERE state IS NOT NULL GROUP BY 1) s
LEFT JOIN state_centroids c ON c.state = s.state"""

_STATE_TOP = arg_max_sql("state", unpivot_sql(
    f"SELECT state, {unit_sums_sql()} FROM sales WHERE state IS NOT NULL GROUP BY 1"))

# Reference SQL: best-selling category per state.
STATE_TOP_CATEGORY_SQL = SALES_CTE + f"""
SELECT state, category AS top_medication, units AS top_medication_units FROM {_STATE_TOP}"""

# Reference SQL: the states each category leads, with a NULL row for categories leading none.
CATEGORY_LEADING_STATES_SQL = SALES_CTE + f"""
SELECT catalog.category, t.state, t.units FROM {CATALOG_ROWS_SQL}
LEFT JOIN {_STATE_TOP} t ON t.category = catalog.category"""

# Reference SQL: best-selling category per (city, state).
CITY_TOP_CATEGORY_SQL = SALES_CTE + f"""
SELECT city, state, category AS top_medication, units AS top_medication_units FROM {arg_max_sql(
    "city, state", unpivot_sql(f"SELECT city, state, {unit_sums_sql()} FROM {_PLACES} GROUP BY 1, 2"))}"""

# Reference SQL: gazetteer coordinates of every selling place.
GEOCODE_PLACES_SQL = SALES_CTE + f"""
SELECT p.state, p.city, g.lat, g.lon FROM (SELECT DISTINCT state, city FROM {_PLACES}) p
JOIN (SELECT DISTINCT state, city, lat, lon FROM gazetteer) g USING (state, city)"""

# Reference SQL: heat-map points of resolvable places.
SALES_HEAT_POINTS_SQL = SALES_CTE + f"""
SELECT p.state, p.city, g.lat, g.lon, p.weight,
  CASE WHEN p.weight >= 0 THEN sqrt(p.weight) / 50 END AS radius
FROM (SELECT state, city, COALESCE(SUM(total_cost), 0) AS weight FROM {_PLACES} GROUP BY 1, 2) p
JOIN (SELECT DISTINCT state, city, lat, lon FROM gazetteer) g USING (state, city)"""

# Reference SQL: n02be volume tiers of places against the best place.
CATEGORY_VOLUME_TIERS_SQL = SALES_CTE + f""",
u AS (SELECT state, city, COALESCE(SUM(n02be), 0) AS units FROM {_PLACES} GROUP BY 1, 2),
r AS (SELECT state, city, units, units / (SELECT MAX(units) FROM u) AS ratio FROM u WHERE units > 0)
SELECT r.state, r.city, r.units, r.ratio,
  CASE WHEN ratio > 0.8 THEN 'High' WHEN ratio > 0.5 THEN 'Medium' ELSE 'Low' END AS level,
  10 + 20 * ratio AS radius, {_CENTROID}
FROM r LEFT JOIN state_centroids c ON c.state = r.state"""

# Reference SQL: n02be units per state with the largest state value.
CATEGORY_STATE_UNITS_SQL = SALES_CTE + """,
u AS (SELECT state, COALESCE(SUM(n02be), 0) AS units FROM sales WHERE state IS NOT NULL GROUP BY 1)
SELECT state, units, (SELECT MAX(units) FROM u) AS max_units FROM u"""

# Reference SQL: best state, best place and peer share for n02be.
CATEGORY_HIGHLIGHTS_SQL = SALES_CTE + f""",
s AS (SELECT state, COALESCE(SUM(n02be), 0) AS units FROM sales WHERE state IS NOT NULL
      GROUP BY 1 ORDER BY units DESC, state LIMIT 1),
p AS (SELECT state, city, COALESCE(SUM(n02be), 0) AS units FROM {_PLACES}
      GROUP BY 1, 2 ORDER BY units DESC, state, city LIMIT 1),
o AS (SELECT COALESCE(SUM(n02be), 0) AS units,
        COALESCE(SUM(anti_inflammatory_acetic_acid), 0) + COALESCE(SUM(anti_inflammatory_propionic_acid), 0)
        + COALESCE(SUM(salicylic_acid_analgesics), 0) + COALESCE(SUM(n02be), 0) AS peers FROM sales)
SELECT (SELECT state FROM s) AS top_state, (SELECT units FROM s) AS state_units,
  (SELECT city FROM p) AS top_city, (SELECT state FROM p) AS top_city_state,
  (SELECT units FROM p) AS city_units, 100.0 * o.units / NULLIF(o.peers, 0) AS share_pct FROM o"""

# Reference SQL: selling places the gazetteer cannot resolve.
UNRESOLVED_PLACES_SQL = SALES_CTE + f"""
SELECT p.state, p.city FROM (SELECT DISTINCT state, city FROM {_PLACES}) p
WHERE NOT EXISTS (SELECT 1 FROM gazetteer g WHERE g.state = p.state AND g.city = p.city)"""
