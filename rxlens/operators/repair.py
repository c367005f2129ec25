"""Mend what tills get wrong in a sale: dates typed day first but read month first, and misspelt or missing places.

A date such as 3/4/2023 fits both orders. No sale arrives before it was made, and most arrive
soon after, so the reading nearest before the arrival is taken. A store stands in one
place, so the place that most of its sales name is taken for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORIES, CATEGORY_NAMES
from rxlens.functions.timeparse import read_day_first
from rxlens.session import stored
from rxlens.sources.ingest import DERIVED_COLUMNS, ENRICHED_SALES_SQL, SALE_TIME, enrich_sales

_DAY_FIRST = "__day_first"
REPAIRED_COLUMNS = ("sale_id", SALE_TIME, "state", "city", "location", "store", *CATEGORY_NAMES, "received_at", *DERIVED_COLUMNS,
                    "datum_repaired", "place_repaired")


def store_of(location: str = "location") -> Column:
    """The store a till label names: its first word, NULL for a missing or blank label."""
    return F.nullif(F.substring_index(F.trim(F.col(location)), " ", 1), F.lit(""))


def likely_sale_time(month_first: str, day_first: str, received: str) -> Column:
    """The later of two readings that are not after the arrival; the month-first one if both are."""
    arrived = lambda c: F.when(F.col(c) <= F.col(received), F.col(c))
    return F.coalesce(F.greatest(arrived(month_first), arrived(day_first)), F.col(month_first))


def usual_places(sales: DataFrame) -> DataFrame:
    """``(store, usual)``: the state and city that most sales of a store name, ties to the smaller names.

    Sales are counted by their distinct ids, so a file sent twice carries no more weight.
    """
    named = sales.where("store is not null and state is not null and city is not null")
    ids = ("store", "state", "city", "sale_id")
    return (named.select(*ids).repartition(*ids).distinct().groupBy("store", "state", "city").agg(F.count("sale_id").alias("n")).groupBy("store")
            .agg(F.min(F.struct((-F.col("n")).alias("n"), "state", "city")).alias("usual")))


def repair_sales(raw: DataFrame) -> DataFrame:
    """Enriched sales rows with mended ``datum``, ``state`` and ``city``, one for each readable raw row.

    Adds ``store`` and the flags ``datum_repaired`` and ``place_repaired``. Amounts stay as they are.
    Rows without a store, or whose store never names a whole place, keep their own place.
    """
    sales = enrich_sales(raw.withColumn(_DAY_FIRST, read_day_first(F.col(SALE_TIME)))).withColumn("store", store_of())
    sales = stored(sales, "sales-to-repair")
    mended = likely_sale_time(SALE_TIME, _DAY_FIRST, "received_at")
    known = F.col("usual").isNotNull()
    place = {c: F.when(known, F.col(f"usual.{c}")).otherwise(F.col(c)) for c in ("state", "city")}
    flags = {"datum_repaired": mended != F.col(SALE_TIME),
             "place_repaired": ~(place["state"].eqNullSafe(F.col("state")) & place["city"].eqNullSafe(F.col("city")))}
    new = {SALE_TIME: mended, **place, **flags}
    # One row per store: broadcast, so that neither a busy store's sales nor those without a store meet in one task.
    return sales.join(F.broadcast(usual_places(sales)), "store", "left").select(*[new.get(c, F.col(c)).alias(c) for c in REPAIRED_COLUMNS])


def each_sale_once(repaired: DataFrame) -> DataFrame:
    """Repaired rows without those that only arrived again, and without arrivals and the prices that follow from other columns.

    Nearly all rows differ, so they are dealt out first: a task then compares its own share, not all that it has read.
    """
    follow = {"received_at", "avg_price_per_unit", *(c.cost_column for c in CATEGORIES)}
    own = [c for c in repaired.columns if c not in follow]
    return repaired.select(*own).repartition(*own).distinct()


# Reference SQL: repaired sales rows of ``pharmacy_sales``. Both readings of an ambiguous date come from swapping day and month.
_ENRICHED_WITH_TEXT = ENRICHED_SALES_SQL.replace("SELECT sale_id, _ts AS datum,", "SELECT sale_id, _text, _ts AS datum,").replace(
    "FROM (SELECT sale_id,", "FROM (SELECT sale_id, trim(datum) AS _text,")
REPAIRED_SALES_SQL = f"""
WITH rows AS (SELECT *, NULLIF(split_part(trim(location), ' ', 1), '') AS store,
    CASE WHEN regexp_full_match(_text, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d\\d') AND day(datum) <= 12
           AND CAST(split_part(_text, '/', 1) AS INT) = month(datum)
         THEN make_timestamp(year(datum), day(datum), month(datum), hour(datum), minute(datum), 0) END AS swapped
  FROM ({_ENRICHED_WITH_TEXT})),
places AS (SELECT store, state AS s, city AS c FROM rows WHERE store IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
  GROUP BY store, state, city QUALIFY row_number() OVER (PARTITION BY store ORDER BY count(DISTINCT sale_id) DESC, state, city) = 1),
mended AS (SELECT rows.*, s, c, COALESCE(CASE WHEN swapped <= received_at AND (datum > received_at OR swapped > datum) THEN swapped END, datum) AS t
  FROM rows LEFT JOIN places USING (store))
SELECT sale_id, t AS datum, CASE WHEN s IS NULL THEN state ELSE s END AS state, CASE WHEN s IS NULL THEN city ELSE c END AS city, location, store,
  {", ".join((*CATEGORY_NAMES, "received_at", *DERIVED_COLUMNS))}, t <> datum AS datum_repaired,
  s IS NOT NULL AND (state IS DISTINCT FROM s OR city IS DISTINCT FROM c) AS place_repaired
FROM mended
"""
