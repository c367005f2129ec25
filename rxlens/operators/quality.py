"""Data-quality counts for a raw till delivery, made before any report runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORY_NAMES
from rxlens.functions.timeparse import parse_sale_time
from rxlens.sources.ingest import ENRICHED_SALES_SQL


def sales_quality_report(raw: DataFrame, centroids: DataFrame, id_column: str = "sale_id") -> DataFrame:
    """One row per (column, issue) with the number of affected rows, zeros included.

    Issues: missing or unreadable sale times, missing or unknown states (not a centroid
    state, compared exactly), missing city or store, null / NaN / negative units, rows
    repeated in every column, and ids shared by rows that differ.

    Column checks are one aggregate over the scan. Repeats need one shuffle of whole
    rows (to count distinct rows) and conflicting ids a second, smaller one over the
    distinct rows only.
    """
    states = centroids.select(F.col("state").alias("_known")).distinct()
    flagged = raw.join(states, raw["state"] == states["_known"], "left")
    checks = [
        ("datum", "null", F.col("datum").isNull()),
        ("datum", "unparseable", F.col("datum").isNotNull() & parse_sale_time(F.col("datum")).isNull()),
        ("state", "null", F.col("state").isNull()),
        ("state", "unknown", F.col("state").isNotNull() & F.col("_known").isNull()),
        ("city", "null", F.col("city").isNull()),
        ("location", "null", F.col("location").isNull()),
    ]
    for c in CATEGORY_NAMES:
        checks += [(c, "null", F.col(c).isNull()),
                   (c, "nan", F.isnan(F.col(c))),
                   (c, "negative", F.col(c) < 0)]
    counts = flagged.agg(*[F.count_if(cond).alias(f"{col}|{issue}") for col, issue, cond in checks])
    column_issues = counts.select(F.inline(F.array(*[
        F.struct(F.lit(col).alias("column"), F.lit(issue).alias("issue"),
                 F.col(f"`{col}|{issue}`").cast("bigint").alias("rows"))
        for col, issue, _ in checks])))

    distinct_rows = raw.groupBy(*raw.columns).count()
    repeated = distinct_rows.agg(
        (F.coalesce(F.sum("count"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("rows")
    ).select(F.lit("*").alias("column"), F.lit("repeated_row").alias("issue"), "rows")
    conflicting = (distinct_rows.groupBy(id_column).count().where(F.col("count") > 1)
                   .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                   .select(F.lit(id_column).alias("column"), F.lit("conflicting_id").alias("issue"),
                           "rows"))
    return column_issues.unionByName(repeated).unionByName(conflicting)


def _quality_checks_sql() -> str:
    from rxlens.sources.ingest import sale_time_sql

    checks = [
        ("datum", "null", "datum IS NULL"),
        ("datum", "unparseable", f"datum IS NOT NULL AND {sale_time_sql()} IS NULL"),
        ("state", "null", "state IS NULL"),
        ("state", "unknown",
         "state IS NOT NULL AND state NOT IN (SELECT state FROM state_centroids)"),
        ("city", "null", "city IS NULL"),
        ("location", "null", "location IS NULL"),
    ]
    for c in CATEGORY_NAMES:
        checks += [(c, "null", f"{c} IS NULL"), (c, "nan", f"isnan({c})"), (c, "negative", f"{c} < 0")]
    return "\nUNION ALL ".join(
        f"SELECT '{col}' AS \"column\", '{issue}' AS issue, CAST(COUNT(*) FILTER (WHERE {cond}) "
        f"AS BIGINT) AS \"rows\" FROM pharmacy_sales" for col, issue, cond in checks)


# Reference SQL: issue counts of the raw till table.
SALES_QUALITY_REPORT_SQL = _quality_checks_sql() + """
UNION ALL SELECT '*', 'repeated_row',
  CAST((SELECT COUNT(*) FROM pharmacy_sales) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pharmacy_sales)) AS BIGINT)
UNION ALL SELECT 'sale_id', 'conflicting_id', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT sale_id FROM (SELECT DISTINCT * FROM pharmacy_sales) GROUP BY sale_id HAVING COUNT(*) > 1)"""


# Arrival-delay bands: (index, label, upper bound in seconds, exclusive); the last is open.
DELAY_BANDS = (
    (0, "before sale", 0),
    (1, "under 1 day", 86400),
    (2, "1 to 3 days", 3 * 86400),
    (3, "3 to 60 days", 60 * 86400),
    (4, "over 60 days", None),
)


def arrival_delay_report(sales: DataFrame) -> DataFrame:
    """Rows per band of arrival delay (``received_at`` minus the sale time), every band
    listed, with its percent of all rows. Sizes the lateness allowance of the streams."""
    delay = F.timestamp_diff("SECOND", F.col("datum"), F.col("received_at"))
    band = F.lit(DELAY_BANDS[-1][0])
    for index, _, bound in reversed(DELAY_BANDS[:-1]):
        band = F.when(delay < bound, F.lit(index)).otherwise(band)
    counts = sales.agg(*[F.count_if(band == i).cast("bigint").alias(f"b{i}")
                         for i, _, _ in DELAY_BANDS], F.count(F.lit(1)).alias("_all"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("band_index"), F.lit(label).alias("band"),
                 F.col(f"b{i}").alias("rows"),
                 F.try_divide(F.lit(100.0) * F.col(f"b{i}"), F.col("_all")).alias("share_pct"))
        for i, label, _ in DELAY_BANDS])))


def _delay_band_sql() -> str:
    cases = " ".join(f"WHEN d < {bound} THEN {i}" for i, _, bound in DELAY_BANDS[:-1])
    return f"CASE {cases} ELSE {DELAY_BANDS[-1][0]} END"


# Reference SQL: rows per arrival-delay band.
ARRIVAL_DELAY_REPORT_SQL = """WITH sales AS ({enriched}),
bands(band_index, band) AS (VALUES {bands}),
b AS (SELECT {case} AS band_index FROM
      (SELECT date_diff('second', datum, received_at) AS d FROM sales))
SELECT bands.band_index, bands.band, CAST(COUNT(b.band_index) AS BIGINT) AS "rows",
  100.0 * COUNT(b.band_index) / NULLIF((SELECT COUNT(*) FROM sales), 0) AS share_pct
FROM bands LEFT JOIN b ON b.band_index = bands.band_index
GROUP BY bands.band_index, bands.band""".format(
    enriched=ENRICHED_SALES_SQL,
    bands=", ".join(f"({i}, '{label}')" for i, label, _ in DELAY_BANDS),
    case=_delay_band_sql())
