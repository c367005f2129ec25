"""Turn raw till rows into the enriched sales table.

Parsing and pricing run row by row right after the scan (projections and one generator
that drops unreadable rows), so enrichment needs no shuffle. Rows whose sale time cannot
be read are set aside, raw, in a quarantine table instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORIES, Category, resolve_categories
from rxlens.functions.expressions import nan_to_null, season
from rxlens.functions.timeparse import parse_sale_time
from rxlens.session import remove_own
from rxlens.sources.tables import require_columns

SALE_TIME = "datum"
PLACE_COLUMNS = ("state", "city", "location")
SUPPLIED_TOTALS = ("total_units", "calculated_cost", "total_cost")
DERIVED_COLUMNS = tuple(c.cost_column for c in CATEGORIES) + SUPPLIED_TOTALS + (
    "avg_price_per_unit",)
REQUIRED_SALES_COLUMNS = (SALE_TIME, *PLACE_COLUMNS, *(c.name for c in CATEGORIES))

_PARSED = "__sale_time"


def with_sale_time(raw: DataFrame) -> DataFrame:
    """Raw rows with their parsed sale time in a further column, for :func:`readable_rows` and
    :func:`unreadable_rows` to use instead of parsing each on their own."""
    return raw if _PARSED in raw.columns else raw.withColumn(_PARSED, parse_sale_time(F.col(SALE_TIME)))


def readable_rows(raw: DataFrame) -> DataFrame:
    """Rows whose sale time parses, with ``datum`` replaced in place by the TIMESTAMP_NTZ.

    The parse runs once per row in a generated projection; a generator then yields the
    row when the time parsed and nothing otherwise (``explode`` of a NULL array), so no
    filter evaluates the parse a second time.
    """
    require_columns(raw, [SALE_TIME], "sales input")
    staged = with_sale_time(raw)
    keep = F.explode(F.when(F.col(_PARSED).isNotNull(), F.array(F.col(_PARSED))))
    return staged.select(*[keep.alias(c) if c == SALE_TIME else F.col(f"`{c}`")
                           for c in raw.columns if c != _PARSED])


def unreadable_rows(raw: DataFrame) -> DataFrame:
    """The untouched raw rows whose sale time is missing or unreadable, with a ``reason``
    column (``datum_missing`` or ``datum_unreadable``)."""
    require_columns(raw, [SALE_TIME], "sales input")
    return (with_sale_time(raw).where(F.col(_PARSED).isNull()).drop(_PARSED)
            .withColumn("reason", F.when(F.col(SALE_TIME).isNull(), "datum_missing")
                        .otherwise("datum_unreadable")))


def split_readable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readable rows (parsed ``datum``) and unreadable raw rows (with a ``reason``)."""
    return readable_rows(raw), unreadable_rows(raw)


def _price_columns(df: DataFrame, cats: tuple[Category, ...]) -> dict[str, Column]:
    """Cost, total and price expressions.

    Supplied total columns are kept as given, unless only some categories are wanted: they
    cover all categories.
    """
    units = [F.col(c.name) for c in cats]
    costs = {c.cost_column: F.col(c.name) * F.lit(c.unit_price) for c in cats}
    out: dict[str, Column] = dict(costs)
    present = set(df.columns) if len(cats) == len(resolve_categories(None)) else set()
    # Units skip nulls; a cost is NULL as soon as one category's cost is NULL.
    total_units = sum((F.coalesce(u, F.lit(0.0)) for u in units[1:]),
                      F.coalesce(units[0], F.lit(0.0)))
    calculated = sum(list(costs.values())[1:], list(costs.values())[0])
    out["total_units"] = F.col("total_units") if "total_units" in present else total_units
    out["calculated_cost"] = (F.col("calculated_cost") if "calculated_cost" in present
                              else calculated)
    out["total_cost"] = (F.col("total_cost") if "total_cost" in present
                         else out["calculated_cost"])
    out["avg_price_per_unit"] = F.coalesce(
        F.try_divide(out["total_cost"], out["total_units"]), F.lit(0.0))
    return out


def _clean_units(df: DataFrame, cats: tuple[Category, ...]) -> DataFrame:
    return df.withColumns({c.name: nan_to_null(F.col(c.name).cast("double")) for c in cats})


def row_total_units(df: DataFrame, categories=None) -> DataFrame:
    """Add ``total_units`` (units summed, missing skipped) unless the column is supplied."""
    cats = resolve_categories(categories)
    return df.withColumn("total_units", _price_columns(df, cats)["total_units"])


def row_category_costs(df: DataFrame, categories=None) -> DataFrame:
    """Add ``<category>_cost = units x list price`` for each category."""
    cats = resolve_categories(categories)
    return df.withColumns({c.cost_column: F.col(c.name) * F.lit(c.unit_price) for c in cats})


def row_total_cost(df: DataFrame, categories=None) -> DataFrame:
    """Add ``calculated_cost`` and ``total_cost`` unless supplied; missing when any cost is."""
    cols = _price_columns(df, resolve_categories(categories))
    return df.withColumns({"calculated_cost": cols["calculated_cost"],
                           "total_cost": cols["total_cost"]})


def row_avg_price(df: DataFrame) -> DataFrame:
    """Add ``avg_price_per_unit = total_cost / total_units``, 0 when undefined."""
    return df.withColumn("avg_price_per_unit", F.coalesce(
        F.try_divide(F.col("total_cost"), F.col("total_units")), F.lit(0.0)))


def tag_season(df: DataFrame) -> DataFrame:
    """Add ``season`` from the sale month: Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer,
    Sep-Nov Fall."""
    return df.withColumn("season", season(F.col(SALE_TIME)))


def enrich_sales(raw: DataFrame, categories=None) -> DataFrame:
    """Enriched sales rows: parsed ``datum``, NaN units as NULL, costs, totals and price.

    Unreadable rows are left out (see :func:`split_readable`). Input columns keep their
    order and the derived columns follow. With ``categories`` only the chosen categories
    feed the costs and totals; the other unit columns pass through unpriced.
    """
    cats = resolve_categories(categories)
    require_columns(raw, REQUIRED_SALES_COLUMNS, "sales input")
    return with_prices(_clean_units(readable_rows(raw), CATEGORIES), cats)


def with_prices(clean: DataFrame, categories=None) -> DataFrame:
    """Rows with parsed sale times and clean units, followed by their costs, totals and price."""
    derived = _price_columns(clean, resolve_categories(categories))
    kept = [F.col(f"`{c}`") for c in clean.columns if c not in derived]
    return clean.select(*kept, *[e.alias(n) for n, e in derived.items()])


@dataclass(frozen=True)
class ArchivedLayout:
    """Column roles of an archived till export."""

    id_column: str = "export_id"
    trailing: tuple[str, ...] = ("till_note", "source_file")


def enrich_archived_sales(raw: DataFrame, layout: ArchivedLayout = ArchivedLayout()) -> DataFrame:
    """Archived exports in the enriched layout, columns bound by name.

    Supplied ``total_units``, ``calculated_cost`` and ``total_cost`` are kept exactly as
    given, NULLs included; only missing columns are derived.
    """
    require_columns(raw, (layout.id_column, *REQUIRED_SALES_COLUMNS), "archived sales input")
    clean = _clean_units(readable_rows(raw), CATEGORIES)
    derived = _price_columns(clean, CATEGORIES)
    head = [layout.id_column, SALE_TIME, "state", "city", "location",
            *(c.name for c in CATEGORIES)]
    extras = [c for c in clean.columns if c not in head and c not in derived]
    trailing = [c for c in layout.trailing if c in extras]
    middle = [c for c in extras if c not in trailing]
    def quoted(names):
        return [F.col(f"`{c}`") for c in names]

    return clean.select(*quoted(head), *quoted(middle),
                        *[e.alias(n) for n, e in derived.items()], *quoted(trailing))


@dataclass(frozen=True)
class IngestResult:
    """Where an ingest run wrote its tables, and how many rows went where."""

    enriched_path: str
    quarantine_path: str
    read_rows: int
    written_rows: int
    quarantined_rows: int


MONTH_PARTITION = "sale_month"


def write_enriched(enriched: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Store enriched rows partitioned by sale month (``sale_month=yyyy-MM`` folders).

    Rows are dealt to tasks by month, in shares of even size: files stay few and large, a busy month is
    split over several tasks, and readers filtering on dates skip whole folders. Files are sorted by sale time.
    """
    dealt = [num_partitions] if num_partitions else []
    write_months(enriched.withColumn(MONTH_PARTITION, sale_month()).hint("rebalance", *dealt, MONTH_PARTITION), path)


def sale_month() -> Column:
    """The month of the sale time, ``yyyy-MM``."""
    return F.date_format(SALE_TIME, "yyyy-MM")


def write_months(dealt: DataFrame, path: str) -> None:
    """Store rows that are already dealt to tasks by their ``sale_month``."""
    (dealt.sortWithinPartitions(MONTH_PARTITION, SALE_TIME)
     .write.mode("errorifexists").partitionBy(MONTH_PARTITION).parquet(path))


def read_enriched(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read an enriched table written by :func:`write_enriched`, optionally limited to sale
    dates from ``start`` to ``end`` (inclusive); the month folders outside are skipped."""
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where((F.col(MONTH_PARTITION) >= F.date_format(F.lit(str(start)).cast("date"), "yyyy-MM"))
                      & (F.col(SALE_TIME) >= F.lit(str(start)).cast("date").cast("timestamp_ntz")))
    if end is not None:
        df = df.where((F.col(MONTH_PARTITION) <= F.date_format(F.lit(str(end)).cast("date"), "yyyy-MM"))
                      & (F.col(SALE_TIME) < F.date_add(F.lit(str(end)).cast("date"), 1)
                         .cast("timestamp_ntz")))
    return df.drop(MONTH_PARTITION)


def stage_rows(raw: DataFrame, out_dir: str) -> tuple[DataFrame, IngestResult]:
    """Write ``raw`` with its parsed sale times to a table ``parsed`` under ``out_dir``, and the unreadable rows to a quarantine table.

    The input is read and its sale times are parsed once; the rows are counted on the way. Returns the parsed rows and the result of the run.
    """
    spark, root = raw.sparkSession, out_dir.rstrip("/")
    counts = Observation()
    (with_sale_time(raw).observe(counts, F.count(F.lit(1)).alias("read"), F.count(_PARSED).alias("written"))
     .write.mode("errorifexists").parquet(f"{root}/parsed"))
    parsed = spark.read.parquet(f"{root}/parsed")
    result = IngestResult(f"{root}/enriched", f"{root}/quarantine", counts.get["read"], counts.get["written"],
                          counts.get["read"] - counts.get["written"])
    unreadable_rows(parsed).write.mode("errorifexists").parquet(result.quarantine_path)
    return parsed, result


def record_run(spark: SparkSession, result: IngestResult, out_dir: str) -> None:
    """Write the counts of a run to its one-row table ``run``. It comes last: a run without it broke off."""
    spark.range(1).select(*[F.lit(v).alias(k) for k, v in asdict(result).items()], F.current_timestamp().alias("finished_at")).write.parquet(
        f"{out_dir.rstrip('/')}/run")


def load_rows(raw: DataFrame, enrich: Callable[[DataFrame], DataFrame], out_dir: str) -> IngestResult:
    """Write the enriched rows and the unreadable ones of ``raw`` to tables under ``out_dir``."""
    parsed, result = stage_rows(raw, out_dir)
    write_enriched(enrich(parsed), result.enriched_path)
    remove_own(raw.sparkSession, f"{out_dir.rstrip('/')}/parsed")
    record_run(raw.sparkSession, result, out_dir)
    return result


def ingest_sales(spark: SparkSession, raw: DataFrame, out_dir: str,
                 categories=None) -> IngestResult:
    """Parse and price raw till rows, write the enriched and quarantine tables, count both.

    Required columns are checked by name before any row is read.
    """
    require_columns(raw, REQUIRED_SALES_COLUMNS, "sales input")
    return load_rows(raw, lambda rows: enrich_sales(rows, categories), out_dir)


def ingest_archived_sales(spark: SparkSession, raw: DataFrame, out_dir: str,
                          layout: ArchivedLayout = ArchivedLayout()) -> IngestResult:
    """Archived-export version of :func:`ingest_sales`; supplied totals are kept as given."""
    require_columns(raw, (layout.id_column, *REQUIRED_SALES_COLUMNS), "archived sales input")
    return load_rows(raw, lambda rows: enrich_archived_sales(rows, layout), out_dir)


def _sql_units(name: str) -> str:
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"


def _sql_part(i: int, kind: str = "BIGINT") -> str:
    return f"TRY_CAST(_p[{i}] AS {kind})"


def _sql_instant(y: int, m: int, d: int, h: int, mi: int, s: int | None) -> str:
    sec = f"COALESCE({_sql_part(s, 'DOUBLE')}, 0)" if s else "0"
    return (f"CASE WHEN {_sql_part(y)} >= 1 THEN try(make_timestamp({_sql_part(y)}, "
            f"{_sql_part(m)}, {_sql_part(d)}, COALESCE({_sql_part(h)}, 0), "
            f"COALESCE({_sql_part(mi)}, 0), {sec})) END")


def sale_time_sql(text: str = "datum") -> str:
    """DuckDB expression reading a sale time text the way :func:`parse_sale_time` does."""
    return f"""(SELECT COALESCE(
      CASE WHEN regexp_full_match(_t, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}(?:[ T](?:[01]?\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
        THEN {_sql_instant(1, 2, 3, 4, 5, 6)} END,
      CASE WHEN regexp_full_match(_t, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}(?: (?:[01]?\\d|2[0-3]):[0-5]\\d(?::[0-5]\\d)?)?')
        THEN {_sql_instant(3, 1, 2, 4, 5, 6)} END,
      CASE WHEN regexp_full_match(_t, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} (?:[01]?\\d|2[0-3]):[0-5]\\d')
        THEN {_sql_instant(3, 2, 1, 4, 5, None)} END)
    FROM (SELECT trim({text}) AS _t, string_split_regex(trim({text}), '[-/: T]') AS _p))"""


_UNITS = ", ".join(c.name for c in CATEGORIES)
_COSTS = ", ".join(f"{c.name} * {c.unit_price} AS {c.cost_column}" for c in CATEGORIES)
_UNIT_TOTAL = " + ".join(f"COALESCE({c.name}, 0)" for c in CATEGORIES)
_COST_TOTAL = " + ".join(f"{c.name} * {c.unit_price}" for c in CATEGORIES)
_CLEAN_UNITS = ", ".join(_sql_units(c.name) for c in CATEGORIES)

# Reference SQL (DuckDB) for the enriched sales rows of ``pharmacy_sales``: the same
# forms, quarantine rule and pricing as :func:`enrich_sales`, written independently.
ENRICHED_SALES_SQL = f"""
SELECT sale_id, _ts AS datum, state, city, location, {_UNITS}, received_at, {_COSTS},
  {_UNIT_TOTAL} AS total_units, {_COST_TOTAL} AS calculated_cost, {_COST_TOTAL} AS total_cost,
  COALESCE(({_COST_TOTAL}) / NULLIF({_UNIT_TOTAL}, 0), 0) AS avg_price_per_unit
FROM (SELECT sale_id, state, city, location, received_at, {_CLEAN_UNITS},
        {sale_time_sql()} AS _ts FROM pharmacy_sales)
WHERE _ts IS NOT NULL
"""

# Prefix that names the enriched rows ``sales`` for the reference SQL of every report.
SALES_CTE = f"WITH sales AS ({ENRICHED_SALES_SQL})\n"

# Reference SQL: archived exports in the enriched layout, supplied totals kept as given.
ENRICHED_ARCHIVED_SALES_SQL = f"""
SELECT export_id, _ts AS datum, state, city, location, {_UNITS}, {_COSTS},
  total_units, calculated_cost, total_cost,
  COALESCE(total_cost / NULLIF(total_units, 0), 0) AS avg_price_per_unit, till_note, source_file
FROM (SELECT export_id, state, city, location, total_units, calculated_cost, total_cost,
        till_note, source_file, {_CLEAN_UNITS}, {sale_time_sql()} AS _ts FROM archived_sales)
WHERE _ts IS NOT NULL
"""
