"""Read till exports delivered as CSV files with a header line."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from rxlens.catalog import CATEGORY_NAMES
from rxlens.sources.ingest import REQUIRED_SALES_COLUMNS, SUPPLIED_TOTALS, IngestResult, enrich_sales, load_rows
from rxlens.sources.tables import require_columns

# Text read as a missing value in any column.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

NUMERIC_COLUMNS = (*CATEGORY_NAMES, *SUPPLIED_TOTALS)
# Known columns that are neither text nor amounts.
TYPED_COLUMNS = {"sale_id": "bigint", "export_id": "bigint", "received_at": "timestamp_ntz"}
_WRONG, _SUPPLIED = "__not_numbers", "__supplied_totals"

# A line that is a whole record by itself: plain fields without quotes, and quoted ones that end on it.
_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
_WHOLE_RECORD = rf"^(?!\s+$){_FIELD}(?:,{_FIELD})*+\r?$"


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some record of the files may go on in the next line."""
    return not spark.read.option("lineSep", "\n").text(path).where(~F.col("value").rlike(_WHOLE_RECORD)).isEmpty()


def read_sales_csv(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Till rows from CSV, columns bound by header name; extra columns pass through.

    Every field is read as text, missing-value tokens become NULL, and unit and total
    columns are cast to DOUBLE by name (text that is not a number becomes NULL). The sale
    time stays text for the ingest to parse. Required columns are checked from the
    header before any row is read. Quoted text may hold line breaks, for which each file has to
    be read by one task; files without them are split over tasks. ``multi_line`` tells which
    holds; when it is not given, a first scan, itself split over tasks, finds out.
    """
    def read(multi_line: bool) -> DataFrame:
        return (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
                .option("inferSchema", False).option("enforceSchema", False).csv(path))

    raw = read(multi_line is not False)
    require_columns(raw, REQUIRED_SALES_COLUMNS, f"sales CSV {path}")
    if multi_line is None and not _has_line_breaks(spark, path):
        raw = read(False)

    return raw.select(*[(_number(c) if c in NUMERIC_COLUMNS else _field(c)).alias(c) for c in raw.columns])


def _field(c: str) -> Column:
    """The text of a field as it stands, or NULL for one of the missing-value tokens."""
    return F.when(~F.col(f"`{c}`").isin(list(MISSING_TOKENS)), F.col(f"`{c}`"))


def _number(c: str) -> Column:
    """The number in a field. Spark would also read type suffixes, as in ``1.5d``."""
    return F.when(~_field(c).rlike(r"[\d.][dDfF]\s*$"), _field(c).try_cast("double"))


@dataclass(frozen=True)
class CsvIngestResult:
    """What a CSV load wrote, and how many unit fields held something else than a number."""

    tables: IngestResult
    not_numbers: int


def _header_groups(spark: SparkSession, folder: str) -> list[Row]:
    """Files grouped by header line and by whether a record may go on in the next line; one scan, spread over tasks."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder).select(
        F.col("_metadata.file_path").alias("file"), "value",
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    files = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.max(~F.col("value").rlike(_WHOLE_RECORD)).alias("breaks"))
    return files.groupBy("header", "breaks").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header", "breaks").collect()


def ingest_sales_csv(spark: SparkSession, folder: str, out_dir: str) -> CsvIngestResult:
    """Load all CSV files under a folder, whatever their columns and column order, into one enriched table.

    Columns are bound by name for each header. Total columns that a file has are kept as given, others are computed;
    columns that only some files have are NULL for the rest. Unit fields that are no numbers become NULL and are counted.
    A file without a required column fails the load before any row is written.
    """
    parts, kinds = [], {}
    for group in _header_groups(spark, folder):
        rows = (spark.read.option("header", True).option("escape", '"').option("multiLine", group.breaks).option("inferSchema", False)
                .option("recursiveFileLookup", True).csv([unquote(f) for f in group.files]))
        require_columns(rows, REQUIRED_SALES_COLUMNS, f"sales CSV {group.files[0]}")
        supplied = [c for c in SUPPLIED_TOTALS if c in rows.columns]
        kinds[",".join(supplied)] = supplied
        wrong = [F.when(_field(c).isNotNull() & _number(c).isNull(), 1).otherwise(0) for c in CATEGORY_NAMES]
        typed = {c: _number(c) for c in NUMERIC_COLUMNS} | {c: _field(c).try_cast(t) for c, t in TYPED_COLUMNS.items()}
        parts.append(rows.select(*[typed.get(c, _field(c)).alias(c) for c in rows.columns], sum(wrong[1:], wrong[0]).alias(_WRONG),
                                 F.lit(",".join(supplied)).alias(_SUPPLIED)))
    if not parts:
        raise ValueError(f"no CSV files in {folder}")

    def enrich(rows: DataFrame) -> DataFrame:
        priced = [enrich_sales(rows.where(F.col(_SUPPLIED) == kind).drop(_SUPPLIED, *[c for c in SUPPLIED_TOTALS if c not in supplied]))
                  for kind, supplied in kinds.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), priced)

    seen = Observation()
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    tables = load_rows(raw.observe(seen, F.coalesce(F.sum(_WRONG), F.lit(0)).alias("wrong")).drop(_WRONG), enrich, out_dir)
    spark.range(1).select(F.lit(seen.get["wrong"]).alias("not_numbers")).write.parquet(f"{out_dir.rstrip('/')}/fields")
    return CsvIngestResult(tables, seen.get["wrong"])
