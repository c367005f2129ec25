"""Reading, cleaning, pricing and writing sales and symptom tables."""

from rxlens.sources.ingest import (
    ArchivedLayout,
    IngestResult,
    enrich_archived_sales,
    enrich_sales,
    ingest_archived_sales,
    ingest_sales,
    split_readable,
)
from rxlens.sources.tables import read_table, require_columns

__all__ = [
    "ArchivedLayout",
    "IngestResult",
    "enrich_archived_sales",
    "enrich_sales",
    "ingest_archived_sales",
    "ingest_sales",
    "read_table",
    "require_columns",
    "split_readable",
]
