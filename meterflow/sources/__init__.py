"""Reading the trip source, the zone list and trip revisions; loading the raw table."""

from meterflow.sources.ingest import (
    cycled_source_month,
    ingest_month,
    ingest_revisions_month,
    replace_month,
    source_month,
)
from meterflow.sources.tables import (
    TripTables,
    read_raw_table,
    read_revisions,
    read_source,
    read_zones,
)

__all__ = [
    "TripTables",
    "cycled_source_month",
    "ingest_month",
    "ingest_revisions_month",
    "read_raw_table",
    "read_revisions",
    "read_source",
    "read_zones",
    "replace_month",
    "source_month",
]
