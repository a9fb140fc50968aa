"""Sources and sinks: raw feeds, lineage stamping and layered table storage."""

from finlake.sources.lakehouse import (
    LINEAGE_COLUMNS,
    Lakehouse,
    lakehouse_folder,
    lakehouse_of,
    shared_folder,
    stamp_lineage,
)
from finlake.sources.tables import read_catalog_sources, read_sources, scan_table, source_path

__all__ = [
    "LINEAGE_COLUMNS",
    "Lakehouse",
    "lakehouse_folder",
    "lakehouse_of",
    "read_catalog_sources",
    "read_sources",
    "scan_table",
    "shared_folder",
    "source_path",
    "stamp_lineage",
]
