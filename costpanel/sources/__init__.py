"""Sources and sinks: declared-schema table readers, raw yearly CSV readers, stage writers."""

from costpanel.sources.csv_files import read_csv, write_csv
from costpanel.sources.raw_files import published_tables, read_raw_cells, read_raw_report_index
from costpanel.sources.sinks import write_parquet
from costpanel.sources.tables import (
    CELL_SCHEMA,
    FIELD_MAP_SCHEMA,
    REPORT_INDEX_SCHEMA,
    read_cells,
    read_field_map,
    read_report_index,
    read_table,
)

__all__ = [
    "CELL_SCHEMA",
    "FIELD_MAP_SCHEMA",
    "REPORT_INDEX_SCHEMA",
    "published_tables",
    "read_cells",
    "read_csv",
    "read_field_map",
    "read_raw_cells",
    "read_raw_report_index",
    "read_report_index",
    "read_table",
    "write_csv",
    "write_parquet",
]
