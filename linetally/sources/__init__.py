"""Sources and sinks: line scans, raw text sinks, table access and file inventories."""
from linetally.sources.lines import (
    ingest_text,
    read_lf_lines,
    read_lines,
    read_numbered_lines,
    read_output_numbered,
)
from linetally.sources.storage import (
    path_exists,
    qualified,
    refuse_existing,
    refuse_nested,
    shared_root,
    shared_work_dir,
)
from linetally.sources.tables import count_records, number_records, read_table, text_records

__all__ = [
    "count_records",
    "ingest_text",
    "number_records",
    "path_exists",
    "read_lf_lines",
    "read_lines",
    "read_numbered_lines",
    "read_output_numbered",
    "read_table",
    "qualified",
    "refuse_existing",
    "refuse_nested",
    "shared_root",
    "shared_work_dir",
    "text_records",
]
