"""Readers and writers: typed table scans, literal rows, raw exports and report sinks."""

from bizlens.sources.tables import SCHEMAS, read_table, read_tables, table_path
from bizlens.sources.files import committed_path, input_version, load_rows, read_by_header, read_raw_export, write_report

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_tables",
    "table_path",
    "load_rows",
    "read_by_header",
    "read_raw_export",
    "write_report",
    "input_version",
    "committed_path",
]
