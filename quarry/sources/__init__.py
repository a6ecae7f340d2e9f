"""Scans: Parquet tables, text lines, CSV files, text folders."""

from quarry.sources.tables import read_table, require_columns, schema_rows, table_path
from quarry.sources.files import (
    read_csv_declared,
    read_csv_header,
    read_csv_inferred,
    read_lines,
    skip_header_lines,
)

__all__ = [
    "read_table",
    "require_columns",
    "schema_rows",
    "table_path",
    "read_csv_declared",
    "read_csv_header",
    "read_csv_inferred",
    "read_lines",
    "skip_header_lines",
]
