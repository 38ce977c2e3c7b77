"""Reading and writing tables: Parquet tables, CSV copies, delivered pages."""

from civicflow.sources.csv_io import csv_scan, csv_sink, land_raw, matrix_csv_roundtrip
from civicflow.sources.pages import (
    final_attempts,
    page_records,
    parse_pages,
    require_delivered,
    type_raw_records,
)
from civicflow.sources.tables import (
    describe_columns,
    parquet_scan,
    parquet_sink,
    read_table,
    table_replace,
    table_scan,
    work_path,
)

__all__ = [
    "csv_scan",
    "csv_sink",
    "describe_columns",
    "final_attempts",
    "page_records",
    "land_raw",
    "matrix_csv_roundtrip",
    "parquet_scan",
    "parquet_sink",
    "parse_pages",
    "read_table",
    "require_delivered",
    "table_replace",
    "table_scan",
    "type_raw_records",
    "work_path",
]
