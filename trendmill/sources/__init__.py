"""Sources and sinks: catalog tables in Parquet and the CSV exports."""

from trendmill.sources.catalog import read_table
from trendmill.sources.csv import RAW_EXPORT_COLUMNS, read_raw_csv, read_typed_csv, write_csv

__all__ = ["RAW_EXPORT_COLUMNS", "read_raw_csv", "read_table", "read_typed_csv", "write_csv"]
