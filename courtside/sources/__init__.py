"""Readers and writers: declared table schemas, Parquet tables and CSV files."""

from courtside.sources.tables import TABLE_SCHEMAS, read_table, validate_columns

__all__ = ["TABLE_SCHEMAS", "read_table", "validate_columns"]
