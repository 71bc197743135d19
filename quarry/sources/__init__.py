"""Readers: Parquet tables, CSV files and folders."""

from quarry.sources.tables import read_table, nan_to_null

__all__ = ["read_table", "nan_to_null"]
