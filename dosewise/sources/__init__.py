"""Readers for the campaign tables: Parquet tables, CSV files and the register text."""

from dosewise.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
