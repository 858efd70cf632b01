"""Readers and writers of the stored tables."""

from closepass.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
