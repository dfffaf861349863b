"""Readers and writers for crash-record tables."""

from crashlens.sources.tables import conform, read_table, read_tables

__all__ = ["conform", "read_table", "read_tables"]
