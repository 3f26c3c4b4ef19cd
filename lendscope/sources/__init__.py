"""Readers and writers for the credit tables."""

from lendscope.sources.tables import read_table, read_applications

__all__ = ["read_table", "read_applications"]
