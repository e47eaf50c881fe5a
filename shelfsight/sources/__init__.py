"""Readers for the project's feeds and reference tables."""

from shelfsight.sources.tables import SCHEMAS, read_table, register_views

__all__ = ["SCHEMAS", "read_table", "register_views"]
