"""Readers for the raw tables and sinks that persist results."""

from tessera.sources.tables import describe_schema, read_table, read_typed

__all__ = ["describe_schema", "read_table", "read_typed"]
