"""Typed scans of the relational extracts, the migration case files and the event feed, and sinks."""

from docshape.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
