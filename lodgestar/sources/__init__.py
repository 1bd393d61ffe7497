"""Readers for the raw sources: Parquet tables, headed CSV exports and GeoJSON boundaries."""

from lodgestar.sources.tables import SOURCE_TABLES, Sources, read_sources, read_table

__all__ = ["SOURCE_TABLES", "Sources", "read_sources", "read_table"]
