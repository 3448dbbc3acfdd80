"""Sources and sinks: declared-schema Parquet tables, delimited dumps, result writers."""

from ratingkit.sources import sinks, tables

__all__ = ["sinks", "tables"]
