"""Readers and writers for the event tables (Parquet by default)."""

from eventide.sources.tables import (
    read_changes,
    read_count_table,
    read_feed,
    read_log,
    read_table,
    register_tables,
    table_path,
)
from eventide.sources.streams import read_feed_stream, read_table_stream

__all__ = [
    "read_changes",
    "read_count_table",
    "read_feed",
    "read_feed_stream",
    "read_log",
    "read_table",
    "read_table_stream",
    "register_tables",
    "table_path",
]
