"""Sources and sinks: landed tables, the feed and topic connectors, the snapshot store."""

from editflow.sources.tables import read_table, stream_landed_table, stream_table, table_path

__all__ = ["read_table", "stream_landed_table", "stream_table", "table_path"]
