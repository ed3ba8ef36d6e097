"""Sources and sinks: typed Parquet tables, CSV exports and the versioned table store."""

from lendwise.sources.tables import Library, TableStore, empty_table, load_rows, read_table, table_path

__all__ = ["Library", "TableStore", "empty_table", "load_rows", "read_table", "table_path"]
