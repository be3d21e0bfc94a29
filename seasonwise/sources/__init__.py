"""Sources and sinks: Parquet tables, delimited text, JDBC databases, the session catalog."""

from seasonwise.sources.catalog import create_table_as, drop_views, register_views, sql_over_views
from seasonwise.sources.storage import checkpoint_dir, work_dir
from seasonwise.sources.tables import SALES_TABLES, read_table, table_path

__all__ = [
    "SALES_TABLES",
    "checkpoint_dir",
    "create_table_as",
    "drop_views",
    "read_table",
    "register_views",
    "sql_over_views",
    "table_path",
    "work_dir",
]
