"""Reading warehouse tables and reading/writing stage files."""

from wardflow.sources.files import (
    materialize,
    read_csv,
    read_report,
    write_csv,
    write_parquet,
    write_report,
)
from wardflow.sources.tables import SCHEMAS, WAREHOUSE_TABLES, Warehouse, scan_table, table_path

__all__ = [
    "SCHEMAS",
    "WAREHOUSE_TABLES",
    "Warehouse",
    "materialize",
    "read_csv",
    "read_report",
    "scan_table",
    "table_path",
    "write_csv",
    "write_parquet",
    "write_report",
]
