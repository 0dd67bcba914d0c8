"""Readers and writers: input tables, PO workbooks, partitioned outputs."""

from billrun.sources.tables import (
    SCHEMAS,
    Tables,
    read_csv_table,
    read_table,
    table_path,
    write_csv_table,
)

__all__ = ["SCHEMAS", "Tables", "read_csv_table", "read_table", "table_path", "write_csv_table"]
