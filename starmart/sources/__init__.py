"""Raw table schemas, readers and writers."""

from starmart.sources.raw import (
    RAW_SCHEMAS,
    RAW_TABLES,
    read_raw,
)
from starmart.sources.tables import read_table, write_table

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "read_raw", "read_table", "write_table"]
