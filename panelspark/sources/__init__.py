"""Readers with explicit schemas, text parsing and table/model stores."""

from panelspark.sources.tables import SCHEMAS, read_table, table_path
from panelspark.sources.store import load_model, read_delimited, save_model, write_table

__all__ = ["SCHEMAS", "read_table", "table_path", "load_model", "read_delimited",
           "save_model", "write_table"]
