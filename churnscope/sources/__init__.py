"""Declared schemas, table loaders, file readers and writers."""

from churnscope.sources.schemas import FACT_TABLES, TABLE_SCHEMAS
from churnscope.sources.tables import (
    MissingColumnError,
    Tables,
    conform,
    load_fact_tables,
    load_table,
    load_tables,
)

__all__ = [
    "FACT_TABLES",
    "TABLE_SCHEMAS",
    "MissingColumnError",
    "Tables",
    "conform",
    "load_fact_tables",
    "load_table",
    "load_tables",
]
