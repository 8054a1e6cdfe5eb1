"""Loading the marketplace tables with declared schemas.

Each table is one Parquet dataset ``<dir>/<name>.parquet``. A loader checks
the file's columns against the declared schema and fails early when a declared
column is missing, then projects and casts to the declared types. The result
is a lazy scan: Catalyst prunes columns and pushes filters into the reader.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.schemas import FACT_TABLES, TABLE_SCHEMAS


class MissingColumnError(ValueError):
    """A declared column is absent from an input table."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str, schema=None) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    Raises ``MissingColumnError`` if a declared column is absent. Columns with
    a different physical type are cast to the declared type.
    """
    schema = schema or TABLE_SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks declared columns {missing}")
    actual = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        column = F.col(field.name)
        if actual[field.name] != field.dataType.simpleString():
            column = column.cast(field.dataType)
        cols.append(column.alias(field.name))
    return df.select(cols)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


@dataclass(frozen=True)
class Tables:
    """The named input tables of one data set (lazy DataFrames)."""

    order_headers: DataFrame | None = None
    order_lines: DataFrame | None = None
    order_payments: DataFrame | None = None
    order_reviews: DataFrame | None = None
    buyers: DataFrame | None = None
    products: DataFrame | None = None
    sellers: DataFrame | None = None
    geolocation: DataFrame | None = None
    category_translation: DataFrame | None = None
    #: The fact joined from these tables, where it was written before.
    order_fact: DataFrame | None = None

    def get(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise KeyError(f"table {name!r} was not loaded")
        return df

    def items(self):
        for name in TABLE_SCHEMAS:
            df = getattr(self, name)
            if df is not None:
                yield name, df


def load_tables(spark: SparkSession, data_dir: str, names=None) -> Tables:
    """Load the named tables (default: all nine) from ``data_dir``."""
    names = tuple(names or TABLE_SCHEMAS)
    return Tables(**{name: load_table(spark, data_dir, name) for name in names})


def written_fact_setting(data_dir: str) -> str:
    """The session setting that holds the path of the order fact written from ``data_dir``."""
    return f"churnscope.orderFact.{data_dir.rstrip('/')}"


def load_fact_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Load the eight tables the order fact is built from, and the fact itself if this session shares a written one."""
    written = spark.conf.get(written_fact_setting(data_dir), None)
    return replace(load_tables(spark, data_dir, FACT_TABLES), order_fact=spark.read.parquet(written) if written else None)
