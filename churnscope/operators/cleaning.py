"""Row filters and cleaning steps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def require_key(df: DataFrame, key: str = "customer_unique_id") -> DataFrame:
    """Drop rows without a value in ``key``."""
    return df.where(F.col(key).isNotNull())


def all_present(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def complete_cases(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null in any column of ``subset`` (default: all columns).

    Written as an AND of ``isNotNull`` rather than ``na.drop()`` so that
    Catalyst sees null-rejecting predicates: it turns outer joins below into
    inner joins and pushes the filters into the Parquet scans.
    """
    cols = list(subset) if subset else df.columns
    return df.where(all_present(cols))


def fill_missing(df: DataFrame, col: str, value) -> DataFrame:
    """Give nulls of ``col`` their own value."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def distinct_ignoring(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """One row per value of all columns except ``ignore``.

    Of the rows sharing those values, the one with the smallest ``ignore``
    tuple is kept, nulls last. The choice does not depend on row order.
    """
    rest = [c for c in df.columns if c not in ignore]
    # Sort key: nulls last within each ignored column, then its value.
    key = F.struct(
        *[
            item
            for i, c in enumerate(ignore)
            for item in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))
        ]
    )
    picked = df.groupBy(*rest).agg(F.min(key).alias("_pick"))
    return picked.select(
        *[F.col(c) for c in df.columns if c not in ignore],
        *[F.col(f"_pick.v{i}").alias(c) for i, c in enumerate(ignore)],
    ).select(*df.columns)


def null_count_expr(field: T.StructField, count_nan: bool = True) -> Column:
    """Count of nulls in a column; NaN in floating columns counts as null if ``count_nan``."""
    c = F.col(field.name)
    if count_nan and isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.count_if(c.isNull() | F.isnan(c))
    return F.count_if(c.isNull())


def drop_sparse_columns(df: DataFrame, max_null: float = 0.6) -> tuple[DataFrame, list[str]]:
    """Drop the columns whose null share exceeds ``max_null``.

    One aggregate computes every column's null count; only those counts reach
    the driver. Returns the narrowed DataFrame and the dropped names.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        null_count_expr(f).alias(f"_n{i}") for i, f in enumerate(df.schema.fields)
    ]
    row = df.agg(*aggs).first()
    rows = row["_rows"]
    dropped = []
    if rows:
        for i, f in enumerate(df.schema.fields):
            if row[f"_n{i}"] / rows > max_null:
                dropped.append(f.name)
    return df.drop(*dropped), dropped
