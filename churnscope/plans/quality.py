"""Data-quality jobs: schema validation, null profiles, duplicate counts and
sparse-column detection for the nine input tables and the order fact.

Each table is profiled with a single aggregate (one scan, partial aggregation
on every executor); only one row of counts per table reaches the driver or the
result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.cleaning import drop_sparse_columns, null_count_expr
from churnscope.operators.stats import duplicate_count, null_profile, union_all
from churnscope.plans.fact import FACT_COLUMNS, order_fact, with_fact_ctes
from churnscope.session import materialized, new_output_dir
from churnscope.sources.schemas import TABLE_SCHEMAS
from churnscope.sources.tables import MissingColumnError, load_fact_tables, table_path


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as stored, with its actual columns and types."""
    return spark.read.parquet(table_path(data_dir, name))


def validate_table(df: DataFrame, name: str) -> DataFrame:
    """Presence, declared type and null count per declared column of one table."""
    declared = TABLE_SCHEMAS[name]
    spark_cols = set(df.columns)
    fields = {f.name: f for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(declared.fields):
        if f.name in spark_cols:
            aggs.append(null_count_expr(fields[f.name], count_nan=False).alias(f"_n{i}"))
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("declared_type"),
                    F.lit(f.name in spark_cols).alias("present"),
                    (F.col(f"_n{i}") if f.name in spark_cols else F.lit(None).cast("bigint")).alias("nulls"),
                )
                for i, f in enumerate(declared.fields)
            ]
        )
    )
    return wide.select(F.col("_rows").alias("rows"), stacked.alias("_c")).select(
        F.lit(name).alias("table_name"),
        "_c.column_name",
        "_c.declared_type",
        "_c.present",
        "rows",
        "_c.nulls",
    )


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declared (table, column) of the nine tables."""
    parts = []
    for name in TABLE_SCHEMAS:
        try:
            df = read_raw(spark, data_dir, name)
        except AnalysisException as err:
            raise MissingColumnError(f"table {name!r} cannot be read: {err}") from err
        parts.append(validate_table(df, name))
    return union_all(parts)


def require_declared_columns(spark: SparkSession, data_dir: str) -> None:
    """Fail early if any declared column of any table is absent."""
    for name, schema in TABLE_SCHEMAS.items():
        actual = set(read_raw(spark, data_dir, name).columns)
        missing = [f.name for f in schema.fields if f.name not in actual]
        if missing:
            raise MissingColumnError(f"table {name!r} lacks declared columns {missing}")


def _profiled_tables(spark: SparkSession, data_dir: str):
    for name in TABLE_SCHEMAS:
        yield name, read_raw(spark, data_dir, name)
    yield "order_fact", order_fact(load_fact_tables(spark, data_dir))


def table_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all([null_profile(df, name) for name, df in _profiled_tables(spark, data_dir)])


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all([duplicate_count(df, name) for name, df in _profiled_tables(spark, data_dir)])


def sparse_column_shares(df: DataFrame, name: str, max_null: float = 0.6) -> DataFrame:
    """Null share per column and whether it exceeds ``max_null``."""
    profile = null_profile(df, name, count_nan=False)
    return profile.select(
        "table_name",
        "column_name",
        "null_share",
        F.coalesce(F.col("null_share") > F.lit(max_null), F.lit(False)).alias("dropped"),
    )


def sparse_columns(spark: SparkSession, data_dir: str, max_null: float = 0.6) -> DataFrame:
    return union_all(
        [sparse_column_shares(read_raw(spark, data_dir, n), n, max_null) for n in TABLE_SCHEMAS]
    )


def write_without_sparse(
    spark: SparkSession, data_dir: str, out_dir: str, max_null: float = 0.6
) -> dict[str, list[str]]:
    """Write each table to ``out_dir/<name>`` without its sparse columns."""
    dropped = {}
    for name in TABLE_SCHEMAS:
        narrowed, gone = drop_sparse_columns(read_raw(spark, data_dir, name), max_null)
        narrowed.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
        dropped[name] = gone
    return dropped


# ---- jobs -----------------------------------------------------------------


def source_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_validation(spark, data_dir)


def table_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_null_profile(spark, data_dir)


def duplicate_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_row_counts(spark, data_dir)


def sparse_columns_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report sparse columns and write every table without them.

    The shares are computed once (one aggregate per table) and materialized;
    the bounded list of dropped columns then drives the narrowed writes.
    """
    shares = materialized(sparse_columns(spark, data_dir))
    dropped: dict[str, list[str]] = {}
    for row in shares.where(F.col("dropped")).select("table_name", "column_name").collect():
        dropped.setdefault(row["table_name"], []).append(row["column_name"])
    target = out_dir or new_output_dir(spark, "sparse_columns")
    for name in TABLE_SCHEMAS:
        narrowed = read_raw(spark, data_dir, name).drop(*dropped.get(name, []))
        narrowed.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")
    return shares


# ---- reference SQL (DuckDB) -----------------------------------------------

def _fact_types() -> dict[str, str]:
    types = {}
    for schema in TABLE_SCHEMAS.values():
        for f in schema.fields:
            types.setdefault(f.name, f.dataType.simpleString())
    return {c: types[c] for c in FACT_COLUMNS}


def _null_expr(col: str, dtype: str) -> str:
    if dtype in ("double", "float"):
        return f"count(*) FILTER (WHERE {col} IS NULL OR isnan({col}))"
    return f"count(*) FILTER (WHERE {col} IS NULL)"


def _profile_sql(table: str, columns: dict[str, str]) -> str:
    aggs = ", ".join(f"{_null_expr(c, t)} AS n_{i}" for i, (c, t) in enumerate(columns.items()))
    rows = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, rows, n_{i} AS nulls FROM a"
        for i, (c, t) in enumerate(columns.items())
    )
    return f"(WITH a AS (SELECT count(*) AS rows, {aggs} FROM {table}) {rows})"


def _table_columns() -> dict[str, dict[str, str]]:
    out = {name: {f.name: f.dataType.simpleString() for f in s.fields} for name, s in TABLE_SCHEMAS.items()}
    out["order_fact"] = _fact_types()
    return out


TABLE_NULL_PROFILE_SQL = with_fact_ctes(
    ", order_fact AS (SELECT * FROM fact)\nSELECT table_name, column_name, data_type, rows, nulls, "
    "CASE WHEN rows > 0 THEN nulls / rows END AS null_share FROM ("
    + " UNION ALL ".join(f"SELECT * FROM {_profile_sql(t, cols)}" for t, cols in _table_columns().items())
    + ") p"
)

SOURCE_VALIDATION_SQL = (
    "SELECT table_name, column_name, data_type AS declared_type, true AS present, rows, nulls FROM ("
    + " UNION ALL ".join(
        f"SELECT * FROM {_profile_sql(t, cols)}" for t, cols in _table_columns().items() if t != "order_fact"
    )
    + ") p"
)

DUPLICATE_ROW_COUNTS_SQL = with_fact_ctes(
    ", order_fact AS (SELECT * FROM fact)\n"
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates"
        for t in list(TABLE_SCHEMAS) + ["order_fact"]
    )
)

SPARSE_COLUMNS_SQL = (
    "SELECT table_name, column_name, CASE WHEN rows > 0 THEN nulls / rows END AS null_share, "
    "coalesce(CASE WHEN rows > 0 THEN nulls / rows END > 0.6, false) AS dropped FROM ("
    + " UNION ALL ".join(
        f"SELECT * FROM {_profile_sql(t, cols)}" for t, cols in _table_columns().items() if t != "order_fact"
    )
    + ") p"
)

