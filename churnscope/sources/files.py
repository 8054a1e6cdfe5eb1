"""File readers and writers: raw CSV dumps, typed CSV, JSON lines, label files.

Writers overwrite the caller's path and let write errors propagate. Readers
always take a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnscope.sources.schemas import TABLE_SCHEMAS
from churnscope.sources.tables import Tables, conform

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """CSV with a header row, no index, overwriting ``path``; plain text unless a ``compression`` is named.

    Quotes are escaped by doubling (as most CSV readers expect) and leading or
    trailing spaces are kept, so padded text survives a round trip.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("compression", compression)
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """UTF-8 JSON, one object per row, null fields kept, overwriting ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).option(
        "encoding", "UTF-8"
    ).option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)


def write_labels(df: DataFrame, key: str, label: str, path: str) -> None:
    """``(key, label)`` pairs as JSON lines; Spark creates the folder."""
    write_json_lines(df.select(key, label), path)


def read_labels(spark: SparkSession, path: str, schema: StructType, fmt: str = "json") -> DataFrame:
    """Reload a label table written by an earlier job."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "parquet":
        return spark.read.parquet(path).select(*schema.fieldNames())
    return reader.json(path)


#: Tables whose free text can hold line breaks.
MULTI_LINE_TABLES = ("order_reviews",)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Headered CSV with declared types, timestamps parsed with a fixed format.

    ``multi_line`` lets quoted free text span lines (review messages carry
    CR/LF); it keeps one file from being split, so such dumps should be written
    as many files. Without it, one large file is read by many tasks.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_raw_dump(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV dump of table ``name``.

    Raw dumps may carry an unnamed leading index column and repeated columns.
    The header is read first (a single line) to learn the physical layout; the
    file is then read with a declared schema in which the index column and
    the second and later copies of a repeated column are typed as text, and
    projected onto the table's declared schema.
    """
    declared = TABLE_SCHEMAS[name]
    header_line = spark.read.text(path).limit(1).collect()
    if not header_line:
        raise ValueError(f"dump {path!r} is empty")
    names = [h.strip().strip('"') for h in header_line[0][0].split(",")]
    types = {f.name: f.dataType for f in declared.fields}
    physical = StructType()
    seen: set[str] = set()
    for i, n in enumerate(names):
        if n in types and n not in seen:
            physical.add(n, types[n], True)
            seen.add(n)
        else:
            physical.add(f"_unused_{i}", "string", True)
    df = read_typed_csv(spark, path, physical, multi_line=name in MULTI_LINE_TABLES)
    return conform(df, name)


def load_raw_dumps(spark: SparkSession, dump_dir: str, names=None) -> Tables:
    """Load the raw CSV dumps ``<dump_dir>/<name>.csv`` as declared tables."""
    names = tuple(names or TABLE_SCHEMAS)
    return Tables(
        **{n: read_raw_dump(spark, f"{dump_dir.rstrip('/')}/{n}.csv", n) for n in names}
    )
