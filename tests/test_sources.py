"""Loaders, raw dumps and writers: declared types, early failure, exact round trips."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope.session import check_shared
from churnscope.sources.files import read_raw_dump, read_typed_csv, write_csv, write_json_lines
from churnscope.sources.schemas import TABLE_SCHEMAS
from churnscope.sources.tables import MissingColumnError, conform, load_table


def test_loader_applies_declared_types(spark, small_dir):
    df = load_table(spark, small_dir, "order_lines")
    assert dict(df.dtypes)["price"] == "decimal(12,2)"
    assert dict(df.dtypes)["shipping_limit_date"] == "timestamp_ntz"


def test_missing_declared_column_fails_early(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "buyers.parquet")).drop("customer_state")
    with pytest.raises(MissingColumnError):
        conform(df, "buyers")


def test_csv_round_trip_keeps_types_nulls_and_padding(spark, scratch_dir, small_dir):
    df = load_table(spark, small_dir, "order_reviews")
    # Invented text for the test: quotes, commas, line breaks and padding.
    extra = spark.createDataFrame(
        [("r-x", "o-x", 3, '  "quoted", title ', "line one\r\nline two", None, None)],
        TABLE_SCHEMAS["order_reviews"],
    )
    both = df.unionByName(extra)
    write_csv(both, scratch_dir + "/reviews")
    back = read_typed_csv(spark, scratch_dir + "/reviews", TABLE_SCHEMAS["order_reviews"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, both.collect()), key=str)


def test_raw_dump_drops_index_and_repeated_columns(spark, scratch_dir, small_dir):
    lines = load_table(spark, small_dir, "order_lines")
    dump = lines.select(
        F.monotonically_increasing_id().alias(""), *lines.columns, F.col("price").alias("price")
    )
    write_csv(dump, scratch_dir + "/order_lines.csv")
    back = read_raw_dump(spark, scratch_dir + "/order_lines.csv", "order_lines")
    assert back.columns == lines.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, lines.collect()), key=str)


def test_json_lines_keep_nulls(spark, scratch_dir):
    df = spark.createDataFrame([("a", None), ("b", Decimal("1.50"))], "k string, v decimal(12,2)")
    write_json_lines(df, scratch_dir + "/j")
    text = "".join(
        open(os.path.join(scratch_dir, "j", f), encoding="utf-8").read()
        for f in os.listdir(scratch_dir + "/j")
        if f.endswith(".json")
    )
    assert '"v":null' in text


def test_a_cluster_needs_a_shared_folder():
    check_shared("local[8]", "file:/home/me/spark-warehouse")
    check_shared("yarn", "hdfs://names/warehouse")
    for folder in ("file:/home/me/spark-warehouse", "/home/me/spark-warehouse"):
        with pytest.raises(ValueError):
            check_shared("yarn", folder)
