"""Months in which the incoming data differ from the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.time import month_start
from churnscope.plans.fact import order_fact, with_fact_ctes
from churnscope.session import materialized
from churnscope.sources.tables import load_fact_tables

TS = "order_purchase_timestamp"
TEXTS = ("order_status", "payment_type", "product_category_name", "customer_city", "customer_state", "seller_city", "seller_state")
NUMBERS = (
    "price",
    "freight_value",
    "payment_value",
    "payment_installments",
    "review_score",
    "product_weight_g",
    "product_photos_qty",
    "product_description_lenght",
)
CELL = ("month", "column_name")


def monthly_values(fact: DataFrame) -> DataFrame:
    """(month, column_name, text, number, rows): how often each value occurs; both values are null for gaps."""
    texts = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number")) for c in TEXTS]
    numbers = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in NUMBERS]
    dated = fact.where(F.col(TS).isNotNull())
    return dated.select(month_start(TS).alias("month"), F.inline(F.array(*texts, *numbers))).groupBy(*CELL, "text", "number").agg(F.count(F.lit(1)).alias("rows"))


def data_drift(fact: DataFrame) -> DataFrame:
    """Per month and column, the share of gaps and the distance of the values from those of the month before.

    The distance lies between 0 and 1: for texts the share of rows that would have to
    change their value (total variation), for numbers the largest gap between both
    cumulative distributions (Kolmogorov-Smirnov). It is null if either month has no value.
    The fact is read once and reduced to counts of values; all else works on these.
    """
    counts = materialized(monthly_values(fact), "monthly_values")
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    cells = counts.groupBy(*CELL).agg(F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(known, F.col("rows"))), F.lit(0)).alias("known"))
    shares = counts.where(known).join(cells.select(*CELL, "known"), list(CELL)).withColumn("share", F.col("rows") / F.col("known"))
    now = shares.select(*CELL, "text", "number", F.col("share").alias("now"), F.lit(0.0).alias("before"))
    before = shares.select(F.add_months("month", 1).alias("month"), "column_name", "text", "number", F.lit(0.0).alias("now"), F.col("share").alias("before"))
    both = now.union(before).groupBy(*CELL, "text", "number").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    # The frame grows by a row at a time, so a month's distinct values needn't fit in memory.
    rising = Window.partitionBy(*CELL).orderBy("number", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("now") - F.col("before")
    distance = F.when(F.max("text").isNull(), F.max(F.abs("running"))).otherwise(F.sum(F.abs(change)) / 2)
    distances = both.withColumn("running", F.sum(change).over(rising)).groupBy(*CELL).agg(
        F.when((F.max("now") > 0) & (F.max("before") > 0), F.least(distance, F.lit(1.0))).alias("distance")
    )
    return cells.join(distances, list(CELL), "left").select(*CELL, ((F.col("rows") - F.col("known")) / F.col("rows")).alias("null_share"), "distance")


def data_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_drift(order_fact(load_fact_tables(spark, data_dir)))


def _column_sql(column: str) -> str:
    value = f"{column}, NULL::DOUBLE" if column in TEXTS else f"NULL::VARCHAR, {column}::DOUBLE"
    return f"SELECT date_trunc('month', {TS})::DATE, '{column}', {value} FROM fact WHERE {TS} IS NOT NULL"


# Reference SQL for data_drift: both distributions are compared at every value of either month.
DATA_DRIFT_SQL = with_fact_ctes(
    f""", v(month, column_name, t, x) AS ({" UNION ALL ".join(_column_sql(c) for c in TEXTS + NUMBERS)}),
c AS (SELECT month, column_name, count(*) AS n, count(t) + count(x) AS known FROM v GROUP BY ALL),
s AS (SELECT month, column_name, t, x, count(*) / any_value(known) AS share
      FROM v JOIN c USING (month, column_name) WHERE t IS NOT NULL OR x IS NOT NULL GROUP BY ALL),
k AS (SELECT *, sum(share) OVER (PARTITION BY month, column_name ORDER BY x) AS upto FROM s WHERE x IS NOT NULL),
p AS (SELECT a.month, a.column_name, a.known, b.known AS known_before FROM c a JOIN c b
      ON a.column_name = b.column_name AND a.month = b.month + INTERVAL 1 MONTH WHERE a.known > 0 AND b.known > 0),
g AS (SELECT DISTINCT p.month, p.column_name, x FROM p JOIN k ON k.column_name = p.column_name AND (k.month = p.month OR k.month + INTERVAL 1 MONTH = p.month)),
n AS (SELECT g.month, g.column_name, max(abs(coalesce(a.upto, 0) - coalesce(b.upto, 0))) AS distance
      FROM g ASOF LEFT JOIN k a ON a.column_name = g.column_name AND a.month = g.month AND g.x >= a.x
      ASOF LEFT JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM k) b ON b.column_name = g.column_name AND b.month = g.month AND g.x >= b.x
      GROUP BY ALL),
w AS (SELECT p.month, p.column_name, 1 - sum(least(a.share, coalesce(b.share, 0))) AS distance
      FROM p LEFT JOIN s a ON a.month = p.month AND a.column_name = p.column_name
      LEFT JOIN s b ON b.month + INTERVAL 1 MONTH = p.month AND b.column_name = p.column_name AND b.t = a.t
      WHERE a.t IS NOT NULL GROUP BY ALL)
SELECT c.month, c.column_name, (n - known) / n AS null_share, d.distance
FROM c LEFT JOIN (FROM n UNION ALL FROM w) d USING (month, column_name)"""
)
