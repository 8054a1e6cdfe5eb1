"""Different customers reached in any period, from daily summaries that can be added up.

Customers come back, so daily counts can't be summed. Each day, state and category gets
a HyperLogLog sketch of its customers instead: sketches merge, and the merged one
estimates the customers of the whole period without reading the orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.time import month_end
from churnscope.operators.stats import with_global
from churnscope.plans.fact import clean_order_fact, with_fact_ctes
from churnscope.session import new_output_dir
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"

#: 2^14 registers: a standard error of 0.8%, in at most 16 KB a sketch. Small counts are almost exact and take a few bytes.
SKETCH_BITS = 14

#: Calendar months that each count looks back, its own month included.
PERIODS = (1, 3, 12)


def daily_reach(fact: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(day, customer_state, category, customers): a sketch of the persons with a purchase."""
    return fact.groupBy(
        F.to_date("order_purchase_timestamp").alias("day"), "customer_state", F.col("product_category_name_english").alias("category")
    ).agg(F.hll_sketch_agg(KEY, F.lit(sketch_bits)).alias("customers"))


def reach_between(daily: DataFrame, start: str, end: str, by=()) -> DataFrame:
    """Different customers from ``start`` to ``end`` (both included), overall or for each value of ``by``."""
    days = daily.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return days.groupBy(*by).agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("customers"))


def customer_reach(daily: DataFrame, periods=PERIODS) -> DataFrame:
    """Different customers at every month end in the last ``periods`` months, for each state and category.

    Null in customer_state or category stands for all of them together.
    """
    months = daily.groupBy(month_end("day").alias("month"), "customer_state", "category").agg(F.hll_union_agg("customers").alias("customers"))
    later = with_global(months, daily.agg(month_end(F.max("day")).alias("final"))).select(
        "month", "final", "customer_state", "category", "customers", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age")
    )
    later = later.withColumn("month_end", F.last_day(F.add_months("month", F.col("age")))).where("month_end <= final")
    counts = [
        F.expr(f"coalesce(hll_sketch_estimate(hll_union_agg(customers) FILTER (WHERE age < {n})), 0)").alias(f"customers_{n}m") for n in periods
    ]
    keys = [F.col(c) for c in ("month_end", "customer_state", "category")]
    month, state, category = keys
    return later.groupingSets([keys, [month, state], [month, category], [month]], *keys).agg(*counts)


def customer_reach_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily summaries, then count from these alone."""
    path = out_dir or new_output_dir(spark, "daily_reach")
    daily_reach(clean_order_fact(load_fact_tables(spark, data_dir))).write.mode("overwrite").parquet(path)
    return customer_reach(spark.read.parquet(path))


# Reference SQL for customer_reach: exact counts, which the estimates come close to.
CUSTOMER_REACH_SQL = with_fact_ctes(
    """, p AS (SELECT DISTINCT customer_unique_id AS u, date_trunc('month', order_purchase_timestamp)::DATE AS m, customer_state, product_category_name_english AS category FROM clean_fact),
a AS (SELECT *, unnest(range(12)) AS age FROM p),
e AS (SELECT *, last_day((m + to_months(age::INT))::DATE) AS month_end FROM a)
SELECT month_end, customer_state, category, count(DISTINCT u) FILTER (age < 1) AS customers_1m,
       count(DISTINCT u) FILTER (age < 3) AS customers_3m, count(DISTINCT u) AS customers_12m
FROM e WHERE month_end <= (SELECT last_day(max(m)) FROM p)
GROUP BY month_end, GROUPING SETS ((customer_state, category), (customer_state), (category), ())"""
)
