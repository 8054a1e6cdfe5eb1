"""Monthly cohorts and retention, overall and per customer state.

A person's cohort is the month of their first purchase in the clean fact; a
row's age is the number of calendar months from the cohort month to its own
purchase month. The fact is first reduced to distinct (person, month) or
(person, state, month) rows - a few dozen per person at most - so the windows
over a person and the counts below never see a person's full history.

The cohort month is global per person, while the state is each row's own, so a
person who moves counts in several states; a state's retention is relative to
its lowest observed age and may exceed 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.time import month_offset, month_start
from churnscope.operators.stats import with_global
from churnscope.plans.fact import clean_order_fact, with_fact_ctes
from churnscope.session import materialized
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"
TS = "order_purchase_timestamp"


def assign_cohorts(fact: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (person, *by, order_month) with ``cohort_month`` and ``cohort_index``."""
    months = fact.select(KEY, *by, month_start(TS).alias("order_month")).distinct()
    person = Window.partitionBy(KEY)
    return months.withColumn("cohort_month", F.min("order_month").over(person)).withColumn(
        "cohort_index", month_offset("cohort_month", "order_month")
    )


def cohort_counts(fact: DataFrame) -> DataFrame:
    """Distinct persons per (cohort_month, cohort_index); empty cells absent."""
    return (
        assign_cohorts(fact)
        .groupBy("cohort_month", "cohort_index")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Customers divided by the cohort's size at age 0."""
    cohort = Window.partitionBy("cohort_month")
    base = F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).over(cohort)
    return counts.withColumn("retention", F.col("customers") / base)


def cohort_value(fact: DataFrame) -> DataFrame:
    """The cohort matrix, one row per cohort with a list element for each month of age.

    ``customers`` and ``retention`` are null at ages without purchases.
    ``value_per_customer`` is what the cohort had paid up to that age, each payment
    counted once, over its customers at age 0; null after the last purchase month.
    """
    payment = [KEY, month_start(TS).alias("order_month"), "order_id", "payment_sequential", "payment_value"]
    paid = materialized(
        fact.select(*payment).distinct().groupBy(KEY, "order_month").agg(F.sum("payment_value").alias("paid")), "paid_by_month"
    )
    first = F.min("order_month").over(Window.partitionBy(KEY))
    cells = (
        paid.withColumn("cohort_month", first)
        .groupBy("cohort_month", month_offset("cohort_month", "order_month").alias("age"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("paid").cast("decimal(38,2)").alias("paid"))
    )
    # From here on there is one row per cohort with at most one cell per month.
    rows = cells.groupBy("cohort_month").agg(F.collect_list(F.struct("age", "customers", "paid")).alias("cells"))
    oldest = cells.agg(F.max("age").alias("_oldest"))
    last = paid.agg(F.max("order_month").alias("_last"))
    rows = with_global(with_global(rows, oldest), last).withColumn("ages", F.sequence(F.lit(0), "_oldest"))

    def at(age):
        return F.get(F.filter("cells", lambda c: c.age == age), 0).customers

    def paid_until(age):
        until = F.filter("cells", lambda c: c.age <= age)
        return F.aggregate(until, F.lit(0).cast("decimal(38,2)"), lambda total, c: (total + c.paid).cast("decimal(38,2)"))

    return rows.select(
        "cohort_month",
        F.transform("ages", at).alias("customers"),
        F.transform("ages", lambda age: at(age) / at(F.lit(0))).alias("retention"),
        F.transform(
            "ages",
            lambda age: F.when(
                age <= month_offset("cohort_month", "_last"), paid_until(age).cast("double") / at(F.lit(0))
            ),
        ).alias("value_per_customer"),
    )


def regional_cohort_counts(fact: DataFrame, region: str = "customer_state", min_ages: int = 2) -> DataFrame:
    """Cohort counts per region, for regions with at least ``min_ages`` ages."""
    cells = (
        assign_cohorts(fact, (region,))
        .groupBy(region, "cohort_month", "cohort_index")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    ages = F.size(F.collect_set("cohort_index").over(Window.partitionBy(region)))
    return cells.withColumn("_ages", ages).where(F.col("_ages") >= min_ages).drop("_ages")


def regional_cohort_retention(counts: DataFrame, region: str = "customer_state") -> DataFrame:
    """Customers divided by the count at the region's lowest age (null if absent)."""
    base_index = F.min("cohort_index").over(Window.partitionBy(region))
    with_base = counts.withColumn("_base", base_index)
    cell = Window.partitionBy(region, "cohort_month")
    base = F.max(F.when(F.col("cohort_index") == F.col("_base"), F.col("customers"))).over(cell)
    return with_base.withColumn("retention", F.col("customers") / base).drop("_base")


def _clean(spark, data_dir):
    return clean_order_fact(load_fact_tables(spark, data_dir))


def cohort_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_counts(_clean(spark, data_dir))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(cohort_counts(_clean(spark, data_dir)))


def cohort_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_value(_clean(spark, data_dir))


def regional_cohort_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_cohort_counts(_clean(spark, data_dir))


def regional_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_cohort_retention(regional_cohort_counts(_clean(spark, data_dir)))


_COHORT_CTES = """, pm AS (SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp)::DATE AS m
            FROM clean_fact),
first AS (SELECT customer_unique_id, min(m) AS cohort_month FROM pm GROUP BY 1),
counts AS (
  SELECT cohort_month,
         CAST(12 * (year(m) - year(cohort_month)) + month(m) - month(cohort_month) AS INTEGER) AS cohort_index,
         count(*) AS customers
  FROM pm JOIN first USING (customer_unique_id) GROUP BY 1, 2)
"""

_REGIONAL_CTES = """, psm AS (SELECT DISTINCT customer_unique_id, customer_state,
                   date_trunc('month', order_purchase_timestamp)::DATE AS m FROM clean_fact),
first AS (SELECT customer_unique_id, min(m) AS cohort_month FROM psm GROUP BY 1),
cells AS (
  SELECT customer_state, cohort_month,
         CAST(12 * (year(m) - year(cohort_month)) + month(m) - month(cohort_month) AS INTEGER) AS cohort_index,
         count(DISTINCT customer_unique_id) AS customers
  FROM psm JOIN first USING (customer_unique_id) GROUP BY 1, 2, 3),
rc AS (
  SELECT * FROM cells WHERE customer_state IN (
    SELECT customer_state FROM cells GROUP BY 1 HAVING count(DISTINCT cohort_index) >= 2))
"""

# Reference SQL for cohort_counts.
COHORT_COUNTS_SQL = with_fact_ctes(_COHORT_CTES + "SELECT cohort_month, cohort_index, customers FROM counts")

# Reference SQL for cohort_retention.
COHORT_RETENTION_SQL = with_fact_ctes(
    _COHORT_CTES
    + """SELECT c.cohort_month, c.cohort_index, c.customers, c.customers / b.customers AS retention
FROM counts c JOIN counts b ON b.cohort_month = c.cohort_month AND b.cohort_index = 0"""
)

# Reference SQL for regional_cohort_counts.
REGIONAL_COHORT_COUNTS_SQL = with_fact_ctes(
    _REGIONAL_CTES + "SELECT customer_state, cohort_month, cohort_index, customers FROM rc"
)

# Reference SQL for regional_cohort_retention.
REGIONAL_COHORT_RETENTION_SQL = with_fact_ctes(
    _REGIONAL_CTES
    + """, base AS (SELECT customer_state, min(cohort_index) AS bi FROM rc GROUP BY 1)
SELECT r.customer_state, r.cohort_month, r.cohort_index, r.customers,
       r.customers / b2.customers AS retention
FROM rc r JOIN base USING (customer_state)
LEFT JOIN rc b2 ON b2.customer_state = r.customer_state AND b2.cohort_month = r.cohort_month
              AND b2.cohort_index = base.bi"""
)

# Reference SQL for cohort_value.
COHORT_VALUE_SQL = with_fact_ctes(
    _COHORT_CTES
    + """, pay AS (SELECT cohort_month, date_trunc('month', order_purchase_timestamp)::DATE AS m, payment_value
         FROM (SELECT DISTINCT customer_unique_id, order_purchase_timestamp, order_id, payment_sequential, payment_value
               FROM clean_fact) JOIN first USING (customer_unique_id)),
grid AS (SELECT cohort_month, CAST(age AS INTEGER) AS age, cohort_month + to_months(CAST(age AS INTEGER)) AS m
         FROM (SELECT DISTINCT cohort_month FROM counts), range((SELECT max(cohort_index) + 1 FROM counts)) r(age)),
filled AS (
  SELECT grid.cohort_month, age, c.customers, b.customers AS base,
         CASE WHEN grid.m <= (SELECT max(m) FROM pm)
              THEN (SELECT sum(payment_value) FROM pay WHERE pay.cohort_month = grid.cohort_month AND pay.m <= grid.m) END AS paid
  FROM grid LEFT JOIN counts c ON c.cohort_month = grid.cohort_month AND c.cohort_index = age
  JOIN counts b ON b.cohort_month = grid.cohort_month AND b.cohort_index = 0)
SELECT cohort_month, list(customers ORDER BY age) AS customers, list(customers / base ORDER BY age) AS retention,
       list(CAST(paid AS DOUBLE) / base ORDER BY age) AS value_per_customer
FROM filled GROUP BY cohort_month"""
)
