"""When customers come back: buying episodes, time until the next order, and a forecast of returns."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.time import MICROS_PER_DAY, elapsed_days
from churnscope.operators.stats import union_all, with_global
from churnscope.plans.fact import clean_order_fact, with_fact_ctes
from churnscope.session import materialized
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"
TS = "order_purchase_timestamp"

#: Days without an order after which the next one starts a new episode.
EPISODE_GAP_DAYS = 30

#: Each split's forecast date and the end of the three months it looks ahead.
SPLITS = {"train": ("2018-04-01", "2018-07-01"), "test": ("2018-07-01", "2018-10-01")}


def customer_orders(fact: DataFrame) -> DataFrame:
    """(person, order_id, purchase time), each order once."""
    return fact.select(KEY, "order_id", TS).distinct()


def purchase_episodes(fact: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """One row per person and run of orders that are less than ``gap_days`` apart from one to the next.

    Session windows merge within each task before the shuffle, so a person with very
    many orders sends few rows.
    """
    payments = fact.select("order_id", "payment_sequential", "payment_value").dropDuplicates(["order_id", "payment_sequential"])
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    # A session window also takes in an event exactly at its end.
    gap = f"{gap_days * MICROS_PER_DAY - 1} microseconds"
    episodes = (
        customer_orders(fact)
        .join(paid, "order_id")
        .groupBy(KEY, F.session_window(TS, gap))
        .agg(F.min(TS).alias("started"), F.max(TS).alias("ended"), F.count(F.lit(1)).alias("orders"), F.sum("paid").cast(T.DecimalType(22, 2)).alias("paid"))
    )
    person = Window.partitionBy(KEY).orderBy("started")
    return episodes.select(
        KEY,
        F.row_number().over(person).alias("episode"),
        "started",
        "ended",
        "orders",
        "paid",
        elapsed_days(F.lag("ended").over(person), F.col("started")).alias("days_away"),
    )


def time_to_return(fact: DataFrame) -> DataFrame:
    """Kaplan-Meier curves: the share of customers still away after so many days, after their first, second and later orders.

    A customer who hasn't come back counts as away until the latest purchase of all, and
    no longer: leaving such waits out, or counting them as final, would bend the curve.
    """
    orders = materialized(customer_orders(fact), "customer_orders")
    person = Window.partitionBy(KEY).orderBy(TS, "order_id")
    waits = orders.select(TS, F.least(F.row_number().over(person), F.lit(3)).alias("order_number"), F.lead(TS).over(person).alias("next"))
    waits = with_global(waits, orders.agg(F.max(TS).alias("latest")))
    # From here on there are at most three rows for each day of the whole period.
    ended = waits.groupBy("order_number", elapsed_days(F.col(TS), F.coalesce("next", "latest")).alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("next").alias("returned")
    )
    rising = Window.partitionBy("order_number").orderBy("days")
    falling = Window.partitionBy("order_number").orderBy(F.desc("days"))
    return (
        ended.withColumn("at_risk", F.sum("waits").over(falling))
        .withColumn("still_away", F.product(1 - F.col("returned") / F.col("at_risk")).over(rising))
        .where("returned > 0")
        .select("order_number", "days", "at_risk", "returned", "still_away")
    )


def history_before(orders: DataFrame, split: str, as_of: str, until: str) -> DataFrame:
    """What is known of every customer at ``as_of``, and whether they bought again before ``until``."""
    start, end = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in (as_of, until))
    before = F.col(TS) < start

    def past(value: Column) -> Column:
        return F.when(before, value)

    per = orders.where(F.col(TS) < end).groupBy(KEY).agg(
        F.count(past(F.lit(1))).alias("orders"),
        F.min(past(F.col(TS))).alias("first"),
        F.max(past(F.col(TS))).alias("last"),
        F.max((~before).cast("int")).alias("returned"),
    )
    return per.where("orders > 0").select(
        F.lit(split).alias("split"),
        KEY,
        "returned",
        "orders",
        elapsed_days(F.col("last"), start).alias("recency"),
        elapsed_days(F.col("first"), F.col("last")).alias("active"),
    )


#: Columns of the forecast: habits in coarse steps, so that customers alike fall into one cell.
FORECAST_FEATURES = ("order_step", "recency_step", "active_step", "pace_step")


def _steps(people: DataFrame) -> DataFrame:
    """Each habit on a logarithmic scale with two steps for every doubling."""

    def step(value: Column) -> Column:
        return F.round(2 * F.log2(1 + value)) / 2

    pace = F.when(F.col("orders") > 1, F.col("recency") * (F.col("orders") - 1) / (1 + F.col("active"))).otherwise(0)
    values = (F.col("orders"), F.col("recency"), F.col("active"), pace)
    return people.withColumns({name: step(value) for name, value in zip(FORECAST_FEATURES, values, strict=True)})


def return_forecast(fact: DataFrame, splits: dict[str, tuple[str, str]] = SPLITS) -> DataFrame:
    """For every customer, the forecast probability of another purchase within the split's window.

    A logistic regression learns from the split ``train`` alone. Customers with the same
    steps are counted first, so the fit reads one small table of whole numbers in a fixed
    order: its time doesn't grow with the number of customers, and a rerun gives the same
    values. Where nobody or everybody returned, the probability is the smoothed share.
    """
    orders = materialized(customer_orders(fact), "customer_orders")
    people = materialized(_steps(union_all([history_before(orders, name, *dates) for name, dates in splits.items()])), "purchase_histories")
    train = people.where(F.col("split") == "train")
    total, returned = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("returned"), F.lit(0))).first()
    if returned in (0, total):
        return people.select("split", KEY, "returned", F.lit((returned + 1) / (total + 2)).alias("probability"))
    vectors = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    cells = train.groupBy(*FORECAST_FEATURES, "returned").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # At most a few thousand rows, whatever the number of customers.
    cells = materialized(cells.coalesce(1).sortWithinPartitions(*FORECAST_FEATURES, "returned"), "forecast_cells").coalesce(1)
    model = LogisticRegression(labelCol="returned", weightCol="weight", regParam=1e-4, maxIter=200).fit(vectors.transform(cells))
    scored = model.transform(vectors.transform(people))
    return scored.select("split", KEY, "returned", vector_to_array("probability")[1].alias("probability"))


# ---- jobs -----------------------------------------------------------------


def purchase_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_episodes(clean_order_fact(load_fact_tables(spark, data_dir)))


def time_to_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_return(clean_order_fact(load_fact_tables(spark, data_dir)))


def return_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_forecast(clean_order_fact(load_fact_tables(spark, data_dir)))


_ORDERS = """, o AS (SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp AS ts FROM clean_fact)"""

# Reference SQL for purchase_episodes: a scan over each person's orders.
PURCHASE_EPISODES_SQL = with_fact_ctes(
    _ORDERS
    + """,
p AS (SELECT order_id, sum(payment_value) AS paid
      FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM clean_fact) GROUP BY order_id),
s AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 720 HOURS, true)::INT AS starts FROM o WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ts)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY customer_unique_id ORDER BY ts) AS episode FROM s),
e AS (SELECT customer_unique_id, CAST(episode AS INT) AS episode, min(ts) AS started, max(ts) AS ended, count(*) AS orders,
             CAST(sum(paid) AS DECIMAL(22,2)) AS paid
      FROM n JOIN p USING (order_id) GROUP BY 1, 2)
SELECT *, CAST(floor(date_diff('microsecond', lag(ended) OVER (PARTITION BY customer_unique_id ORDER BY episode), started) / 86400000000.0) AS BIGINT) AS days_away
FROM e"""
)

# Reference SQL for time_to_return.
TIME_TO_RETURN_SQL = with_fact_ctes(
    _ORDERS
    + """,
w AS (SELECT least(row_number() OVER p, 3)::INT AS order_number, ts, lead(ts) OVER p AS back FROM o
      WINDOW p AS (PARTITION BY customer_unique_id ORDER BY ts, order_id)),
d AS (SELECT order_number, back IS NOT NULL AS returned,
             CAST(floor(date_diff('microsecond', ts, coalesce(back, (SELECT max(ts) FROM o))) / 86400000000.0) AS BIGINT) AS days FROM w),
r AS (SELECT a.order_number, a.days, (SELECT count(*) FROM d WHERE d.order_number = a.order_number AND d.days >= a.days) AS at_risk,
             count(*) AS returned
      FROM d a WHERE returned GROUP BY 1, 2)
SELECT order_number, days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY order_number ORDER BY days) AS still_away
FROM r"""
)
