"""Churn risk over time: labels as of every month end, and a check against later purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.labels import map_values
from churnscope.functions.time import elapsed_days, month_end, month_start
from churnscope.operators.stats import with_aggregates, with_global
from churnscope.plans.fact import clean_order_fact, with_fact_ctes
from churnscope.plans.rfm import RANKS_BODY, RFM_COUNTS_BODY, churn_labels, churn_risk, rfm_ranks
from churnscope.plans.segments import (
    PERSON_VALUES_BODY,
    QUARTILES_BODY,
    RISK_NAMES,
    recency_reversed,
    risk_column,
    scored_values,
)
from churnscope.session import materialized
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"
TS = "order_purchase_timestamp"
CUTOFF = "2018-07-01 00:00:00"


def churn_risk_history(fact: DataFrame) -> DataFrame:
    """Churn labels of every person at every month end since their first purchase.

    Each label sees only purchases up to its month end, so later ones can't leak
    into a model trained on it. The fact is first reduced to one row per person and
    month with purchases; running sums over these give each month end's metrics.
    """
    months = materialized(
        fact.groupBy(KEY, month_start(TS).alias("month")).agg(
            F.max(TS).alias("last"), F.count_distinct("order_id").alias("orders"), F.count("product_id").alias("items")
        ),
        "purchases_by_month",
    )
    person = Window.partitionBy(KEY).orderBy("month")
    # The metrics hold until the month before the person's next purchase.
    until = F.coalesce(F.add_months(F.lead("month").over(person), -1), "final")
    running = with_global(months, months.agg(F.max("month").alias("final"))).select(
        KEY,
        F.max("last").over(person).alias("last"),
        F.sum("orders").over(person).alias("frequency"),
        F.sum("items").over(person).alias("monetary"),
        "month",
        until.alias("until"),
    )
    ends = F.transform(F.sequence("month", "until", F.expr("interval 1 month")), month_end)
    running = running.select(KEY, "last", "frequency", "monetary", F.explode(ends).alias("as_of"))
    history = materialized(running, "metrics_by_month_end")
    rfm = with_aggregates(history, [F.max("last").alias("latest")], ["as_of"]).withColumn("recency", elapsed_days("last", "latest"))
    labelled = churn_risk(rfm_ranks(rfm, by=("as_of",)), by=("as_of",))
    before = F.lag("churn_risk").over(Window.partitionBy(KEY).orderBy("as_of"))
    return labelled.select("as_of", KEY, "recency", "frequency", "monetary", "churn_risk", before.alias("previous_risk"))


def churn_backtest(fact: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Persons per risk class at ``cutoff``, and how many of them bought again from then on.

    Compares the item-count risk (A), the paid-value risk (B) and the latter with
    recent buyers scoring high (B_reversed). Classes see only earlier purchases.
    """
    fact = materialized(fact.select(KEY, TS, "order_id", "product_id", "payment_value"), "backtest_fact")
    at = F.lit(cutoff).cast("timestamp_ntz")
    past = fact.where(F.col(TS) < at)
    values = scored_values(past)
    classes = {
        "A": churn_labels(past).withColumn("churn_risk", map_values("churn_risk", RISK_NAMES)),
        "B": risk_column(values),
        "B_reversed": risk_column(recency_reversed(values)),
    }
    classed = None
    for variant, risks in classes.items():
        part = risks.select(F.lit(variant).alias("variant"), KEY, "churn_risk")
        classed = part if classed is None else classed.unionByName(part)
    later = fact.where(F.col(TS) >= at).select(KEY, F.lit(1).alias("again")).distinct()
    return (
        classed.where(F.col("churn_risk").isNotNull())
        .join(later, KEY, "left")
        .groupBy("variant", "churn_risk")
        .agg(F.count(F.lit(1)).alias("customers"), F.count("again").alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("customers"))
    )


def churn_risk_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_risk_history(clean_order_fact(load_fact_tables(spark, data_dir)))


def churn_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_backtest(clean_order_fact(load_fact_tables(spark, data_dir)))


# Reference SQL for churn_risk_history: every month end's metrics straight from the fact.
CHURN_RISK_HISTORY_SQL = with_fact_ctes(
    """, ends AS (
  SELECT last_day(CAST(m AS DATE)) AS as_of FROM (
    SELECT unnest(generate_series(date_trunc('month', min(order_purchase_timestamp))::TIMESTAMP,
                                  max(order_purchase_timestamp), INTERVAL 1 MONTH)) AS m FROM clean_fact)),
per AS (
  SELECT as_of, customer_unique_id, max(order_purchase_timestamp) AS last_ts,
         count(DISTINCT order_id) AS frequency, count(product_id) AS monetary
  FROM ends JOIN clean_fact ON order_purchase_timestamp::DATE <= as_of GROUP BY 1, 2),
rfm AS (
  SELECT as_of, customer_unique_id, frequency, monetary,
         CAST(floor(date_diff('microsecond', last_ts, max(last_ts) OVER (PARTITION BY as_of)) / 86400000000.0) AS BIGINT) AS recency
  FROM per),
q AS (
  SELECT as_of, quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS qr,
         quantile_cont(CAST(frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS qf,
         quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS qm FROM rfm GROUP BY as_of),
scored AS (
  SELECT rfm.*, 5 * (4 - (recency > qr[1])::INT - (recency > qr[2])::INT - (recency > qr[3])::INT)
              + 3 * (1 + (frequency > qf[1])::INT + (frequency > qf[2])::INT + (frequency > qf[3])::INT)
              + 2 * (1 + (monetary > qm[1])::INT + (monetary > qm[2])::INT + (monetary > qm[3])::INT) AS s
  FROM rfm JOIN q USING (as_of)),
cuts AS (SELECT as_of, quantile_cont(CAST(s AS DOUBLE), [0.25, 0.75]) AS qs FROM scored GROUP BY as_of),
risk AS (
  SELECT scored.*, CASE WHEN s <= qs[1] THEN 3 WHEN s <= qs[2] THEN 2 ELSE 1 END AS churn_risk
  FROM scored JOIN cuts USING (as_of))
SELECT as_of, customer_unique_id, recency, frequency, monetary, churn_risk,
       lag(churn_risk) OVER (PARTITION BY customer_unique_id ORDER BY as_of) AS previous_risk
FROM risk"""
)

_PAST = f"(SELECT * FROM clean_fact WHERE order_purchase_timestamp < TIMESTAMP '{CUTOFF}')"
_VALUE_RISK = """SELECT customer_unique_id, CASE WHEN w <= qs[1] THEN 'high' WHEN w <= qs[2] THEN 'medium' ELSE 'low' END AS churn_risk
  FROM {scores}, (SELECT quantile_cont(CAST(w AS DOUBLE), [0.25, 0.75]) AS qs FROM {scores} WHERE w IS NOT NULL)
  WHERE w IS NOT NULL"""

# Reference SQL for churn_backtest.
CHURN_BACKTEST_SQL = with_fact_ctes(
    f""", a AS (WITH {RFM_COUNTS_BODY.format(rows=_PAST)}, {RANKS_BODY}
  SELECT customer_unique_id, CASE churn_risk WHEN 3 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END AS churn_risk FROM risk),
values_b AS (WITH {PERSON_VALUES_BODY.replace("FROM clean_fact", "FROM " + _PAST)}, {QUARTILES_BODY} SELECT * FROM sc),
turned AS (SELECT customer_unique_id,
                  5 * ((SELECT max(r_quartile) FROM values_b) - r_quartile) + 3 * f_quartile + 2 * m_quartile AS w FROM values_b),
classed AS (
  SELECT 'A' AS variant, * FROM a
  UNION ALL SELECT 'B', * FROM ({_VALUE_RISK.format(scores="values_b")})
  UNION ALL SELECT 'B_reversed', * FROM ({_VALUE_RISK.format(scores="turned")})),
later AS (SELECT DISTINCT customer_unique_id AS person FROM clean_fact WHERE order_purchase_timestamp >= TIMESTAMP '{CUTOFF}')
SELECT variant, churn_risk, count(*) AS customers, count(person) AS returned, count(person) / count(*) AS return_rate
FROM classed LEFT JOIN later ON person = customer_unique_id GROUP BY variant, churn_risk"""
)
