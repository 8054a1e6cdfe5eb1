"""RFM variant A: recency, frequency and item-count monetary value, quartile
ranks 1..4 and a three-level churn risk per person.

* recency  - whole days from the person's latest purchase to the latest
  purchase in the whole fact (0 for the most recent persons)
* frequency - distinct orders
* monetary  - rows with a product (an item count, fan-out included)

Ranks compare each value with the exact quartiles over persons:
``1 + (x > q1) + (x > q2) + (x > q3)``; recency is reversed so that the most
recent persons rank 4. The weighted score is kept in integer tenths,
``5r + 3f + 2m``, so that equal scores compare equal; risk is high (3) at or
below the score's 25th percentile, medium (2) up to the 75th, else low (1).

Every global value (latest purchase, quartiles, score percentiles) is a small
aggregate over the per-person table, attached as a scalar subquery. The metrics
have bounded cardinality (days, counts), so exact ``percentile`` is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, IntegerType

from churnscope.functions.binning import rank_against
from churnscope.functions.time import elapsed_days
from churnscope.operators.stats import describe, percentile_edges, with_aggregates, with_global
from churnscope.plans.fact import clean_order_fact, fact_rows, with_clean_fact, with_fact_rows
from churnscope.session import materialized, new_output_dir
from churnscope.sources.files import write_csv, write_json_lines
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"
TS = "order_purchase_timestamp"

# Weights of recency, frequency and monetary rank in the churn score, in tenths.
SCORE_WEIGHTS = (5, 3, 2)


def rfm_counts(fact: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Variant-A metrics per person: one shuffle on the person key."""
    per = fact.groupBy(key).agg(
        F.max(ts).alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.count("product_id").alias("monetary"),
    )
    per = materialized(per)
    latest = per.agg(F.max("_last").alias("_as_of"))
    return with_global(per, latest).select(
        key,
        elapsed_days("_last", "_as_of").alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("bigint"),
    )


def rfm_ranks(rfm: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``r_rank``, ``f_rank``, ``m_rank`` (1..4) from exact quartiles over all rows, or per ``by``."""
    quarts = [0.25, 0.5, 0.75]
    edges = [
        percentile_edges("recency", quarts).alias("_qr"),
        percentile_edges("frequency", quarts).alias("_qf"),
        percentile_edges("monetary", quarts).alias("_qm"),
    ]
    out = with_aggregates(rfm, edges, by)

    def rank(c, q):
        return rank_against(c, F.col(q)[0], F.col(q)[1], F.col(q)[2])

    return out.withColumns(
        {
            "r_rank": (F.lit(5) - rank("recency", "_qr")).cast("int"),
            "f_rank": rank("frequency", "_qf"),
            "m_rank": rank("monetary", "_qm"),
        }
    ).drop("_qr", "_qf", "_qm")


def churn_risk(ranks: DataFrame, weights=SCORE_WEIGHTS, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score_tenths`` and ``churn_risk`` (3 high, 2 medium, 1 low).

    The cut uses ``<= p25`` and ``<= p75`` of the score over persons (those that
    share ``by``, if given), so repeated edges never fail.
    """
    wr, wf, wm = weights
    scored = ranks.withColumn(
        "score_tenths",
        (F.lit(wr) * F.col("r_rank") + F.lit(wf) * F.col("f_rank") + F.lit(wm) * F.col("m_rank")).cast("int"),
    )
    cuts = [percentile_edges("score_tenths", [0.25, 0.75]).alias("_qs")]
    s = F.col("score_tenths")
    return (
        with_aggregates(scored, cuts, by)
        .withColumn(
            "churn_risk",
            F.when(s <= F.col("_qs")[0], F.lit(3))
            .when(s <= F.col("_qs")[1], F.lit(2))
            .when(s.isNotNull(), F.lit(1))
            .cast("int"),
        )
        .drop("_qs")
    )


def rfm_code(ranks: DataFrame) -> DataFrame:
    """Three-digit code of the R, F and M ranks, such as ``421``."""
    return ranks.withColumn(
        "rfm_code",
        F.concat(
            F.col("r_rank").cast("string"), F.col("f_rank").cast("string"), F.col("m_rank").cast("string")
        ),
    )


def churn_labels(fact: DataFrame) -> DataFrame:
    """Per person: ``customer_unique_id``, ``churn_risk`` (3 high .. 1 low)."""
    return churn_risk(rfm_ranks(rfm_counts(fact))).select(KEY, "churn_risk")


def rank_table(fact: DataFrame) -> DataFrame:
    """Metrics, ranks, RFM code, weighted score and risk per person."""
    scored = churn_risk(rfm_code(rfm_ranks(rfm_counts(fact))))
    return scored.select(
        KEY,
        "recency",
        "frequency",
        "monetary",
        "r_rank",
        "f_rank",
        "m_rank",
        "rfm_code",
        (F.col("score_tenths") / F.lit(10.0)).alias("rfm_weighted"),
        "churn_risk",
    )


LABEL_SCHEMA = StructType(
    [StructField(KEY, StringType(), True), StructField("churn_risk", IntegerType(), True)]
)


# ---- jobs -----------------------------------------------------------------


def rfm_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_counts(clean_order_fact(load_fact_tables(spark, data_dir)))


def churn_risk_labels_job(
    spark: SparkSession, data_dir: str, out_path: str | None = None, fact: DataFrame | None = None
) -> DataFrame:
    """The churn-label job: write ``(person, churn_risk)`` as JSON lines.

    Overwrites ``out_path`` (a fresh folder under the shared root if not
    given) and returns the labels read back from it. Callers that have the clean
    fact pass it as ``fact``.
    """
    labels = churn_labels(clean_order_fact(load_fact_tables(spark, data_dir)) if fact is None else fact)
    path = out_path or new_output_dir(spark, "churn_risk_labels")
    write_json_lines(labels, path)
    return spark.read.schema(LABEL_SCHEMA).json(path)


def rfm_rank_table_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Variant A without complete-case cleaning, written as CSV with a header."""
    table = rank_table(fact_rows(load_fact_tables(spark, data_dir)))
    path = out_path or new_output_dir(spark, "rfm_rank_table")
    write_csv(table, path)
    return spark.read.schema(table.schema).csv(path, header=True)


def rfm_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = rfm_counts(clean_order_fact(load_fact_tables(spark, data_dir)))
    return describe(rfm, ["recency", "frequency", "monetary"])


# ---- reference SQL (DuckDB) -----------------------------------------------

RFM_COUNTS_BODY = """
per AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_ts,
         count(DISTINCT order_id) AS frequency, count(product_id) AS monetary
  FROM {rows} GROUP BY customer_unique_id),
rfm AS (
  SELECT customer_unique_id,
         CAST(floor(date_diff('microsecond', last_ts, (SELECT max(last_ts) FROM per)) / 86400000000.0) AS BIGINT) AS recency,
         CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS BIGINT) AS monetary
  FROM per)
"""

RANKS_BODY = """
q AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS qr,
         quantile_cont(CAST(frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS qf,
         quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS qm FROM rfm),
ranked AS (
  SELECT rfm.*,
    5 - (1 + (recency > qr[1])::INT + (recency > qr[2])::INT + (recency > qr[3])::INT) AS r_rank,
    1 + (frequency > qf[1])::INT + (frequency > qf[2])::INT + (frequency > qf[3])::INT AS f_rank,
    1 + (monetary > qm[1])::INT + (monetary > qm[2])::INT + (monetary > qm[3])::INT AS m_rank
  FROM rfm, q),
scored AS (SELECT *, 5 * r_rank + 3 * f_rank + 2 * m_rank AS s FROM ranked),
cuts AS (SELECT quantile_cont(CAST(s AS DOUBLE), [0.25, 0.75]) AS qs FROM scored),
risk AS (
  SELECT scored.*, CASE WHEN s <= qs[1] THEN 3 WHEN s <= qs[2] THEN 2 ELSE 1 END AS churn_risk
  FROM scored, cuts)
"""

# Reference SQL for rfm_counts.
RFM_COUNTS_SQL = with_clean_fact(
    "," + RFM_COUNTS_BODY.format(rows="clean_fact")
    + "SELECT customer_unique_id, recency, frequency, monetary FROM rfm"
)

# Reference SQL for churn_risk_labels.
CHURN_RISK_LABELS_SQL = with_clean_fact(
    "," + RFM_COUNTS_BODY.format(rows="clean_fact") + "," + RANKS_BODY
    + "SELECT customer_unique_id, churn_risk FROM risk"
)

# Reference SQL for rfm_rank_table: fact rows with a person and a purchase time.
RFM_RANK_TABLE_SQL = with_fact_rows(
    "," + RFM_COUNTS_BODY.format(rows="fact_rows") + "," + RANKS_BODY
    + """SELECT customer_unique_id, recency, frequency, monetary, r_rank, f_rank, m_rank,
       CAST(r_rank AS VARCHAR) || CAST(f_rank AS VARCHAR) || CAST(m_rank AS VARCHAR) AS rfm_code,
       s / 10.0 AS rfm_weighted, churn_risk FROM risk"""
)

# Reference SQL for rfm_describe.
RFM_DESCRIBE_SQL = with_clean_fact(
    "," + RFM_COUNTS_BODY.format(rows="clean_fact")
    + """SELECT metric, count, mean, std, min, q[1] AS q25, q[2] AS q50, q[3] AS q75, max FROM (
  SELECT 'recency' AS metric, count(recency) AS count, avg(recency) AS mean, stddev_samp(recency) AS std,
         CAST(min(recency) AS DOUBLE) AS min, quantile_cont(CAST(recency AS DOUBLE), [0.25,0.5,0.75]) AS q,
         CAST(max(recency) AS DOUBLE) AS max FROM rfm
  UNION ALL
  SELECT 'frequency', count(frequency), avg(frequency), stddev_samp(frequency), CAST(min(frequency) AS DOUBLE),
         quantile_cont(CAST(frequency AS DOUBLE), [0.25,0.5,0.75]), CAST(max(frequency) AS DOUBLE) FROM rfm
  UNION ALL
  SELECT 'monetary', count(monetary), avg(monetary), stddev_samp(monetary), CAST(min(monetary) AS DOUBLE),
         quantile_cont(CAST(monetary AS DOUBLE), [0.25,0.5,0.75]), CAST(max(monetary) AS DOUBLE) FROM rfm)"""
)
