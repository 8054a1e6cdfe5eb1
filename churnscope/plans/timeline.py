"""Monthly timelines of fact rows per customer segment and per churn-risk class.

Fact rows are first counted per (person, month end), which collapses a busy
person to at most one row per month; only then are they joined to the
per-person labels and summed per (month end, label). The month x label grid is
generated from one row holding the month range and the label list, both
bounded, and the counts are left-joined onto it so that empty cells are 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.time import month_end, month_start
from churnscope.operators.stats import with_global
from churnscope.plans.fact import clean_order_fact, fact_rows
from churnscope.plans.segments import customer_segments, over_segments, value_risk, write_segments
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"
TS = "order_purchase_timestamp"
RISK_CLASSES = ("high", "medium", "low")


def month_label_grid(rows: DataFrame, label_col: str, labels: DataFrame | None = None,
                     fixed: tuple[str, ...] | None = None, ts: str = TS) -> DataFrame:
    """Every (month_end, label) from the first to the last month of ``rows``.

    The labels are the distinct non-null values of ``labels[label_col]`` or
    the ``fixed`` list.
    """
    span = rows.agg(month_start(F.min(ts)).alias("_first"), month_start(F.max(ts)).alias("_last"))
    if fixed is not None:
        one = span.withColumn("_labels", F.array(*[F.lit(v) for v in fixed]))
    else:
        names = labels.agg(F.array_sort(F.collect_set(label_col)).alias("_labels"))
        one = with_global(span, names)
    months = one.where(F.col("_first").isNotNull()).select(
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_m"), "_labels"
    )
    return months.select(F.last_day("_m").alias("month_end"), F.explode("_labels").alias(label_col))


def monthly_label_rows(rows: DataFrame, labels: DataFrame, label_col: str,
                       fixed: tuple[str, ...] | None = None, ts: str = TS) -> DataFrame:
    """Rows per (month_end, label), zero-filled over the month range of ``rows``.

    Rows of persons without a label are not counted.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(KEY, label_col)
    per_person_month = rows.groupBy(KEY, month_end(ts).alias("month_end")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    counts = (
        per_person_month.join(known, KEY)
        .groupBy("month_end", label_col)
        .agg(F.sum("_rows").alias("rows"))
    )
    grid = month_label_grid(rows, label_col, labels=known, fixed=fixed, ts=ts)
    return grid.join(counts, ["month_end", label_col], "left").select(
        "month_end", label_col, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def segment_timeline(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Fact rows per month end and segment (all segments present)."""
    return monthly_label_rows(rows, segments, "segment")


def risk_timeline(rows: DataFrame, risk: DataFrame) -> DataFrame:
    """Fact rows per month end and churn-risk class (high, medium, low)."""
    return monthly_label_rows(rows, risk, "churn_risk", fixed=RISK_CLASSES)


def segment_timeline_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the segments as JSON lines, then count fact rows per month and segment."""
    t = load_fact_tables(spark, data_dir)
    segments = write_segments(spark, customer_segments(clean_order_fact(t)), out_path)
    return segment_timeline(fact_rows(t), segments)


def risk_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = clean_order_fact(load_fact_tables(spark, data_dir))
    return risk_timeline(fact, value_risk(fact))


# Reference SQL for segment_timeline.
SEGMENT_TIMELINE_SQL = over_segments(
    """, fr AS (SELECT * FROM fact_rows),
span AS (SELECT date_trunc('month', min(order_purchase_timestamp))::DATE AS a,
                date_trunc('month', max(order_purchase_timestamp))::DATE AS b FROM fr),
months AS (SELECT last_day(m::DATE) AS month_end FROM span, generate_series(a, b, INTERVAL 1 MONTH) g(m)),
segs AS (SELECT DISTINCT segment FROM segments WHERE segment IS NOT NULL),
counts AS (SELECT last_day(order_purchase_timestamp::DATE) AS month_end, s.segment, count(*) AS rows
           FROM fr JOIN segments s USING (customer_unique_id) WHERE s.segment IS NOT NULL GROUP BY 1, 2)
SELECT months.month_end, segs.segment, CAST(coalesce(counts.rows, 0) AS BIGINT) AS rows
FROM months CROSS JOIN segs LEFT JOIN counts
  ON counts.month_end = months.month_end AND counts.segment = segs.segment"""
)

# Reference SQL for risk_timeline.
RISK_TIMELINE_SQL = over_segments(
    """, span AS (SELECT date_trunc('month', min(order_purchase_timestamp))::DATE AS a,
                date_trunc('month', max(order_purchase_timestamp))::DATE AS b FROM clean_fact),
months AS (SELECT last_day(m::DATE) AS month_end FROM span, generate_series(a, b, INTERVAL 1 MONTH) g(m)),
risks AS (SELECT unnest(['high', 'medium', 'low']) AS churn_risk),
counts AS (SELECT last_day(order_purchase_timestamp::DATE) AS month_end, s.churn_risk, count(*) AS rows
           FROM clean_fact JOIN segments s USING (customer_unique_id) WHERE s.churn_risk IS NOT NULL
           GROUP BY 1, 2)
SELECT months.month_end, risks.churn_risk, CAST(coalesce(counts.rows, 0) AS BIGINT) AS rows
FROM months CROSS JOIN risks LEFT JOIN counts
  ON counts.month_end = months.month_end AND counts.churn_risk = risks.churn_risk"""
)
