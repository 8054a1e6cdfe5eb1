"""RFM variant B with ABC and XYZ classes: the customer segmentation job.

Per person, over the clean fact:

* recency   - whole days from the latest purchase to one day after the latest
  purchase in the whole fact (so at least 1)
* frequency - fact rows (lines x payments x reviews multiply), or distinct
  orders at order grain
* monetary  - summed ``payment_value`` (exact decimal), or each payment once
  at order grain
* quartiles - bins 0..3 on exact quantile edges with repeated edges merged;
  recency is not reversed, so staler persons score higher
* churn risk - on ``5r + 3f + 2m`` (tenths) of the quartiles: high at or below
  its 25th percentile, medium up to the 75th, else low
* ABC       - cumulative share of monetary value, largest payers first:
  A up to 80 %, B up to 95 %, else C
* XYZ       - sample deviation of the person's payment values: X up to 0.01,
  Y up to 50, Z above, ``Single Purchase`` for a single row

All of it comes from one per-person aggregate. The ABC running total and the
exact money quantiles come from one global ranking of persons by monetary
value (range-partitioned, see ``operators.ordering``), never from a window over
a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.binning import fixed_bins
from churnscope.functions.labels import concat_labels, map_values
from churnscope.functions.time import add_days, elapsed_days
from churnscope.operators.ordering import global_running
from churnscope.operators.stats import approx_edges, percentile_edges, shares, union_all, with_global
from churnscope.plans.fact import clean_order_fact, with_clean_fact, with_fact_ctes
from churnscope.session import materialized, new_output_dir
from churnscope.sources.files import write_json_lines
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"
TS = "order_purchase_timestamp"
QUARTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)

# ABC limits on the cumulative percent of value: A up to 80, B up to 95.
ABC_CUTS = (80, 95)
# XYZ limits on the deviation of payment values: X up to 0.01, Y up to 50.
XYZ_EDGES = (0.01, 50)
SINGLE = "Single Purchase"

# A segment (ABC class _ XYZ class) is described by what its persons bring in and how they pay.
VALUE_TEXT = {"A": "Top spenders", "B": "Medium spenders", "C": "Small spenders"}
PAYMENT_TEXT = {
    "X": "who pay the same amount each time",
    "Y": "whose payments differ a little",
    "Z": "whose payments differ widely",
    SINGLE: "with one payment so far",
}
SEGMENT_DESCRIPTIONS = {f"{a}_{x}": f"{who} {how}" for a, who in VALUE_TEXT.items() for x, how in PAYMENT_TEXT.items()}

MONEY_SUM = T.DecimalType(22, 2)
RUNNING_SUM = T.DecimalType(38, 2)


def person_values(fact: DataFrame, key: str = KEY, ts: str = TS, grain: str = "fact") -> DataFrame:
    """Per person: recency, frequency, monetary and the payment deviation.

    ``grain="order"`` counts each order once and each distinct payment once
    (repeated payment rows collapse); the deviation follows the same grain.
    """
    if grain == "order":
        payments = fact.select(key, "order_id", "payment_sequential", "payment_value", ts).distinct()
        per = payments.groupBy(key).agg(
            F.max(ts).alias("_last"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("payment_value").alias("monetary"),
            F.stddev_samp("payment_value").alias("std_dev"),
        )
    else:
        per = fact.groupBy(key).agg(
            F.max(ts).alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("payment_value").alias("monetary"),
            F.stddev_samp("payment_value").alias("std_dev"),
        )
    per = materialized(per)
    as_of = per.agg(F.max("_last").alias("_latest")).select(add_days("_latest", 1).alias("_as_of"))
    cols = [
        key,
        elapsed_days("_last", "_as_of").alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast(MONEY_SUM),
        F.col("std_dev").cast("double"),
    ]
    return with_global(per, as_of).select(*cols)


def rfm_value(fact: DataFrame, grain: str = "fact") -> DataFrame:
    return person_values(fact, grain=grain).select(KEY, "recency", "frequency", "monetary")


def _distinct_edge_bin(x: Column, edges: list[Column]) -> Column:
    """Quantile bin against sorted edges, repeated edges merged (see binning)."""
    below = F.lit(0)
    n_distinct = F.lit(1)
    for i, e in enumerate(edges):
        is_new = F.lit(True) if i == 0 else (e > edges[i - 1])
        below = below + (is_new & (e < x)).cast("int")
        if i:
            n_distinct = n_distinct + is_new.cast("int")
    return (
        F.when(x.isNull() | (n_distinct <= 1), F.lit(None))
        .otherwise(F.greatest(below, F.lit(1)) - 1)
        .cast("int")
    )


def quartile_bins(df: DataFrame, edges: dict[str, list]) -> DataFrame:
    """Add ``r/f/m_quartile`` from literal edges at 0, .25, .5, .75, 1."""
    out = {}
    for metric, name in (("recency", "r_quartile"), ("frequency", "f_quartile"), ("monetary", "m_quartile")):
        values = edges[metric]
        x = F.col(metric).cast("double")
        if values is None or any(v is None for v in values):
            out[name] = F.lit(None).cast("int")
        else:
            out[name] = _distinct_edge_bin(x, [F.lit(float(v)) for v in values])
    return df.withColumns(out)


def score_columns(df: DataFrame) -> DataFrame:
    """``rfm_score`` (sum of present quartiles) and ``rfm_weighted``."""
    r, f, m = F.col("r_quartile"), F.col("f_quartile"), F.col("m_quartile")
    return df.withColumns(
        {
            "rfm_score": (F.coalesce(r, F.lit(0)) + F.coalesce(f, F.lit(0)) + F.coalesce(m, F.lit(0))).cast("int"),
            "rfm_weighted": (F.lit(0.5) * r + F.lit(0.3) * f + F.lit(0.2) * m).cast("double"),
            "_w_tenths": (F.lit(5) * r + F.lit(3) * f + F.lit(2) * m).cast("int"),
        }
    )


def risk_column(df: DataFrame) -> DataFrame:
    """``churn_risk`` high / medium / low on the tenths score (null stays null)."""
    cuts = df.agg(percentile_edges("_w_tenths", [0.25, 0.75]).alias("_qs"))
    w = F.col("_w_tenths")
    return (
        with_global(df, cuts)
        .withColumn(
            "churn_risk",
            F.when(w.isNull() | F.col("_qs").isNull(), F.lit(None).cast("string"))
            .when(w <= F.col("_qs")[0], F.lit("high"))
            .when(w <= F.col("_qs")[1], F.lit("medium"))
            .otherwise(F.lit("low")),
        )
        .drop("_qs")
    )


def small_domain_edges(df: DataFrame, cols, probs=QUARTILE_PROBS) -> dict[str, list | None]:
    """Exact quantile edges of bounded-cardinality columns (one aggregate)."""
    row = df.agg(*[percentile_edges(c, probs).alias(c) for c in cols]).first()
    return {c: (list(row[c]) if row[c] is not None else None) for c in cols}


def money_edges_from_ranked(ranked: DataFrame, n: int, probs=QUARTILE_PROBS) -> list | None:
    """Exact quantiles of monetary from the descending global rank ``_pos``."""
    if n == 0:
        return None
    wanted = {}
    for p in probs:
        h = (n - 1) * p
        lo = int(h // 1)
        hi = min(lo + 1, n - 1)
        wanted[p] = (h, lo, hi)
    # Ascending rank i is descending position n - 1 - i.
    positions = sorted({n - 1 - i for _, lo, hi in wanted.values() for i in (lo, hi)})
    values = {
        n - 1 - r["_pos"]: float(r["monetary"])
        for r in ranked.where(F.col("_pos").isin(positions)).select("_pos", "monetary").collect()
    }
    return [values[lo] + (h - lo) * (values[hi] - values[lo]) for h, lo, hi in wanted.values()]


def rank_by_value(per: DataFrame) -> DataFrame:
    """Persons ranked by monetary descending (ties by key), with running sums."""
    return global_running(per, [F.col("monetary").desc(), F.col(KEY).asc()], sum_col="monetary")


def abc_columns(ranked: DataFrame, total, cuts=ABC_CUTS) -> DataFrame:
    """``cumulative_value``, ``cumulative_percent`` and ``abc_class``."""
    cum = F.col("_running").cast(RUNNING_SUM)
    total_lit = F.lit(total).cast(RUNNING_SUM)
    a, b = cuts
    has_total = F.lit(total is not None and total != 0)
    return ranked.withColumns(
        {
            "cumulative_value": cum,
            "cumulative_percent": F.when(
                has_total, F.lit(100.0) * cum.cast("double") / total_lit.cast("double")
            ),
            "abc_class": F.when(has_total & (cum * 100 <= total_lit * a), F.lit("A"))
            .when(has_total & (cum * 100 <= total_lit * b), F.lit("B"))
            .otherwise(F.lit("C")),
        }
    )


def xyz_column(df: DataFrame, edges=XYZ_EDGES) -> DataFrame:
    return df.withColumn(
        "x_category", fixed_bins("std_dev", edges, ["X", "Y"], above="Z")
    ).withColumn("x_category", F.when(F.col("std_dev").isNull(), F.lit(SINGLE)).otherwise(F.col("x_category")))


SEGMENT_COLUMNS = (
    KEY,
    "recency",
    "frequency",
    "monetary",
    "r_quartile",
    "f_quartile",
    "m_quartile",
    "rfm_score",
    "rfm_weighted",
    "churn_risk",
    "cumulative_value",
    "cumulative_percent",
    "abc_class",
    "std_dev",
    "x_category",
    "segment",
    "segment_description",
)


def customer_segments(fact: DataFrame, grain: str = "fact") -> DataFrame:
    """The full segment table, one row per person of the clean fact.

    ``grain="order"`` counts each order and each payment once, however many fact
    rows repeat it.
    """
    per = person_values(fact, grain=grain)
    ranked = rank_by_value(per)  # materialized: reused by every pass below
    totals = ranked.agg(F.count(F.lit(1)).alias("n"), F.sum("monetary").alias("total")).first()
    n, total = totals["n"], totals["total"]
    edges = small_domain_edges(ranked, ["recency", "frequency"])
    edges["monetary"] = money_edges_from_ranked(ranked, n)
    scored = risk_column(score_columns(quartile_bins(ranked, edges)))
    segs = xyz_column(abc_columns(scored, total))
    segs = segs.withColumn("segment", concat_labels(["abc_class", "x_category"], "_"))
    segs = segs.withColumn("segment_description", map_values("segment", SEGMENT_DESCRIPTIONS))
    return segs.select(*SEGMENT_COLUMNS)


def scored_values(fact: DataFrame) -> DataFrame:
    """Variant-B values per person with exact quartile bins and scores."""
    ranked = rank_by_value(person_values(fact))
    n = ranked.count()
    edges = small_domain_edges(ranked, ["recency", "frequency"])
    edges["monetary"] = money_edges_from_ranked(ranked, n)
    return score_columns(quartile_bins(ranked, edges))


def rfm_quartiles(fact: DataFrame) -> DataFrame:
    """Quartile bins, their sum and weighted value per person."""
    return scored_values(fact).select(KEY, "r_quartile", "f_quartile", "m_quartile", "rfm_score", "rfm_weighted")


def recency_reversed(scored: DataFrame) -> DataFrame:
    """``scored`` with the recency quartiles turned round, so that recent buyers score high."""
    top = scored.agg(F.max("r_quartile").alias("_top"))
    turned = with_global(scored, top).withColumn("r_quartile", F.col("_top") - F.col("r_quartile"))
    return score_columns(turned.drop("_top"))


def value_risk(fact: DataFrame) -> DataFrame:
    """Variant-B churn risk per person, without the ABC and XYZ passes."""
    return risk_column(scored_values(fact)).select(KEY, "churn_risk")


def approx_rfm_quartiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartile bins from approximate edges, one pass, no global ranking.

    ``percentile_approx`` with ``accuracy`` a has rank error at most n / a;
    the default keeps it within 0.0001 n, inside the 0.001 n allowed.
    """
    per = person_values(fact)
    row = per.agg(
        *[approx_edges(c, QUARTILE_PROBS, accuracy).alias(c) for c in ("recency", "frequency", "monetary")]
    ).first()
    edges = {c: (list(row[c]) if row[c] is not None else None) for c in ("recency", "frequency", "monetary")}
    return score_columns(quartile_bins(per, edges)).select(
        KEY, "r_quartile", "f_quartile", "m_quartile", "rfm_score", "rfm_weighted"
    )


def abc_classes(fact: DataFrame) -> DataFrame:
    per = person_values(fact)
    ranked = rank_by_value(per)
    total = ranked.agg(F.sum("monetary")).first()[0]
    return abc_columns(ranked, total).select(KEY, "monetary", "cumulative_value", "cumulative_percent", "abc_class")


def xyz_classes(fact: DataFrame) -> DataFrame:
    per = fact.groupBy(KEY).agg(F.stddev_samp("payment_value").cast("double").alias("std_dev"))
    return xyz_column(per).select(KEY, "std_dev", "x_category")


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Persons and share per value of segment, description and XYZ class."""
    total = segments.agg(F.count(F.lit(1)).alias("_persons"))
    parts = []
    for dim in ("segment", "segment_description", "x_category"):
        parts.append(
            segments.where(F.col(dim).isNotNull())
            .groupBy(F.col(dim).alias("value"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .select(F.lit(dim).alias("dimension"), "value", "customers")
        )
    out = with_global(union_all(parts), total)
    return out.select(
        "dimension", "value", "customers", (F.col("customers") / F.col("_persons")).alias("share")
    ).orderBy(F.col("dimension"), F.col("customers").desc(), F.col("value"))


RISK_NAMES = {3: "high", 2: "medium", 1: "low"}


def risk_distribution(labels_a: DataFrame, risk_b: DataFrame) -> DataFrame:
    """Persons and share per churn-risk class for variants A and B."""
    a = (
        labels_a.where(F.col("churn_risk").isNotNull())
        .groupBy(map_values("churn_risk", RISK_NAMES).alias("churn_risk"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("variant", F.lit("A"))
    )
    b = (
        risk_b.where(F.col("churn_risk").isNotNull())
        .groupBy("churn_risk")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("variant", F.lit("B"))
    )
    both = union_all([a, b])
    return shares(both, "customers", over=["variant"]).select("variant", "churn_risk", "customers", "share")


SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", MONEY_SUM),
        T.StructField("r_quartile", T.IntegerType()),
        T.StructField("f_quartile", T.IntegerType()),
        T.StructField("m_quartile", T.IntegerType()),
        T.StructField("rfm_score", T.IntegerType()),
        T.StructField("rfm_weighted", T.DoubleType()),
        T.StructField("churn_risk", T.StringType()),
        T.StructField("cumulative_value", RUNNING_SUM),
        T.StructField("cumulative_percent", T.DoubleType()),
        T.StructField("abc_class", T.StringType()),
        T.StructField("std_dev", T.DoubleType()),
        T.StructField("x_category", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("segment_description", T.StringType()),
    ]
)


def write_segments(spark: SparkSession, segments: DataFrame, out_path: str | None = None) -> DataFrame:
    """Write segments as UTF-8 JSON lines (nulls kept); return them read back."""
    path = out_path or new_output_dir(spark, "customer_segments")
    write_json_lines(segments, path)
    return spark.read.schema(SEGMENT_SCHEMA).json(path)


# ---- jobs -----------------------------------------------------------------


def _clean(spark, data_dir):
    return clean_order_fact(load_fact_tables(spark, data_dir))


def rfm_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_value(_clean(spark, data_dir))


def rfm_value_order_grain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_value(_clean(spark, data_dir), grain="order")


def rfm_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_quartiles(_clean(spark, data_dir))


def approx_rfm_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_rfm_quartiles(_clean(spark, data_dir))


def abc_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return abc_classes(_clean(spark, data_dir))


def xyz_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return xyz_classes(_clean(spark, data_dir))


def customer_segments_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The segmentation job: build, write as JSON lines, return what was written."""
    return write_segments(spark, customer_segments(_clean(spark, data_dir)), out_path)


def customer_segments_order_grain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment table with each order and payment counted once, to compare segment sizes."""
    return customer_segments(_clean(spark, data_dir), grain="order")


def segment_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_distribution(customer_segments(_clean(spark, data_dir)))


def risk_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.plans.rfm import churn_labels

    fact = _clean(spark, data_dir)
    return risk_distribution(churn_labels(fact), value_risk(fact))


# ---- reference SQL (DuckDB) -----------------------------------------------

PERSON_VALUES_BODY = """
per AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_ts,
         count(*) AS frequency, sum(payment_value) AS monetary,
         stddev_samp(CAST(payment_value AS DOUBLE)) AS std_dev
  FROM clean_fact GROUP BY customer_unique_id),
val AS (
  SELECT customer_unique_id,
    CAST(floor(date_diff('microsecond', last_ts,
         (SELECT max(last_ts) FROM per) + INTERVAL 1 DAY) / 86400000000.0) AS BIGINT) AS recency,
    CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(22,2)) AS monetary, std_dev
  FROM per)
"""

ORDER_GRAIN_BODY = """
pay AS (SELECT DISTINCT customer_unique_id, order_id, payment_sequential, payment_value,
               order_purchase_timestamp FROM clean_fact),
per AS (SELECT customer_unique_id, max(order_purchase_timestamp) AS last_ts,
               count(DISTINCT order_id) AS frequency, sum(payment_value) AS monetary,
               stddev_samp(CAST(payment_value AS DOUBLE)) AS std_dev
        FROM pay GROUP BY customer_unique_id),
""" + PERSON_VALUES_BODY[PERSON_VALUES_BODY.index("val AS"):]

QUARTILES_BODY = """
e AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS er,
         quantile_cont(CAST(frequency AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS ef,
         quantile_cont(CAST(monetary AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS em FROM val),
qb AS (
  SELECT val.*,
    CASE WHEN len(list_distinct(er)) <= 1 THEN NULL
         ELSE greatest(len(list_filter(list_distinct(er), lambda x: x < recency)), 1) - 1 END AS r_quartile,
    CASE WHEN len(list_distinct(ef)) <= 1 THEN NULL
         ELSE greatest(len(list_filter(list_distinct(ef), lambda x: x < frequency)), 1) - 1 END AS f_quartile,
    CASE WHEN len(list_distinct(em)) <= 1 THEN NULL
         ELSE greatest(len(list_filter(list_distinct(em), lambda x: x < CAST(monetary AS DOUBLE))), 1) - 1 END AS m_quartile
  FROM val, e),
sc AS (
  SELECT *, CAST(coalesce(r_quartile, 0) + coalesce(f_quartile, 0) + coalesce(m_quartile, 0) AS INTEGER) AS rfm_score,
         0.5 * r_quartile + 0.3 * f_quartile + 0.2 * m_quartile AS rfm_weighted,
         5 * r_quartile + 3 * f_quartile + 2 * m_quartile AS w
  FROM qb)
"""

SEGMENTS_BODY = """
wc AS (SELECT quantile_cont(CAST(w AS DOUBLE), [0.25, 0.75]) AS qs FROM sc WHERE w IS NOT NULL),
tot AS (SELECT sum(monetary) AS total FROM val),
seg AS (
  SELECT sc.*,
    CASE WHEN w IS NULL THEN NULL WHEN w <= qs[1] THEN 'high' WHEN w <= qs[2] THEN 'medium' ELSE 'low' END AS churn_risk,
    CAST(sum(monetary) OVER (ORDER BY monetary DESC, customer_unique_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_value,
    total
  FROM sc, wc, tot),
seg2 AS (
  SELECT *,
    CASE WHEN total = 0 THEN NULL ELSE 100.0 * CAST(cumulative_value AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_percent,
    CASE WHEN total <> 0 AND cumulative_value * 100 <= total * 80 THEN 'A'
         WHEN total <> 0 AND cumulative_value * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class,
    CASE WHEN std_dev IS NULL THEN 'Single Purchase' WHEN std_dev <= 0.01 THEN 'X'
         WHEN std_dev <= 50 THEN 'Y' ELSE 'Z' END AS x_category
  FROM seg)
"""

# Reference SQL for rfm_value.
RFM_VALUE_SQL = with_clean_fact(
    "," + PERSON_VALUES_BODY + "SELECT customer_unique_id, recency, frequency, monetary FROM val"
)

# Reference SQL for rfm_value_order_grain.
RFM_VALUE_ORDER_GRAIN_SQL = with_clean_fact(
    "," + ORDER_GRAIN_BODY + "SELECT customer_unique_id, recency, frequency, monetary FROM val"
)

# Reference SQL for rfm_quartiles.
RFM_QUARTILES_SQL = with_clean_fact(
    "," + PERSON_VALUES_BODY + "," + QUARTILES_BODY
    + "SELECT customer_unique_id, r_quartile, f_quartile, m_quartile, rfm_score, rfm_weighted FROM sc"
)

# Reference SQL for abc_classes.
ABC_CLASSES_SQL = with_clean_fact(
    "," + PERSON_VALUES_BODY + "," + QUARTILES_BODY + "," + SEGMENTS_BODY
    + "SELECT customer_unique_id, monetary, cumulative_value, cumulative_percent, abc_class FROM seg2"
)

# Reference SQL for xyz_classes.
XYZ_CLASSES_SQL = with_clean_fact(
    "," + PERSON_VALUES_BODY + "," + QUARTILES_BODY + "," + SEGMENTS_BODY
    + "SELECT customer_unique_id, std_dev, x_category FROM seg2"
)

_DESCRIPTION_CASE = "CASE segment " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in SEGMENT_DESCRIPTIONS.items()
) + " END"

SEGMENTS_SELECT = (
    ", seg3 AS (SELECT *, abc_class || '_' || x_category AS segment FROM seg2)\n"
    "SELECT customer_unique_id, recency, frequency, monetary, r_quartile, f_quartile, m_quartile, "
    "rfm_score, rfm_weighted, churn_risk, cumulative_value, cumulative_percent, abc_class, std_dev, "
    f"x_category, segment, {_DESCRIPTION_CASE} AS segment_description FROM seg3"
)

# Reference SQL for customer_segments.
CUSTOMER_SEGMENTS_SQL = with_clean_fact(
    "," + PERSON_VALUES_BODY + "," + QUARTILES_BODY + "," + SEGMENTS_BODY + SEGMENTS_SELECT
)

# Reference SQL for customer_segments_order_grain.
CUSTOMER_SEGMENTS_ORDER_GRAIN_SQL = with_clean_fact(
    "," + ORDER_GRAIN_BODY + "," + QUARTILES_BODY + "," + SEGMENTS_BODY + SEGMENTS_SELECT
)


def over_segments(sql: str) -> str:
    """A query over ``segments`` (the customer segment table) as reference SQL."""
    return with_fact_ctes(f", segments AS ({CUSTOMER_SEGMENTS_SQL})\n{sql}")


# Reference SQL for segment_distribution.
SEGMENT_DISTRIBUTION_SQL = over_segments(
    """, n AS (SELECT count(*) AS persons FROM segments)
SELECT dimension, value, customers, customers / persons AS share FROM (
  SELECT 'segment' AS dimension, segment AS value, count(*) AS customers FROM segments
  WHERE segment IS NOT NULL GROUP BY segment
  UNION ALL SELECT 'segment_description', segment_description, count(*) FROM segments
  WHERE segment_description IS NOT NULL GROUP BY segment_description
  UNION ALL SELECT 'x_category', x_category, count(*) FROM segments
  WHERE x_category IS NOT NULL GROUP BY x_category) d, n"""
)


def _risk_distribution_sql() -> str:
    from churnscope.plans.rfm import CHURN_RISK_LABELS_SQL

    return over_segments(
        f""", labels AS ({CHURN_RISK_LABELS_SQL}),
d AS (
  SELECT 'A' AS variant, CASE churn_risk WHEN 3 THEN 'high' WHEN 2 THEN 'medium' WHEN 1 THEN 'low' END AS churn_risk,
         count(*) AS customers FROM labels WHERE churn_risk IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'B', churn_risk, count(*) FROM segments WHERE churn_risk IS NOT NULL GROUP BY 2)
SELECT variant, churn_risk, customers, customers / sum(customers) OVER (PARTITION BY variant) AS share FROM d"""
    )


# Reference SQL for risk_distribution.
RISK_DISTRIBUTION_SQL = _risk_distribution_sql()
