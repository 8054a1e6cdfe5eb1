"""Customer features for clustering and churn classification.

* ``customer_profiles`` - eight features per person (orders, mean payment,
  most instalments, spend, mean review, tenure, favourite category, main city)
* ``wide_profiles`` - sixteen research features (row count, min/max/mean of
  money, instalments, price and review, life span, modal category and city)
* ``collinear_features`` - pairwise correlations of the wide features and the
  six kept for clustering
* ``training_sets`` - out-of-time train/test features for the churn models,
  scaled and encoded with statistics of the train side only
* ``class_weights`` - rows and normalised inverse-frequency weight per class

Each profile is one grouped aggregate. Modal values use ``mode`` (most
frequent, smallest on ties), which keeps one small map per person and group
and supports partial aggregation. Text features are coded 0..n-1 in ascending
string order through a dictionary of the distinct values (bounded by the
number of categories or cities), broadcast back onto the persons.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.time import elapsed_seconds
from churnscope.operators.ordering import global_running
from churnscope.operators.stats import correlation_pairs, union_all, with_global
from churnscope.plans.fact import clean_order_fact, with_fact_ctes
from churnscope.plans.rfm import churn_labels
from churnscope.session import materialized
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"
TS = "order_purchase_timestamp"
CATEGORY = "product_category_name_english"
CITY = "customer_city"

# The six wide-profile features kept for clustering.
KEPT_FEATURES = (
    "num_orders",
    "price_mean",
    "review_score_mean",
    "life_span",
    "most_frequent_product_category",
    "customer_city",
)
# Out-of-time split: train is delivered before this day, test on or after it.
SPLIT_CUTOFF = datetime.datetime(2018, 7, 1)
NUMERIC_FEATURES = ("order_count", "mean_payment_value", "mean_payment_installments", "mean_price", "mean_review_score")
MODEL_FEATURES = NUMERIC_FEATURES + ("city_frequency", "category_frequency")


def modal(col: str) -> Column:
    """Most frequent non-null value; the smallest wins ties; null if none."""
    return F.mode(F.col(col), True)


def label_codes(df: DataFrame, cols) -> DataFrame:
    """Replace each text column by its 0-based rank among the column's distinct values.

    The distinct values of all columns are ranked together, ordered by column
    then value, by range partitions rather than a one-task window (the number
    of distinct cities has no fixed bound); a column's codes start at its first
    position. The joins broadcast the codes only when Spark measures them under
    its broadcast threshold.
    """
    values = union_all(
        [
            df.where(F.col(c).isNotNull()).select(F.lit(i).alias("_col"), F.col(c).alias("_val")).distinct()
            for i, c in enumerate(cols)
        ]
    )
    ranked = global_running(values, [F.col("_col").asc(), F.col("_val").asc()])
    first = ranked.groupBy("_col").agg(F.min("_pos").alias("_first"))
    codes = ranked.join(first, "_col").select("_col", "_val", (F.col("_pos") - F.col("_first")).cast("int").alias("_code"))
    out = df
    for i, c in enumerate(cols):
        lookup = codes.where(F.col("_col") == i).select(F.col("_val").alias(c), "_code")
        out = out.join(lookup, c, "left").withColumn(c, F.col("_code")).drop("_code")
    return out


def customer_profiles(fact: DataFrame) -> DataFrame:
    per = fact.groupBy(KEY).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_payment"),
        F.max("payment_installments").cast("int").alias("max_installments"),
        F.sum("price").cast(T.DecimalType(22, 2)).alias("total_spent"),
        F.avg("review_score").alias("avg_review"),
        elapsed_seconds(F.min(TS), F.max(TS)).alias("order_duration"),
        modal(CATEGORY).alias("favorite_category"),
        modal(CITY).alias("main_city"),
    )
    # Written once: the code ranking and the final join both read it.
    per = materialized(per, "customer_profiles")
    return label_codes(per, ["favorite_category", "main_city"]).select(
        KEY,
        "total_orders",
        "avg_payment",
        "max_installments",
        "total_spent",
        "avg_review",
        "order_duration",
        "favorite_category",
        "main_city",
    )


PROFILE_FEATURES = (
    "total_orders",
    "avg_payment",
    "max_installments",
    "total_spent",
    "avg_review",
    "order_duration",
    "favorite_category",
    "main_city",
)


def wide_profiles(fact: DataFrame) -> DataFrame:
    stats = []
    for c, integral in (("payment_value", False), ("payment_installments", True), ("price", False), ("review_score", True)):
        x = F.col(c) if integral else F.col(c).cast("double")
        kind = "int" if integral else "double"
        stats += [
            F.min(x).cast(kind).alias(f"{c}_min"),
            F.max(x).cast(kind).alias(f"{c}_max"),
            F.avg(F.col(c).cast("double")).alias(f"{c}_mean"),
        ]
    per = fact.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("num_orders"),
        *stats,
        elapsed_seconds(F.min(TS), F.max(TS)).alias("life_span"),
        modal(CATEGORY).alias("most_frequent_product_category"),
        modal(CITY).alias("customer_city"),
    )
    # Written once: the code ranking and the final join both read it.
    per = materialized(per, "wide_profiles")
    return label_codes(per, ["most_frequent_product_category", "customer_city"])


WIDE_FEATURES = (
    "num_orders",
    "payment_value_min",
    "payment_value_max",
    "payment_value_mean",
    "payment_installments_min",
    "payment_installments_max",
    "payment_installments_mean",
    "price_min",
    "price_max",
    "price_mean",
    "review_score_min",
    "review_score_max",
    "review_score_mean",
    "life_span",
    "most_frequent_product_category",
    "customer_city",
)


def collinear_features(profiles: DataFrame, kept=KEPT_FEATURES) -> DataFrame:
    pairs = correlation_pairs(profiles, WIDE_FEATURES)
    kept_set = F.array(*[F.lit(k) for k in kept])
    return pairs.select(
        "feature_a",
        "feature_b",
        "r",
        F.array_contains(kept_set, F.col("feature_a")).alias("kept_a"),
        F.array_contains(kept_set, F.col("feature_b")).alias("kept_b"),
    )


def uncorrelated_features(profiles: DataFrame, cols, limit: float = 0.8) -> list[str]:
    """The columns of ``cols`` that vary and don't repeat one kept before them.

    Goes through ``cols`` in order and keeps a column unless its correlation with a kept
    one is beyond ``limit`` either way. All correlations come from one aggregate.
    """
    varies = profiles.agg(*[(F.min(c) < F.max(c)).alias(c) for c in cols]).first()
    r = {frozenset((p.feature_a, p.feature_b)): p.r for p in correlation_pairs(profiles, cols).collect()}
    kept: list[str] = []
    for c in cols:
        if varies[c] and all(abs(r[frozenset((c, k))] or 0.0) <= limit for k in kept):
            kept.append(c)
    return kept


def split_features(fact: DataFrame, cutoff: datetime.datetime = SPLIT_CUTOFF) -> DataFrame:
    """Raw per-(split, person) features, before scaling and encoding."""
    # Zone-free like the column: a datetime literal would be read in the machine's time zone.
    limit = F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    delivered = F.col("order_delivered_customer_date")
    split = F.when(delivered < limit, F.lit("train")).when(delivered >= limit, F.lit("test"))
    rows = fact.withColumn("split", split).where(F.col("split").isNotNull())
    return rows.groupBy("split", KEY).agg(
        F.count(F.lit(1)).cast("double").alias("order_count"),
        F.avg(F.col("payment_value").cast("double")).alias("mean_payment_value"),
        F.avg(F.col("payment_installments").cast("double")).alias("mean_payment_installments"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        F.avg(F.col("review_score").cast("double")).alias("mean_review_score"),
        modal(CITY).alias("_city"),
        modal(CATEGORY).alias("_category"),
    )


def standardize(df: DataFrame, train: DataFrame, cols) -> DataFrame:
    """z-score ``cols`` with the train mean and population deviation (constant gives 0)."""
    moments = train.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols],
    )
    out = with_global(df, moments)
    for c in cols:
        sd = F.col(f"_s_{c}")
        out = out.withColumn(
            c, F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m_{c}")) / sd)
        )
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def frequency_encode(df: DataFrame, train: DataFrame, col: str, out_col: str) -> DataFrame:
    """Replace ``col`` by its row count in ``train``; values unseen there give 0."""
    counts = train.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias(out_col))
    # One row per distinct train value; Spark broadcasts it only when its
    # measured size is under the broadcast threshold.
    joined = df.join(counts.withColumnRenamed("_v", col), col, "left")
    return joined.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)).cast("bigint"))


def training_sets(fact: DataFrame, labels: DataFrame, cutoff: datetime.datetime = SPLIT_CUTOFF) -> DataFrame:
    """Train and test features with label = churn_risk - 1, fitted on train only."""
    raw = materialized(split_features(fact, cutoff).join(labels.select(KEY, "churn_risk"), KEY), "raw_features")
    train = raw.where(F.col("split") == "train")
    scaled = standardize(raw, train, NUMERIC_FEATURES)
    encoded = frequency_encode(scaled, train, "_city", "city_frequency")
    encoded = frequency_encode(encoded, train, "_category", "category_frequency")
    return encoded.select(
        "split",
        KEY,
        *NUMERIC_FEATURES,
        "city_frequency",
        "category_frequency",
        (F.col("churn_risk") - 1).cast("int").alias("label"),
    )


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    inv = counts.agg(F.sum(F.lit(1.0) / F.col("rows")).alias("_inv_total"))
    return with_global(counts, inv).select(
        label, "rows", ((F.lit(1.0) / F.col("rows")) / F.col("_inv_total")).alias("weight")
    )


# ---- jobs -----------------------------------------------------------------


def _clean(spark, data_dir):
    return clean_order_fact(load_fact_tables(spark, data_dir))


def customer_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_profiles(_clean(spark, data_dir))


def wide_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profiles(_clean(spark, data_dir)).select(KEY, *WIDE_FEATURES)


def collinear_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collinear_features(wide_profiles(_clean(spark, data_dir)))


def classifier_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _clean(spark, data_dir)
    return training_sets(fact, churn_labels(fact))


def classifier_training_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_training_sets(spark, data_dir)


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = classifier_training_sets(spark, data_dir)
    return class_weights(sets.where(F.col("split") == "train"))


# ---- reference SQL (DuckDB) -----------------------------------------------


def _mode_sql(col: str) -> str:
    """Most frequent non-null value per person, smallest on ties."""
    return f"""(SELECT customer_unique_id, {col} AS v FROM (
  SELECT customer_unique_id, {col}, row_number() OVER (PARTITION BY customer_unique_id
         ORDER BY count(*) DESC, {col}) AS rn
  FROM clean_fact WHERE {col} IS NOT NULL GROUP BY customer_unique_id, {col}) t WHERE rn = 1)"""


def _code_sql(modes: str) -> str:
    return f"(SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT v FROM {modes} WHERE v IS NOT NULL))"


_SECONDS = "CAST(floor(date_diff('microsecond', min(order_purchase_timestamp), max(order_purchase_timestamp)) / 1000000.0) AS BIGINT)"

CUSTOMER_PROFILES_SQL = with_fact_ctes(
    f""", cat AS {_mode_sql(CATEGORY)}, city AS {_mode_sql(CITY)},
cat_code AS {_code_sql('cat')}, city_code AS {_code_sql('city')},
per AS (SELECT customer_unique_id, count(DISTINCT order_id) AS total_orders,
               avg(CAST(payment_value AS DOUBLE)) AS avg_payment, CAST(max(payment_installments) AS INTEGER) AS max_installments,
               CAST(sum(price) AS DECIMAL(22,2)) AS total_spent, avg(review_score) AS avg_review, {_SECONDS} AS order_duration
        FROM clean_fact GROUP BY 1)
SELECT per.*, cc.code AS favorite_category, ci.code AS main_city
FROM per LEFT JOIN cat USING (customer_unique_id) LEFT JOIN cat_code cc ON cc.v = cat.v
LEFT JOIN city USING (customer_unique_id) LEFT JOIN city_code ci ON ci.v = city.v"""
)

WIDE_PROFILES_SQL = with_fact_ctes(
    f""", cat AS {_mode_sql(CATEGORY)}, city AS {_mode_sql(CITY)},
cat_code AS {_code_sql('cat')}, city_code AS {_code_sql('city')},
per AS (SELECT customer_unique_id, count(*) AS num_orders,
  min(CAST(payment_value AS DOUBLE)) AS payment_value_min, max(CAST(payment_value AS DOUBLE)) AS payment_value_max,
  avg(CAST(payment_value AS DOUBLE)) AS payment_value_mean,
  CAST(min(payment_installments) AS INTEGER) AS payment_installments_min,
  CAST(max(payment_installments) AS INTEGER) AS payment_installments_max,
  avg(CAST(payment_installments AS DOUBLE)) AS payment_installments_mean,
  min(CAST(price AS DOUBLE)) AS price_min, max(CAST(price AS DOUBLE)) AS price_max, avg(CAST(price AS DOUBLE)) AS price_mean,
  CAST(min(review_score) AS INTEGER) AS review_score_min, CAST(max(review_score) AS INTEGER) AS review_score_max,
  avg(CAST(review_score AS DOUBLE)) AS review_score_mean, {_SECONDS} AS life_span
  FROM clean_fact GROUP BY 1)
SELECT per.*, cc.code AS most_frequent_product_category, ci.code AS customer_city
FROM per LEFT JOIN cat USING (customer_unique_id) LEFT JOIN cat_code cc ON cc.v = cat.v
LEFT JOIN city USING (customer_unique_id) LEFT JOIN city_code ci ON ci.v = city.v"""
)


def _collinear_sql() -> str:
    from churnscope.plans.reports import _corr

    names = sorted(WIDE_FEATURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    kept = ", ".join(f"'{k}'" for k in KEPT_FEATURES)
    rows = " UNION ALL ".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_corr(a, b)} AS r FROM wp" for a, b in pairs
    )
    return f"""WITH wp AS ({WIDE_PROFILES_SQL})
SELECT feature_a, feature_b, r, feature_a IN ({kept}) AS kept_a, feature_b IN ({kept}) AS kept_b FROM ({rows}) p"""


# Reference SQL for collinear_features.
COLLINEAR_FEATURES_SQL = _collinear_sql()


def _split_mode_sql(col: str) -> str:
    return f"""(SELECT split, customer_unique_id, {col} AS v FROM (
  SELECT split, customer_unique_id, {col}, row_number() OVER (PARTITION BY split, customer_unique_id
         ORDER BY count(*) DESC, {col}) AS rn
  FROM sp WHERE {col} IS NOT NULL GROUP BY split, customer_unique_id, {col}) t WHERE rn = 1)"""


def _training_sets_sql() -> str:
    from churnscope.plans.rfm import CHURN_RISK_LABELS_SQL

    cutoff = SPLIT_CUTOFF.strftime("%Y-%m-%d %H:%M:%S")
    scaled = ", ".join(
        f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in NUMERIC_FEATURES
    )
    moments = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC_FEATURES)
    return with_fact_ctes(
        f""", lab AS ({CHURN_RISK_LABELS_SQL}),
sp AS (SELECT *, CASE WHEN order_delivered_customer_date < TIMESTAMP '{cutoff}' THEN 'train'
                      WHEN order_delivered_customer_date >= TIMESTAMP '{cutoff}' THEN 'test' END AS split
       FROM clean_fact),
per AS (SELECT split, customer_unique_id, CAST(count(*) AS DOUBLE) AS order_count,
               avg(CAST(payment_value AS DOUBLE)) AS mean_payment_value,
               avg(CAST(payment_installments AS DOUBLE)) AS mean_payment_installments,
               avg(CAST(price AS DOUBLE)) AS mean_price, avg(CAST(review_score AS DOUBLE)) AS mean_review_score
        FROM sp WHERE split IS NOT NULL GROUP BY 1, 2),
cm AS {_split_mode_sql(CITY)}, gm AS {_split_mode_sql(CATEGORY)},
raw AS (SELECT per.*, cm.v AS city, gm.v AS category, lab.churn_risk FROM per
        JOIN lab USING (customer_unique_id)
        LEFT JOIN cm USING (split, customer_unique_id) LEFT JOIN gm USING (split, customer_unique_id)),
m AS (SELECT {moments} FROM raw WHERE split = 'train'),
cc AS (SELECT city AS v, count(*) AS n FROM raw WHERE split = 'train' GROUP BY 1),
gc AS (SELECT category AS v, count(*) AS n FROM raw WHERE split = 'train' GROUP BY 1),
sc AS (SELECT raw.split, raw.customer_unique_id, {scaled}, CAST(coalesce(cc.n, 0) AS BIGINT) AS city_frequency,
              CAST(coalesce(gc.n, 0) AS BIGINT) AS category_frequency, CAST(churn_risk - 1 AS INTEGER) AS label
       FROM raw CROSS JOIN m LEFT JOIN cc ON cc.v = raw.city LEFT JOIN gc ON gc.v = raw.category)
SELECT * FROM sc"""
    )


# Reference SQL for classifier_training_sets.
CLASSIFIER_TRAINING_SETS_SQL = _training_sets_sql()

# Reference SQL for class_weights.
CLASS_WEIGHTS_SQL = f"""WITH ts AS ({CLASSIFIER_TRAINING_SETS_SQL}),
c AS (SELECT label, count(*) AS rows FROM ts WHERE split = 'train' GROUP BY 1)
SELECT label, rows, (1.0 / rows) / (SELECT sum(1.0 / rows) FROM c) AS weight FROM c"""
