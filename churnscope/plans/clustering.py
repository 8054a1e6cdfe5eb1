"""Customer clustering with MLlib k-means.

* ``kmeans_segments`` - k = 3 over the eight unscaled profile features
* ``cluster_labels`` - k = 3 over the six kept wide-profile features
* ``scaled_customer_clusters`` - k = 3 over standardised wide features that don't repeat each other
* ``cluster_count_sweep`` - inertia and mean silhouette for k = 2..7
* ``cluster_sizes`` - persons per cluster of each clustering
* ``consensus_segments`` - k = 3 over (churn risk, research cluster) pairs

Cluster ids are arbitrary, so clusters are renumbered by size (largest is 0);
consensus groups are numbered by their mean churn risk (highest is 0) and
named one-off, potentially loyal and loyal. The consensus clustering runs on
the distinct (risk, cluster) pairs weighted by their person counts - at most
nine points - and is joined back, so persons with equal pairs always share a
group. Only cluster centres and size tables reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators.stats import union_all
from churnscope.plans.features import (
    KEPT_FEATURES,
    PROFILE_FEATURES,
    WIDE_FEATURES,
    customer_profiles,
    standardize,
    uncorrelated_features,
    wide_profiles,
)
from churnscope.plans.fact import clean_order_fact
from churnscope.plans.rfm import LABEL_SCHEMA, churn_risk_labels_job
from churnscope.session import materialized, new_output_dir
from churnscope.sources.files import read_labels, write_csv, write_labels
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"
SEED = 42
CONSENSUS_NAMES = ("one-off", "potentially loyal", "loyal")
SHARED_COLUMNS = (
    KEY,
    "order_id",
    "product_id",
    "order_purchase_timestamp",
    "payment_value",
    "payment_installments",
    "price",
    "review_score",
    "product_category_name_english",
    "customer_city",
)


def _vectors(df: DataFrame, cols) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features")
    return assembler.transform(df)


def fit_kmeans(df: DataFrame, cols, k: int = 3, seed: int = SEED, max_iter: int = 300, weight_col: str | None = None):
    data = _vectors(df, cols)
    km = KMeans(k=k, seed=seed, maxIter=max_iter, distanceMeasure="euclidean", featuresCol="features")
    if weight_col:
        km = km.setWeightCol(weight_col)
    return km.fit(data), data


def number_by_size(assigned: DataFrame, raw_col: str = "prediction", out_col: str = "cluster") -> DataFrame:
    """Renumber cluster ids so that 0 is the largest cluster (ties by raw id)."""
    sizes = assigned.groupBy(raw_col).agg(F.count(F.lit(1)).alias("_n"))
    # One row per cluster: a bounded table.
    order = Window.orderBy(F.col("_n").desc(), F.col(raw_col).asc())
    codes = sizes.select(raw_col, (F.row_number().over(order) - 1).cast("int").alias(out_col))
    return assigned.join(F.broadcast(codes), raw_col).drop(raw_col)


def kmeans_assign(df: DataFrame, cols, k: int = 3, seed: int = SEED, out_col: str = "cluster") -> DataFrame:
    model, data = fit_kmeans(df, cols, k, seed)
    assigned = model.transform(data).drop("features")
    return number_by_size(assigned, "prediction", out_col)


def kmeans_segments(profiles: DataFrame, k: int = 3) -> DataFrame:
    return kmeans_assign(profiles, PROFILE_FEATURES, k).select(KEY, "cluster")


def cluster_labels(wide: DataFrame, k: int = 3) -> DataFrame:
    kept = wide.select(KEY, *KEPT_FEATURES)
    return kmeans_assign(kept, KEPT_FEATURES, k, out_col="labels").select(KEY, *KEPT_FEATURES, "labels")


#: The order in which features are considered: those that describe a customer best come first.
SCALED_ORDER = (
    "num_orders",
    "payment_value_mean",
    "payment_installments_mean",
    "price_mean",
    "review_score_mean",
    "life_span",
    "most_frequent_product_category",
    "customer_city",
)


def full_kmeans(profiles: DataFrame, cols, k: int = 3, seed: int = SEED):
    """A k-means model with ``k`` clusters in use wherever there are ``k`` different profiles.

    The usual start samples a few candidates, which can be too few different ones where
    most profiles are alike. Then the different profiles, weighted by their number, start anew.
    """
    data = _vectors(profiles, cols)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-6).fit(data)
    if len(model.clusterCenters()) == k and min(model.summary.clusterSizes) > 0:
        return model, data
    different = _vectors(profiles.groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias("_weight")), cols)
    return KMeans(k=k, seed=seed, maxIter=300, tol=1e-6, initMode="random", weightCol="_weight").fit(different), data


def scaled_customer_clusters(wide: DataFrame, k: int = 3, limit: float = 0.8) -> tuple[DataFrame, list[str]]:
    """(person, the kept features scaled, cluster), and the names of the kept features.

    Every kept feature has mean 0 and deviation 1, so none outweighs the others because
    of its unit. Without a feature that varies, everyone is in cluster 0.
    """
    kept = uncorrelated_features(wide, [*SCALED_ORDER, *(c for c in WIDE_FEATURES if c not in SCALED_ORDER)], limit)
    if not kept:
        return wide.select(KEY, F.lit(0).alias("cluster")), kept
    scaled = materialized(standardize(wide.select(KEY, *kept), wide, kept), "scaled_profiles")
    model, data = full_kmeans(scaled, kept, k)
    return number_by_size(model.transform(data).drop("features")).select(KEY, *kept, "cluster"), kept


def squared_distance(centres) -> Column:
    """Squared distance from the column ``features`` to the centre that ``prediction`` numbers."""
    places = F.array(*[F.array(*[F.lit(float(x)) for x in centre]) for centre in centres])
    own = F.get(places, F.col("prediction"))
    squares = F.zip_with(vector_to_array("features"), own, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)


def cluster_count_sweep(features: DataFrame, cols=KEPT_FEATURES, ks=range(2, 8)) -> DataFrame:
    """Inertia and mean squared-distance silhouette for each k."""
    data = materialized(_vectors(features, cols).select("features"))
    evaluator = ClusteringEvaluator(distanceMeasure="squaredEuclidean", featuresCol="features")
    rows = []
    for k in ks:
        model = KMeans(k=k, seed=SEED, maxIter=300, featuresCol="features").fit(data)
        predicted = model.transform(data)
        inertia = predicted.agg(F.sum(squared_distance(model.clusterCenters()))).first()[0]
        rows.append((int(k), float(inertia), float(evaluator.evaluate(predicted))))
    spark = features.sparkSession
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


def consensus_segments(risk: DataFrame, clusters: DataFrame, k: int = 3) -> DataFrame:
    joined = risk.select(KEY, "churn_risk").join(clusters.select(KEY, "labels"), KEY)
    pairs = joined.groupBy("churn_risk", "labels").agg(F.count(F.lit(1)).cast("double").alias("_w"))
    model, data = fit_kmeans(pairs, ("churn_risk", "labels"), k, weight_col="_w")
    grouped = model.transform(data).drop("features")
    stats = grouped.groupBy("prediction").agg(
        (F.sum(F.col("churn_risk") * F.col("_w")) / F.sum("_w")).alias("_mean_risk")
    )
    order = Window.orderBy(F.col("_mean_risk").desc(), F.col("prediction").asc())
    names = F.array(*[F.lit(n) for n in CONSENSUS_NAMES])
    # The group of the lowest risk has the last name, also when fewer groups than k form.
    rank = F.row_number().over(order)
    last = F.row_number().over(Window.orderBy(F.col("_mean_risk").asc(), F.col("prediction").desc())) == 1
    codes = stats.select(
        "prediction", F.when((rank > 1) & last, F.lit(k - 1)).otherwise(rank - 1).cast("int").alias("labels_final")
    ).withColumn("labels_decode", F.element_at(names, F.col("labels_final") + 1))
    pair_groups = grouped.join(codes, "prediction").select("churn_risk", "labels", "labels_final", "labels_decode")
    return joined.join(F.broadcast(pair_groups), ["churn_risk", "labels"]).select(
        KEY, F.col("churn_risk").cast("int"), F.col("labels").cast("int"), "labels_final", "labels_decode"
    )


def cluster_sizes(results: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    parts = [
        df.groupBy(F.col(col).cast("int").alias("cluster"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(F.lit(source).alias("source"), "cluster", "customers")
        for source, (df, col) in results.items()
    ]
    return union_all(parts)


CLUSTER_LABEL_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("num_orders", T.LongType()),
        T.StructField("price_mean", T.DoubleType()),
        T.StructField("review_score_mean", T.DoubleType()),
        T.StructField("life_span", T.LongType()),
        T.StructField("most_frequent_product_category", T.IntegerType()),
        T.StructField("customer_city", T.IntegerType()),
        T.StructField("labels", T.IntegerType()),
    ]
)
SEGMENT_LABEL_SCHEMA = T.StructType([T.StructField(KEY, T.StringType()), T.StructField("cluster", T.IntegerType())])


# ---- jobs -----------------------------------------------------------------


def _clean(spark, data_dir):
    return clean_order_fact(load_fact_tables(spark, data_dir))


def _shared_clean(spark, data_dir):
    """The clean fact's columns that profiles and risk labels read, written once for several jobs."""
    return materialized(_clean(spark, data_dir).select(*SHARED_COLUMNS), "clean_fact")


def kmeans_segments_job(
    spark: SparkSession, data_dir: str, out_path: str | None = None, fact: DataFrame | None = None
) -> DataFrame:
    """Cluster the profiles and write (person, cluster) labels as JSON lines."""
    profiles = materialized(customer_profiles(_clean(spark, data_dir) if fact is None else fact))
    labels = kmeans_segments(profiles)
    path = out_path or new_output_dir(spark, "kmeans_segments")
    write_labels(labels, KEY, "cluster", path)
    return read_labels(spark, path, SEGMENT_LABEL_SCHEMA)


def cluster_labels_job(
    spark: SparkSession, data_dir: str, out_path: str | None = None, fact: DataFrame | None = None
) -> DataFrame:
    """Cluster the kept wide features and write them with the labels as CSV."""
    wide = materialized(wide_profiles(_clean(spark, data_dir) if fact is None else fact))
    labels = cluster_labels(wide)
    path = out_path or new_output_dir(spark, "cluster_labels")
    write_csv(labels, path)
    return read_labels(spark, path, CLUSTER_LABEL_SCHEMA, fmt="csv")


def scaled_customer_clusters_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Cluster the scaled features, write them with the labels as CSV, and return them with the features in one array."""
    wide = materialized(wide_profiles(_clean(spark, data_dir)))
    labels, kept = scaled_customer_clusters(wide)
    path = out_path or new_output_dir(spark, "scaled_customer_clusters")
    write_csv(labels, path)
    written = read_labels(spark, path, labels.schema, fmt="csv")
    return written.select(KEY, F.array(*kept).cast("array<double>").alias("features"), "cluster")


def cluster_count_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = materialized(wide_profiles(_clean(spark, data_dir)))
    return cluster_count_sweep(wide.select(*KEPT_FEATURES))


CONSENSUS_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("churn_risk", T.IntegerType()),
        T.StructField("labels", T.IntegerType()),
        T.StructField("labels_final", T.IntegerType()),
        T.StructField("labels_decode", T.StringType()),
    ]
)


def consensus_segments_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the label jobs, read their files back, combine and write CSV."""
    risk_path = new_output_dir(spark, "churn_risk_labels")
    cluster_path = new_output_dir(spark, "cluster_labels")
    fact = _shared_clean(spark, data_dir)
    churn_risk_labels_job(spark, data_dir, risk_path, fact)
    cluster_labels_job(spark, data_dir, cluster_path, fact)
    risk = read_labels(spark, risk_path, LABEL_SCHEMA)
    clusters = read_labels(spark, cluster_path, CLUSTER_LABEL_SCHEMA, fmt="csv")
    consensus = consensus_segments(risk, clusters)
    path = out_path or new_output_dir(spark, "consensus_segments")
    write_csv(consensus, path)
    return read_labels(spark, path, CONSENSUS_SCHEMA, fmt="csv")


def cluster_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _shared_clean(spark, data_dir)
    segments = kmeans_segments_job(spark, data_dir, fact=fact)
    research = cluster_labels_job(spark, data_dir, fact=fact)
    risk = churn_risk_labels_job(spark, data_dir, fact=fact)
    consensus = consensus_segments(risk, research)
    return cluster_sizes(
        {
            "kmeans": (segments, "cluster"),
            "research": (research, "labels"),
            "consensus": (consensus, "labels_final"),
        }
    )
