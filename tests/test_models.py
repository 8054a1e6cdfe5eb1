"""Clustering and classifiers on planted, well-separated data; metric tables by rule."""

import random
import threading

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnscope.operators import forest, stats
from churnscope.plans import clustering, rfm
from churnscope.plans.features import MODEL_FEATURES

KEY = "customer_unique_id"


def _groups(spark, n=60, seed=1):
    rng = random.Random(seed)
    centres = [(0.0, 0.0), (100.0, 0.0), (0.0, 100.0)]
    rows = []
    for g, (cx, cy) in enumerate(centres):
        size = n * (g + 1)  # distinct sizes so that numbering by size is unique
        for i in range(size):
            rows.append((f"g{g}-{i}", g, cx + rng.uniform(-1, 1), cy + rng.uniform(-1, 1)))
    return spark.createDataFrame(rows, "customer_unique_id string, truth int, x double, y double")


def test_kmeans_recovers_planted_groups(spark):
    df = _groups(spark)
    out = clustering.kmeans_assign(df, ["x", "y"], k=3).collect()
    pairs = {(r.truth, r.cluster) for r in out}
    assert len(pairs) == 3  # one cluster per group, up to renaming
    # Clusters are numbered by size: the largest planted group is cluster 0.
    assert {r.truth: r.cluster for r in out}[2] == 0


def test_sweep_inertia_falls_and_silhouette_is_bounded(spark):
    sweep = clustering.cluster_count_sweep(_groups(spark, 20), cols=["x", "y"], ks=[2, 3, 4]).collect()
    inertia = [r.inertia for r in sorted(sweep, key=lambda r: r.k)]
    assert inertia[0] > inertia[1]
    assert all(-1.0 <= r.silhouette <= 1.0 for r in sweep)


def test_consensus_groups_are_named_by_mean_risk(spark):
    risk = spark.createDataFrame(
        [(f"p{i}", 1 + i % 3) for i in range(90)], "customer_unique_id string, churn_risk int"
    )
    clusters = spark.createDataFrame([(f"p{i}", i % 3) for i in range(90)], "customer_unique_id string, labels int")
    out = clustering.consensus_segments(risk, clusters).collect()
    by_pair = {}
    for r in out:
        by_pair.setdefault((r.churn_risk, r.labels), set()).add(r.labels_final)
    assert all(len(v) == 1 for v in by_pair.values())
    names = {r.churn_risk: r.labels_decode for r in out}
    assert names[3] == "one-off" and names[1] == "loyal"


def _separable_sets(spark, n=40, seed=2):
    rng = random.Random(seed)
    rows = []
    for split in ("train", "test"):
        for label in range(3):
            for i in range(n):
                base = [label * 10.0 + rng.uniform(-1, 1) for _ in range(5)]
                rows.append((split, f"{split}-{label}-{i}", *base, label * 100 + i % 3, label * 50 + i % 2, label))
    cols = ", ".join(f"{c} double" for c in MODEL_FEATURES[:5])
    schema = f"split string, customer_unique_id string, {cols}, city_frequency bigint, category_frequency bigint, label int"
    return spark.createDataFrame(rows, schema)


def _noisy_sets(spark, n=3000, seed=8):
    """Made-up persons whose class follows two features, apart from one in ten."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.random() for _ in range(5)]
        label = int(x[0] > 0.5) + int(x[3] > 0.5) if rng.random() < 0.9 else rng.randrange(3)
        rows.append(("train" if i % 3 else "test", f"p{i}", *x, rng.randrange(9), rng.randrange(9), label))
    return spark.createDataFrame(rows, _separable_sets(spark, 1).schema)


def test_tree_grows_until_every_leaf_is_pure():
    rng = np.random.default_rng(3)
    codes = np.unique(rng.integers(0, forest.BINS, (2000, 7)).astype(np.uint8), axis=0)
    label, drawn = rng.integers(0, 3, len(codes)), rng.integers(0, 4, len(codes))
    tree = forest.grow(codes, label, drawn, 3, rng)
    votes = tree.votes[forest.leaves(tree, codes)]
    assert (votes.argmax(1) == label)[drawn > 0].mean() > 0.99


def test_squared_distance_to_own_centre(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0, 2.0]), 0), (Vectors.dense([4.0, 4.0]), 1)], ["features", "prediction"])
    got = df.select(clustering.squared_distance([[0.0, 0.0], [4.0, 1.0]]).alias("d")).collect()
    assert [r.d for r in got] == [5.0, 9.0]


def _wide(spark, n=150, seed=6):
    """Made-up profiles in which two features follow others closely and one is constant."""
    from churnscope.plans.features import WIDE_FEATURES

    rng = random.Random(seed)
    rows = []
    for i in range(n):
        own = {c: float(rng.randint(0, 50)) for c in WIDE_FEATURES}
        own |= {"payment_installments_mean": 2 * own["num_orders"] + rng.random(), "price_max": -own["price_mean"], "life_span": 3.0}
        rows.append((f"p{i}", *(own[c] for c in WIDE_FEATURES)))
    return spark.createDataFrame(rows, [KEY, *WIDE_FEATURES])


def test_scaled_clusters_drop_repeated_features_and_ignore_units(spark):
    wide = _wide(spark)
    labels, kept = clustering.scaled_customer_clusters(wide)
    assert kept[:3] == ["num_orders", "payment_value_mean", "price_mean"] and "life_span" not in kept and len(kept) == 13
    rows = labels.collect()
    assert {r.cluster for r in rows} == {0, 1, 2} and abs(sum(r.num_orders for r in rows)) < 1e-6
    dearer = wide.withColumns({c: 10 * F.col(c) for c in wide.columns if c.startswith("price")})
    again, same = clustering.scaled_customer_clusters(dearer)
    other = {r[KEY]: r for r in again.collect()}
    assert same == kept and all(abs(r[c] - other[r[KEY]][c]) < 1e-9 for r in rows for c in kept)


def test_every_cluster_is_used_where_most_profiles_are_alike(spark):
    rows = [(f"p{i}", 1.0 if i > 1 else 5.0 + 4 * i, 0.0) for i in range(400)]
    df = spark.createDataFrame(rows, "customer_unique_id string, x double, y double")
    for seed in range(3):
        model, _ = clustering.full_kmeans(df, ["x", "y"], seed=seed)
        assert sorted(round(c[0]) for c in model.clusterCenters()) == [1, 5, 9]


def test_alike_customers_are_one_cluster(spark):
    wide = _wide(spark, 1)
    labels, kept = clustering.scaled_customer_clusters(wide)
    assert kept == [] and [r.cluster for r in labels.collect()] == [0]


def test_one_short_aggregate_serves_all_correlations(spark):
    rng = random.Random(7)
    rows = [(float(i), None if i % 5 == 0 else rng.random(), 2.0, i % 7) for i in range(50)]
    df = spark.createDataFrame(rows, "d double, b double, c double, a long")
    pairs = stats.correlation_pairs(df, df.columns)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("covar_samp") <= 1
    found = {(r.feature_a, r.feature_b): r.r for r in pairs.collect()}
    full = [r for r in rows if r[1] is not None]
    assert found["b", "d"] == pytest.approx(np.corrcoef([r[0] for r in full], [r[1] for r in full])[0, 1])
    assert found["a", "d"] == pytest.approx(np.corrcoef([r[0] for r in rows], [r[3] for r in rows])[0, 1])
    assert len(found) == 6 and found["a", "c"] is None
    assert [r.r for r in stats.correlation_pairs(df.limit(0), df.columns).collect()] == [None] * 6


def test_cluster_sizes_join_the_tables_once(spark, small_dir, monkeypatch):
    loads = []
    for module in (clustering, rfm):
        load = module.load_fact_tables
        monkeypatch.setattr(module, "load_fact_tables", lambda *a, load=load: loads.append(a) or load(*a))
    sizes = clustering.cluster_sizes_job(spark, small_dir).collect()
    assert len(loads) == 1 and {r.source for r in sizes} == {"kmeans", "research", "consensus"}
