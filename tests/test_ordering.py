"""Global ranking, running sums and exact quantiles: exact and partition-independent."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnscope.operators.ordering import exact_quantiles, global_running, weighted_exact_quantiles
from churnscope.plans import segments

KEY = "k"


def _values(n=300, seed=7, hot=0.34):
    rng = random.Random(seed)
    # A third of the rows share one hot value; the rest are spread with ties.
    return [5.0 if rng.random() < hot else float(rng.randint(0, 40)) for _ in range(n)]


@pytest.mark.parametrize("ranges", [1, 3, 8, 17])
def test_running_sum_equals_a_sequential_scan(spark, ranges):
    values = _values()
    df = spark.createDataFrame([(f"{i:04d}", v) for i, v in enumerate(values)], "k string, v double")
    out = global_running(df, [F.col("v").desc(), F.col(KEY).asc()], sum_col="v", ranges=ranges)
    got = sorted((r._pos, r.k, r._running) for r in out.collect())
    expected = sorted(((-v, k) for k, v in ((f"{i:04d}", v) for i, v in enumerate(values))))
    running = 0.0
    for pos, ((neg_v, k), (g_pos, g_k, g_run)) in enumerate(zip(expected, got)):
        running += -neg_v
        assert (g_pos, g_k) == (pos, k)
        assert g_run == pytest.approx(running)


@pytest.mark.parametrize("ranges", [1, 5])
def test_exact_quantiles_match_numpy(spark, ranges):
    values = _values(200, seed=3)
    df = spark.createDataFrame([(f"{i:04d}", v) for i, v in enumerate(values)], "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "v", probs, key=KEY, ranges=ranges)
    assert got == pytest.approx(list(np.quantile(values, probs)))


def test_weighted_quantiles_match_numpy(spark):
    values = _values(500, seed=11)
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    probs = [0.1, 0.5, 0.9]
    assert weighted_exact_quantiles(df, "v", probs, ranges=4) == pytest.approx(list(np.quantile(values, probs)))


def test_abc_classes_do_not_depend_on_partitioning(spark, small_dir):
    from churnscope.plans.fact import clean_order_fact
    from churnscope.sources.tables import load_fact_tables

    per = segments.person_values(clean_order_fact(load_fact_tables(spark, small_dir)))
    total = per.agg(F.sum("monetary")).first()[0]
    results = []
    for ranges in (1, 6):
        ranked = global_running(
            per, [F.col("monetary").desc(), F.col("customer_unique_id").asc()], sum_col="monetary", ranges=ranges
        )
        out = segments.abc_columns(ranked, total).select("customer_unique_id", "cumulative_value", "abc_class")
        results.append(sorted(tuple(r) for r in out.collect()))
    assert results[0] == results[1]


def test_quantile_bins_match_pandas_qcut(spark):
    rng = random.Random(5)
    values = [float(rng.randint(1, 12)) for _ in range(120)]
    df = spark.createDataFrame([(f"p{i:03d}", v) for i, v in enumerate(values)], "customer_unique_id string, x double")
    edges = [float(e) for e in np.quantile(values, [0, 0.25, 0.5, 0.75, 1])]
    binned = segments._distinct_edge_bin(F.col("x"), [F.lit(e) for e in edges])
    got = [r.b for r in df.select("customer_unique_id", binned.alias("b")).orderBy("customer_unique_id").collect()]
    expected = pd.qcut(pd.Series(values), 4, labels=False, duplicates="drop").tolist()
    assert got == expected
