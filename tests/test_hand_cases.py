"""Hand-worked cases for bin edges, ties, nulls and fan-out."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope.functions.binning import equal_width_bin, quantile_bin
from churnscope.functions.time import elapsed_days, elapsed_seconds
from churnscope.operators.stats import percentile_edges, with_global
from churnscope.plans import cohorts, features, geo, history, reports, rfm, segments, timeline
from churnscope.plans.fact import clean_order_fact, order_fact, share_fact, stop_sharing
from churnscope.sources.schemas import TABLE_SCHEMAS
from churnscope.sources.tables import Tables, load_fact_tables

KEY = "customer_unique_id"


def ts(*args):
    return dt.datetime(*args)


def test_elapsed_days_floor_both_ways(spark):
    df = spark.createDataFrame(
        [(ts(2017, 1, 1, 23), ts(2017, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(elapsed_days("a", "b").alias("f"), elapsed_days("b", "a").alias("r")).first()
    assert (row.f, row.r) == (0, -1)


def test_elapsed_seconds(spark):
    df = spark.createDataFrame([(ts(2017, 1, 1), ts(2017, 1, 3, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(elapsed_seconds("a", "b")).first()[0] == 176_400


@pytest.mark.parametrize(
    "values,expected",
    [
        (list(range(1, 9)), [0, 0, 1, 1, 2, 2, 3, 3]),
        ([1, 1, 1, 1, 1, 1, 2, 5], [0, 0, 0, 0, 0, 0, 1, 1]),
        ([7, 7, 7], [None, None, None]),
    ],
)
def test_quantile_bins(spark, values, expected):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, x double")
    edges = df.agg(percentile_edges("x", [0, 0.25, 0.5, 0.75, 1]).alias("_e"))
    got = with_global(df, edges).select("i", quantile_bin("x", F.col("_e")).alias("b")).orderBy("i")
    assert [r.b for r in got.collect()] == expected


def test_quartile_edges_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 9)], "x double")
    edges = df.agg(percentile_edges("x", [0, 0.25, 0.5, 0.75, 1])).first()[0]
    assert edges == [1.0, 2.75, 4.5, 6.25, 8.0]


def test_equal_width_bins_put_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,)], "x double")
    got = df.select(equal_width_bin("x", F.lit(0.0), F.lit(10.0), 5).alias("b")).collect()
    assert [r.b for r in got] == [1, 2, 5]


def test_variant_a_ranks_do_not_merge_ties(spark):
    rows = [(f"p{i}", 0, f, f) for i, f in enumerate([1, 1, 1, 1, 1, 1, 2, 5])]
    rfm_df = spark.createDataFrame(rows, "customer_unique_id string, recency long, frequency long, monetary long")
    ranks = rfm.rfm_ranks(rfm_df).orderBy(KEY).collect()
    assert [r.f_rank for r in ranks] == [1, 1, 1, 1, 1, 1, 4, 4]


def test_equal_weighted_scores_share_a_class(spark):
    # (r, f, m) = (1, 3, 2) and (2, 2, 1) both weigh 1.8 (18 tenths).
    rows = [("a", 1, 3, 2), ("b", 2, 2, 1), ("c", 4, 4, 4), ("d", 1, 1, 1)]
    df = spark.createDataFrame(rows, "customer_unique_id string, r_rank int, f_rank int, m_rank int")
    scored = {r[KEY]: r for r in rfm.churn_risk(df).collect()}
    assert scored["a"].score_tenths == scored["b"].score_tenths == 18
    assert scored["a"].churn_risk == scored["b"].churn_risk


def _abc(spark, values, ranges=None):
    rows = [(f"p{i}", Decimal(v)) for i, v in enumerate(values)]
    per = spark.createDataFrame(rows, "customer_unique_id string, monetary decimal(22,2)")
    ranked = segments.global_running(
        per, [F.col("monetary").desc(), F.col(KEY).asc()], sum_col="monetary", ranges=ranges
    )
    total = sum(Decimal(v) for v in values)
    out = segments.abc_columns(ranked, total).orderBy(KEY).collect()
    return [r.abc_class for r in out]


@pytest.mark.parametrize(
    "values,expected",
    [
        ([50, 30, 15, 5], ["A", "A", "B", "C"]),
        ([90, 10], ["B", "C"]),
        ([40, 20, 20, 20], ["A", "A", "A", "C"]),
    ],
)
def test_abc_limits_are_inclusive(spark, values, expected):
    assert _abc(spark, values) == expected


def test_abc_zero_total_is_class_c(spark):
    assert _abc(spark, [0, 0]) == ["C", "C"]


@pytest.mark.parametrize(
    "payments,expected",
    [([10], "Single Purchase"), ([10, 10], "X"), ([0, 50, 100], "Y"), ([10, 110], "Z")],
)
def test_xyz_classes(spark, payments, expected):
    rows = [("p", Decimal(v)) for v in payments]
    fact = spark.createDataFrame(rows, "customer_unique_id string, payment_value decimal(12,2)")
    assert segments.xyz_classes(fact).first().x_category == expected


def test_mode_prefers_smallest_on_ties(spark):
    df = spark.createDataFrame([("p", v) for v in "bacba"], "customer_unique_id string, c string")
    assert df.groupBy(KEY).agg(features.modal("c")).first()[1] == "a"


def test_pearson_of_constant_column_is_null(spark):
    from churnscope.operators.stats import pearson

    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] is None


def _tables(spark, headers, lines, payments, reviews, buyers, products, sellers, translation):
    def make(name, rows):
        return spark.createDataFrame(rows, TABLE_SCHEMAS[name])

    return Tables(
        order_headers=make("order_headers", headers),
        order_lines=make("order_lines", lines),
        order_payments=make("order_payments", payments),
        order_reviews=make("order_reviews", reviews),
        buyers=make("buyers", buyers),
        products=make("products", products),
        sellers=make("sellers", sellers),
        category_translation=make("category_translation", translation),
    )


def _one_order(spark, extra_orders=()):
    t0 = ts(2018, 1, 10, 12)
    headers = [("o1", "c1", "delivered", t0, t0, t0, ts(2018, 1, 15), ts(2018, 1, 20))] + list(extra_orders)
    lines = [
        ("o1", 1, "pr1", "s1", t0, Decimal("30.00"), Decimal("5.00")),
        ("o1", 2, "pr1", "s1", t0, Decimal("30.00"), Decimal("5.00")),
    ]
    payments = [("o1", 1, "credit_card", 1, Decimal("60.00")), ("o1", 2, "voucher", 1, Decimal("40.00"))]
    reviews = [("r1", "o1", 5, None, None, ts(2018, 1, 16), ts(2018, 1, 17))]
    buyers = [("c1", "p1", 1000, "city", "ST")]
    products = [("pr1", "cat", 10, 100, 1, 100.0, 10.0, 10.0, 10.0)]
    sellers = [("s1", 2000, "town", "SS")]
    translation = [("cat", "category")]
    return _tables(spark, headers, lines, payments, reviews, buyers, products, sellers, translation)


def test_fan_out_of_one_order(spark):
    t = _one_order(spark)
    fact = clean_order_fact(t)
    assert fact.count() == 4
    a = rfm.rfm_counts(fact).first()
    assert (a.frequency, a.monetary) == (1, 4)
    b = segments.rfm_value(fact).first()
    assert (b.frequency, b.monetary) == (4, Decimal("200.00"))
    o = segments.rfm_value(fact, grain="order").first()
    assert (o.frequency, o.monetary) == (1, Decimal("100.00"))
    assert b.recency == 1 and a.recency == 0


def test_incomplete_orders_are_kept_by_the_fact_and_dropped_by_cleaning(spark):
    t0 = ts(2018, 2, 1)
    # Order o2 has no review; order o3 has no delivery date.
    extra = [
        ("o2", "c1", "delivered", t0, t0, t0, ts(2018, 2, 5), ts(2018, 2, 9)),
        ("o3", "c1", "shipped", t0, t0, t0, None, ts(2018, 2, 9)),
    ]
    t = _one_order(spark, extra)
    lines = t.order_lines.unionByName(
        spark.createDataFrame(
            [("o2", 1, "pr1", "s1", t0, Decimal("1.00"), Decimal("1.00")),
             ("o3", 1, "pr1", "s1", t0, Decimal("1.00"), Decimal("1.00"))],
            TABLE_SCHEMAS["order_lines"],
        )
    )
    payments = t.order_payments.unionByName(
        spark.createDataFrame(
            [("o2", 1, "boleto", 1, Decimal("2.00")), ("o3", 1, "boleto", 1, Decimal("2.00"))],
            TABLE_SCHEMAS["order_payments"],
        )
    )
    t = Tables(**{**t.__dict__, "order_lines": lines, "order_payments": payments})
    ids = {r.order_id for r in order_fact(t).collect()}
    assert {"o1", "o2", "o3"} <= ids
    assert {r.order_id for r in clean_order_fact(t).collect()} == {"o1"}


def test_cohort_example(spark):
    rows = [
        ("p", ts(2018, 1, 31)), ("p", ts(2018, 2, 1)), ("q", ts(2018, 1, 15)),
        ("r", ts(2018, 1, 2)), ("r", ts(2018, 4, 3)),
    ]
    fact = spark.createDataFrame(rows, "customer_unique_id string, order_purchase_timestamp timestamp_ntz")
    got = cohorts.cohort_retention(cohorts.cohort_counts(fact)).orderBy("cohort_index").collect()
    assert [(r.cohort_index, r.customers) for r in got] == [(0, 3), (1, 1), (3, 1)]
    assert [r.retention for r in got] == pytest.approx([1.0, 1 / 3, 1 / 3])


def test_regional_cohorts_with_a_mover(spark):
    rows = [
        ("p", "North", ts(2018, 1, 10)), ("p", "South", ts(2018, 2, 10)), ("q", "South", ts(2018, 2, 11)),
    ]
    fact = spark.createDataFrame(
        rows, "customer_unique_id string, customer_state string, order_purchase_timestamp timestamp_ntz"
    )
    got = cohorts.regional_cohort_retention(cohorts.regional_cohort_counts(fact)).collect()
    assert {r.customer_state for r in got} == {"South"}
    by_cell = {(r.cohort_month.month, r.cohort_index): r.retention for r in got}
    assert by_cell[(1, 1)] is None
    assert by_cell[(2, 0)] == 1.0


def test_timeline_fills_empty_months(spark):
    rows = [("p", ts(2018, 1, 5)), ("p", ts(2018, 3, 5))]
    fact = spark.createDataFrame(rows, "customer_unique_id string, order_purchase_timestamp timestamp_ntz")
    segs = spark.createDataFrame([("p", "A_X")], "customer_unique_id string, segment string")
    got = timeline.segment_timeline(fact, segs).orderBy("month_end").collect()
    assert [(r.month_end, r.rows) for r in got] == [
        (dt.date(2018, 1, 31), 1), (dt.date(2018, 2, 28), 0), (dt.date(2018, 3, 31), 1)
    ]


def test_location_is_a_mean_of_spelling_centroids(spark):
    geo_rows = [(1, 0.0, 0.0, "x", "S")] * 3 + [(1, 4.0, 4.0, "y", "S")]
    g = spark.createDataFrame(geo_rows, TABLE_SCHEMAS["geolocation"].simpleString())
    rows = spark.createDataFrame([("p", 1)], "customer_unique_id string, customer_zip_code_prefix int")
    loc = geo.customer_locations(rows, geo.zip_centroids(g)).first()
    assert (loc.lat, loc.lng) == (2.0, 2.0)


def test_class_weights(spark):
    labels = [0] * 60 + [1] * 30 + [2] * 10
    df = spark.createDataFrame([(x,) for x in labels], "label int")
    got = {r.label: r.weight for r in features.class_weights(df).collect()}
    assert got == pytest.approx({0: 1 / 9, 1: 2 / 9, 2: 6 / 9})


def test_z_score_uses_population_deviation(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "x double")
    got = [r.x for r in features.standardize(df, df, ["x"]).collect()]
    assert got == pytest.approx([-1.2247449, 0.0, 1.2247449])


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r.x for r in features.standardize(df, df, ["x"]).collect()] == [0.0, 0.0]


def test_frequency_encoding_uses_train_counts(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",)], "c string")
    test = spark.createDataFrame([("a",), ("c",)], "c string")
    got = {r.c: r.n for r in features.frequency_encode(test, train, "c", "n").collect()}
    assert got == {"a": 2, "c": 0}


def _delivery_rows(spark):
    # Order o1 has three fact rows (fan-out) and arrives on the estimated day,
    # late in the evening: on time. o2 arrives a day after its estimate: late.
    # o3 is early, in another state. s1 sells o1 and o2; s2 sells o3.
    rows = [
        ("o1", "s1", "SP", "SP", ts(2017, 3, 2), ts(2017, 3, 20, 23, 59), ts(2017, 3, 20), 5),
        ("o1", "s1", "SP", "SP", ts(2017, 3, 2), ts(2017, 3, 20, 23, 59), ts(2017, 3, 20), 5),
        ("o1", "s1", "SP", "SP", ts(2017, 3, 2), ts(2017, 3, 20, 23, 59), ts(2017, 3, 20), 3),
        ("o2", "s1", "SP", "SP", ts(2017, 3, 9), ts(2017, 3, 21, 0, 1), ts(2017, 3, 20), 1),
        ("o3", "s2", "RJ", "MG", ts(2017, 4, 1), ts(2017, 4, 5), ts(2017, 4, 10), 4),
    ]
    return spark.createDataFrame(
        rows,
        "order_id string, seller_id string, customer_state string, seller_state string, "
        "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz, review_score int",
    )


def test_delivery_vs_estimate_counts_each_order_once(spark):
    got = {
        (r.order_month, r.customer_state): (r.orders, r.late_orders, r.late_share)
        for r in reports.delivery_vs_estimate(_delivery_rows(spark)).collect()
    }
    assert got == {
        (dt.date(2017, 3, 1), "SP"): (2, 1, 0.5),
        (dt.date(2017, 4, 1), "RJ"): (1, 0, 0.0),
    }


def test_seller_scorecard_by_hand(spark):
    got = {r.seller_id: r for r in reports.seller_scorecard(_delivery_rows(spark)).collect()}
    s1, s2 = got["s1"], got["s2"]
    assert (s1.seller_state, s1.rows, s1.orders) == ("SP", 4, 2)
    # Delays over rows: 0, 0, 0 (o1) and +1 (o2); late share 1 of 4 rows.
    assert s1.mean_delay_days == pytest.approx(0.25)
    assert s1.late_share == pytest.approx(0.25)
    assert s1.mean_review_score == pytest.approx(3.5)
    assert (s2.rows, s2.orders, s2.mean_delay_days, s2.late_share) == (1, 1, -5.0, 0.0)


def test_cohort_value_adds_up_payments_per_acquired_customer(spark):
    rows = [
        ("a", ts(2018, 1, 5), "o1", 1, Decimal(100)),
        ("a", ts(2018, 1, 5), "o1", 1, Decimal(100)),  # the same payment on a second line
        ("b", ts(2018, 1, 9), "o2", 1, Decimal(50)),
        ("b", ts(2018, 3, 2), "o3", 1, Decimal(30)),
    ]
    fact = spark.createDataFrame(
        rows, f"{KEY} string, order_purchase_timestamp timestamp_ntz, order_id string, payment_sequential int, payment_value decimal(12,2)"
    )
    (row,) = cohorts.cohort_value(fact).collect()
    assert row.cohort_month == dt.date(2018, 1, 1)
    assert (row.customers, row.retention, row.value_per_customer) == ([2, None, 1], [1.0, None, 0.5], [75.0, 75.0, 90.0])


def test_later_purchases_never_change_earlier_labels(spark):
    def history_of(months):
        rows = [(f"p{m % 3}", ts(2018, m, 28), f"o{m}", "x") for m in months]
        fact = spark.createDataFrame(rows, f"{KEY} string, order_purchase_timestamp timestamp_ntz, order_id string, product_id string")
        return {(r.as_of, r[KEY]): tuple(r) for r in history.churn_risk_history(fact).collect()}

    short, long = history_of([1, 2, 5]), history_of([1, 2, 5, 6, 8])
    assert {k: long[k] for k in short} == short
    assert len([k for k in short if k[1] == "p1"]) == 5  # a row for every month end since January


def test_jobs_read_a_shared_fact_with_the_same_results(spark, odd_dir):
    jobs = (rfm.rfm_counts_job, cohorts.cohort_counts_job, geo.customer_locations_job, timeline.segment_timeline_job, reports.top_locations_job)
    joined = [sorted(map(str, job(spark, odd_dir).collect())) for job in jobs]

    def joins():
        return clean_order_fact(load_fact_tables(spark, odd_dir))._jdf.queryExecution().executedPlan().toString().count("Join")

    written = share_fact(spark, odd_dir)
    try:
        assert joins() == 0
        assert [sorted(map(str, job(spark, odd_dir).collect())) for job in jobs] == joined
    finally:
        stop_sharing(spark, odd_dir)
    assert joins() > 0 and written.count() == order_fact(load_fact_tables(spark, odd_dir)).count()
