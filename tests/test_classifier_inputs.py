"""The out-of-time split and the defaults of the boosted classifier."""

import inspect
import time

from churnscope.plans import features


def test_split_does_not_move_with_the_machines_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        rows = [("before", "2018-06-30 23:59:59"), ("after", "2018-07-01 00:00:00"), ("night", "2018-07-01 02:00:00"), ("none", None)]
        fact = spark.createDataFrame(rows, "customer_unique_id string, at string").selectExpr(
            "customer_unique_id",
            "cast(at as timestamp_ntz) as order_delivered_customer_date",
            "1 as payment_value",
            "1 as payment_installments",
            "1 as price",
            "5 as review_score",
            f"'x' as {features.CITY}",
            f"'y' as {features.CATEGORY}",
        )
        got = {r.customer_unique_id: r.split for r in features.split_features(fact).collect()}
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == {"before": "train", "after": "test", "night": "test"}
