"""Episodes, waiting times and the forecast of returns on small tables worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from churnscope.plans import returns

START = dt.datetime(2018, 1, 1, 12)
COLUMNS = "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, payment_sequential int, payment_value decimal(12,2)"


def table(spark, orders):
    """A fact with the given (person, days after the start) orders, each paid twice over two reviews."""
    rows = []
    for i, (person, days) in enumerate(orders):
        for payment in (1, 2, 1, 2):
            rows.append((person, f"o{i}", START + dt.timedelta(days=days), payment, Decimal("1.50")))
    return spark.createDataFrame(rows, COLUMNS)


def test_episodes_end_after_exactly_thirty_days(spark):
    fact = table(spark, [("a", 0), ("a", 29.75), ("a", 59.5), ("a", 89.5), ("b", 5), ("b", 5)])
    got = [tuple(r)[:2] + tuple(r)[4:] for r in returns.purchase_episodes(fact).orderBy("customer_unique_id", "episode").collect()]
    assert got == [("a", 1, 3, Decimal("9.00"), None), ("a", 2, 1, Decimal("3.00"), 30), ("b", 1, 2, Decimal("6.00"), None)]


def test_waits_that_go_on_count_as_long_as_they_were_seen(spark):
    # First orders: a returns after 2 days, b after 2, c after 5; d is last seen 2 days before the end, e on the last day.
    fact = table(spark, [("a", 0), ("a", 2), ("b", 1), ("b", 3.5), ("c", 4), ("c", 9), ("d", 8), ("e", 10)])
    got = {(r.order_number, r.days): (r.at_risk, r.returned, round(r.still_away, 6)) for r in returns.time_to_return(fact).collect()}
    assert got == {(1, 2): (4, 2, 0.5), (1, 5): (1, 1, 0.0)}


def test_third_and_later_orders_share_a_curve(spark):
    fact = table(spark, [("a", d) for d in (0, 1, 2, 3, 4)])
    got = {(r.order_number, r.days): (r.at_risk, r.returned) for r in returns.time_to_return(fact).collect()}
    assert got == {(1, 1): (1, 1), (2, 1): (1, 1), (3, 1): (2, 2)}


@pytest.fixture(scope="module")
def buyers(spark):
    """Made-up persons: every tenth has bought monthly and goes on, the others bought once."""
    orders = []
    for i in range(300):
        first = i % 50
        orders += [(f"p{i}", first + 30 * k) for k in range(9 if i % 10 == 0 else 1)]
    return table(spark, orders)


def test_forecast_learns_who_comes_back(buyers):
    rows = returns.return_forecast(buyers).collect()
    assert len({(r.split, r.customer_unique_id) for r in rows}) == len(rows) == 600
    for split in ("train", "test"):
        own = [r for r in rows if r.split == split]
        regular = [r.probability for r in own if int(r.customer_unique_id[1:]) % 10 == 0]
        others = [r.probability for r in own if int(r.customer_unique_id[1:]) % 10]
        assert min(regular) > max(others) and all(0 <= r.probability <= 1 for r in own)
    train = [r for r in rows if r.split == "train"]
    assert sum(r.probability for r in train) == pytest.approx(sum(r.returned for r in train), abs=1)


def test_forecast_repeats_and_ignores_the_future(spark, buyers):
    def probabilities(fact):
        return {(r.split, r.customer_unique_id): r.probability for r in returns.return_forecast(fact).collect()}

    first = probabilities(buyers)
    assert probabilities(buyers.repartition(7)) == first
    assert probabilities(buyers.where("order_purchase_timestamp < timestamp_ntz'2018-07-01 00:00:00'")) == first


def test_forecast_without_returns_is_the_smoothed_share(spark):
    rows = returns.return_forecast(table(spark, [("a", 0), ("b", 1)])).collect()
    assert {r.probability for r in rows} == {0.25} and len(rows) == 4
    assert returns.return_forecast(table(spark, [("a", 0)]).limit(0)).count() == 0
