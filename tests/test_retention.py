"""The effect of late deliveries, campaign groups and drifting data on small tables worked out by hand."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from churnscope.plans import drift, retention
from churnscope.sources.schemas import TABLE_SCHEMAS

START = dt.datetime(2017, 3, 1, 12)


def order(person, number, day, delivered, estimated, state="SP"):
    at = [START + dt.timedelta(days=d) for d in (day, delivered, estimated)]
    return (person, f"{person}{number}", *at, state)


def test_late_customers_are_compared_with_peers_of_their_state_and_month(spark):
    rows = [
        order("a", 1, 0, 9, 8), order("a", 2, 100, 101, 120),  # late, returned
        order("b", 1, 1, 9, 8), order("b", 2, 189, 190, 199),  # late, back exactly 180 days after the delivery
        order("c", 1, 2, 8, 8), order("c", 2, 5, 9, 9),  # punctual; the second order came before the delivery
        order("d", 1, 3, 8, 9), order("d", 2, 60, 61, 70),  # punctual, returned
        order("e", 1, 4, 9, 8, "RJ"),  # late, without peers
        order("f", 1, 300, 321, 320), order("g", 1, 500, 501, 510),  # delivered too late to be followed, or the last
        order("h", 1, 40, 50, 49), order("i", 1, 41, 45, 49),  # another month: late and punctual, neither returned
    ]
    columns = "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, customer_state string"
    fact = spark.createDataFrame(rows + rows[:3], columns)
    (got,) = retention.late_delivery_effect(fact).collect()
    assert (got.customer_state, got.late_customers) == ("SP", 3)
    assert (got.late_return_rate, got.peer_return_rate) == (pytest.approx(1 / 3), pytest.approx(1 / 3))
    assert retention.late_delivery_effect(fact.limit(0)).count() == 0


def test_campaign_groups_are_pairs_of_customers_who_spent_alike(spark):
    people = [(f"p{i:04}", "A_X" if i % 3 else "B_Y", Decimal(i * 7 % 50)) for i in range(3001)]
    table = spark.createDataFrame(people, "customer_unique_id string, segment string, monetary decimal(12,2)")
    got = sorted(map(tuple, retention.campaign_groups(table).collect()))
    assert got == sorted(map(tuple, retention.campaign_groups(table.repartition(7, "monetary")).collect()))
    want, firsts = [], set()
    for segment in ("A_X", "B_Y"):
        ranked = sorted((-m, p) for p, s, m in people if s == segment)
        want += [(p, segment, i // 2 + 1) for i, (_, p) in enumerate(ranked)]
        firsts |= {p for _, p in ranked[: len(ranked) // 2 * 2 : 2]}
    assert [r[:3] for r in got] == sorted(want)
    pairs = Counter((r[1], r[2]) for r in got)
    assert all(n == 1 for key, n in Counter(r[1:] for r in got).items() if pairs[key[:2]] == 2)
    assert 0.44 < sum(r[3] == "mail" for r in got if r[0] in firsts) / len(firsts) < 0.56
    assert got != sorted(map(tuple, retention.campaign_groups(table, "spring").collect()))


def test_drift_compares_a_month_with_the_one_before(spark):
    types = {f.name: f.dataType.simpleString() for schema in TABLE_SCHEMAS.values() for f in schema}
    used = (drift.TS, *drift.TEXTS, *drift.NUMBERS)

    def row(month, state, score):
        return tuple({drift.TS: dt.datetime(2018, month, 5), "customer_state": state, "review_score": score}.get(c) for c in used)

    rows = [row(1, "SP", 1), row(1, "SP", 5), row(2, "SP", 2), row(2, "RJ", 5), row(2, None, 5), row(4, "SP", 5), tuple(None for _ in used)]
    fact = spark.createDataFrame(rows + rows, ", ".join(f"{c} {types[c]}" for c in used))
    got = {(r.month.month, r.column_name): (round(r.null_share, 6), r.distance) for r in drift.data_drift(fact).collect()}
    assert len(got) == 45
    assert got[1, "customer_state"] == (0, None) and got[4, "review_score"] == (0, None)
    assert got[2, "customer_state"] == (0.333333, pytest.approx(0.5))
    assert got[2, "review_score"] == (0, pytest.approx(0.5))
    assert got[2, "price"] == (1, None)
