"""Shifts of delivery times, overdue orders from streams, nearest sellers and customer reach."""

import datetime as dt
import itertools
import math
import random

import pytest

from churnscope.plans import reach, shifts
from churnscope.sources.schemas import TABLE_SCHEMAS
from churnscope.sources.tables import Tables
from churnscope.streaming import overdue
from helpers import duck_for, duck_rows


def sums(weeks):
    return [len(w) for w in weeks], [sum(w) for w in weeks], [sum(x * x for x in w) for w in weeks]


def cheapest(weeks, least, penalty):
    """All ways to cut, priced one by one."""
    days = [x for w in weeks for x in w]
    mean = sum(days) / len(days)
    price = penalty * sum((x - mean) ** 2 for x in days) / len(days) * math.log(len(days))
    best = None
    for size in range(len(weeks)):
        for cuts in itertools.combinations(range(1, len(weeks)), size):
            parts = [[x for w in weeks[a:b] for x in w] for a, b in itertools.pairwise([0, *cuts, len(weeks)])]
            if all(len(p) >= least for p in parts):
                cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + price * len(parts)
                if best is None or cost < best[0] - 1e-6:
                    best = (cost, [0, *cuts])
    return best[1] if best else [0]


def test_stretches_match_all_ways_to_cut():
    rng = random.Random(1)
    for _ in range(60):
        level = rng.choice([0, 0, 4, 9])
        weeks = [[5 + level * (i // 4) + rng.randint(0, 3) for _ in range(rng.randint(1, 6))] for i in range(rng.randint(1, 9))]
        penalty = rng.choice([0.0, 0.2, 1.0])
        assert shifts.stretches(*sums(weeks), 4, penalty) == cheapest(weeks, 4, penalty)
        assert shifts.stretches(*sums([[x + 1 for x in w] for w in weeks]), 4, penalty) == cheapest(weeks, 4, penalty)


def test_a_planted_shift_is_found_and_a_flat_lane_has_none():
    rng = random.Random(2)
    flat = [[10 + rng.randint(-2, 2) for _ in range(12)] for _ in range(40)]
    slower = [[x + 6 * (i >= 23) for x in w] for i, w in enumerate(flat)]
    assert shifts.stretches(*sums(flat)) == [0] and shifts.stretches(*sums(slower)) == [0, 23]
    assert shifts.stretches(*sums([[7] * 50] * 9)) == [0]


def test_shifts_of_a_lane(spark):
    monday = dt.datetime(2018, 1, 1, 9)
    headers, lines = [], []
    for i in range(120):
        bought = monday + dt.timedelta(days=7 * (i // 20) + i % 5)
        took = dt.timedelta(days=5 if i < 60 else 15, hours=i % 20)
        headers.append((f"o{i}", "c", "delivered", bought, None, None, bought + took, bought))
        lines += [(f"o{i}", k, "p", f"s{k}", bought, None, None) for k in (1, 2)]  # both sellers are in one state
    frame = lambda name, rows: spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    t = Tables(
        order_headers=frame("order_headers", headers),
        order_lines=frame("order_lines", lines),
        buyers=frame("buyers", [("c", "u", 1, "x", "BB")]),
        sellers=frame("sellers", [("s1", 1, "x", "AA"), ("s2", 2, "y", "AA")]),
    )
    got = sorted(tuple(r) for r in shifts.delivery_shifts(t).collect())
    assert got == [("AA", "BB", 1, dt.date(2018, 1, 1), 60, 5.0), ("AA", "BB", 2, dt.date(2018, 1, 22), 60, 15.0)]


DAY = dt.datetime(2018, 5, 1)


def test_overdue_orders_once_and_state_forgotten(spark, scratch_dir):
    at = lambda days, hours=0: DAY + dt.timedelta(days=days, hours=hours)
    portions = [
        # The deliveries are ahead of the orders, then behind them.
        ([("late", "c1", at(3), at(0)), ("lost", "c2", at(3), at(0))], [("early", None, None, at(1)), ("future", None, None, at(2))]),
        ([("early", "c3", at(2), at(0, 1)), ("exact", "c4", at(4), at(1)), ("future", "c5", at(90), at(1))], []),
        ([("open", "c6", at(50), at(5)), ("passed", "c7", at(4), at(5)), (None, None, None, at(6))], [("late", None, None, at(3, 5)), ("exact", None, None, at(4))]),
        ([("next", "c8", at(60), at(9)), (None, None, None, at(10))], [(None, None, None, at(10))]),
    ]
    seen = []
    for placed, delivered in portions:
        for side, rows in (("placed", placed), ("delivered", delivered)):
            spark.createDataFrame(rows, overdue.MESSAGE_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/{side}")
        query = overdue.start(spark, f"{scratch_dir}/placed", f"{scratch_dir}/delivered", scratch_dir)  # starts again from its checkpoint
        query.awaitTermination()
        seen.append(sorted(tuple(r) for r in overdue.reports(spark, scratch_dir).collect()))
    assert seen[1] == []  # the deliveries have only got to the second day
    assert seen[-1] == [("exact", "c4", at(4)), ("late", "c1", at(3)), ("lost", "c2", at(3)), ("passed", "c7", at(4))]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2  # "open" and "next" aren't due yet


def test_many_orders_are_followed_in_groups(spark, scratch_dir):
    orders = spark.range(3000).selectExpr("string(id) order_id", "'c' customer_id", "timestamp_ntz'2018-05-01' + make_dt_interval(if(id % 10 = 0, 3, 90)) due", "timestamp_ntz'2018-05-01' at")
    end = spark.createDataFrame([(None, None, None, DAY + dt.timedelta(days=9))], overdue.MESSAGE_SCHEMA)
    orders.union(end).write.parquet(f"{scratch_dir}/placed")
    end.write.parquet(f"{scratch_dir}/delivered")
    query = overdue.start(spark, f"{scratch_dir}/placed", f"{scratch_dir}/delivered", scratch_dir)
    query.awaitTermination()
    assert sorted(int(r.order_id) for r in overdue.reports(spark, scratch_dir).collect()) == list(range(0, 3000, 10))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= overdue.GROUPS


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reach_is_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reach.customer_reach_job(spark, data_dir).collect()}
    exact = {r[:3]: r[3:] for r in duck_rows(duck_for(data_dir), reach.CUSTOMER_REACH_SQL)[1]}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= max(1, 0.05 * b) and (a == 0) == (b == 0) for k in exact for a, b in zip(found[k], exact[k], strict=True))


def test_reach_of_any_period_comes_from_the_summaries(spark):
    rows = [("u", DAY, "A", "x"), ("u", DAY + dt.timedelta(days=3), "B", "x"), ("v", DAY + dt.timedelta(days=9), "A", "y")]
    fact = spark.createDataFrame(rows, "customer_unique_id string, order_purchase_timestamp timestamp_ntz, customer_state string, product_category_name_english string")
    daily = reach.daily_reach(fact)
    assert reach.reach_between(daily, "2018-05-01", "2018-05-05").first().customers == 1
    assert {tuple(r) for r in reach.reach_between(daily, "2018-05-01", "2018-05-10", ["customer_state"]).collect()} == {("A", 2), ("B", 1)}
