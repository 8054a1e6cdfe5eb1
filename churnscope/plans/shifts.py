"""Lasting changes of the delivery time between two states."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.time import delivery_days
from churnscope.sources.tables import Tables, load_tables

#: Deliveries that a stretch needs, and the cost of one in variances times the logarithm of the lane's deliveries.
MIN_DELIVERIES = 30
PENALTY = 3.0


def weekly_deliveries(t: Tables) -> DataFrame:
    """(seller_state, customer_state, week, n, total, squares) of delivery days; an order counts once for each lane."""
    orders = t.get("order_headers").select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date")
    orders = orders.where("order_delivered_customer_date is not null").join(t.get("buyers").select("customer_id", "customer_state"), "customer_id")
    sold = t.get("order_lines").select("order_id", "seller_id").join(t.get("sellers").select("seller_id", "seller_state"), "seller_id")
    days = F.col("days")
    return (
        sold.select("order_id", "seller_state")
        .distinct()
        .join(orders, "order_id")
        .select("seller_state", "customer_state", F.trunc(F.to_date("order_purchase_timestamp"), "week").alias("week"), delivery_days().alias("days"))
        .groupBy("seller_state", "customer_state", "week")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(days).alias("total"), F.sum(days * days).alias("squares"))
    )


def stretches(n: list[int], total: list[int], squares: list[int], least: int = MIN_DELIVERIES, penalty: float = PENALTY) -> list[int]:
    """Where to cut a lane's weeks: the first week of each stretch, by the cheapest of all ways to cut.

    A stretch costs the squared differences from its mean and a fixed penalty, so a cut must
    explain more than chance would. Of equally cheap ways the one with the fewest, then
    the earliest cuts is taken. Sums of whole numbers keep the costs exact, whatever the
    level of the days.
    """
    sums = [(0, 0, 0)]
    for row in zip(n, total, squares, strict=True):
        sums.append(tuple(a + b for a, b in zip(sums[-1], row, strict=True)))
    count, days, square = sums[-1]
    if count < 2 * least:
        return [0]
    spread = (count * square - days * days) / count
    price = penalty * spread / count * math.log(count)
    same = 1e-9 * (spread + price)
    best: list[tuple[float, list[int]] | None] = [(0.0, [])]
    for end in range(1, len(sums)):
        found = None
        for start in range(end):
            k, s, q = (b - a for a, b in zip(sums[start], sums[end], strict=True))
            if k < least or best[start] is None:
                continue
            cost, cuts = best[start][0] + (k * q - s * s) / k + price, [*best[start][1], start]
            if found is None or cost < found[0] - same or (cost <= found[0] + same and (len(cuts), cuts) < (len(found[1]), found[1])):
                found = (cost, cuts)
        best.append(found)
    return best[-1][1]


def delivery_shifts(t: Tables, least: int = MIN_DELIVERIES, penalty: float = PENALTY) -> DataFrame:
    """One row per lane and stretch of weeks in which deliveries took about as long.

    Deliveries are summed by week before they are gathered by lane, so a task sees one
    row for each week, however busy the lane is.
    """

    def cut(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week", ignore_index=True)
        starts = stretches(*(weeks[c].tolist() for c in ("n", "total", "squares")), least, penalty)
        weeks["stretch"] = weeks.index.isin(starts).cumsum()
        out = weeks.groupby("stretch", as_index=False).agg(first_week=("week", "min"), deliveries=("n", "sum"), total=("total", "sum"))
        out["mean_days"] = out["total"] / out["deliveries"]
        return out.assign(seller_state=weeks["seller_state"].iloc[0], customer_state=weeks["customer_state"].iloc[0])[columns]

    schema = "seller_state string, customer_state string, stretch int, first_week date, deliveries long, mean_days double"
    columns = [c.split()[0] for c in schema.split(", ")]
    return weekly_deliveries(t).groupBy("seller_state", "customer_state").applyInPandas(cut, schema)


def delivery_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_shifts(load_tables(spark, data_dir, ("order_headers", "order_lines", "buyers", "sellers")))
