"""Orders whose estimated delivery date passes without a delivery, found while both arrive as streams.

Two streams of messages are read together: ``placed`` orders with the time they are
due, and ``delivered`` ones. Each order is remembered until it is delivered in time or
reported. A report waits for the watermark, which follows the slower of the
two streams: only when both have passed an order's due time can no earlier delivery
be on its way. Progress and state live in the query's checkpoint and reports in a
table that ignores repeated attempts, so a stopped query goes on where it was.

Messages without an order only say that a stream has got so far in time. Send them
where a stream can fall silent, or the other one waits for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: ``due`` is null in messages of deliveries.
MESSAGE_SCHEMA = "order_id string, customer_id string, due timestamp_ntz, at timestamp_ntz"
REPORT_SCHEMA = "order_id string, customer_id string, due timestamp_ntz"

#: Messages of one instant may come in two portions; the watermark stays this far behind them.
DELAY = "1 second"

#: Orders are followed in groups by a hash of their id, since a call for each order takes far longer than its work.
#: A checkpoint goes on only with the number of groups it was started with.
GROUPS = 1024
STATE_FIELDS = ("order_id", "customer_id", "due", "delivered")

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _millis(time: str) -> Column:
    """Milliseconds on the zone-free clock."""
    return F.expr(f"timestampdiff(MILLISECOND, {_EPOCH}, {time})")


def _watched(messages: DataFrame) -> DataFrame:
    timed = messages.select("order_id", "customer_id", _millis("due").alias("due"), _millis("at").alias("at"), F.timestamp_millis(_millis("at")).alias("clock"))
    return timed.withWatermark("clock", DELAY)


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the due times and first deliveries of one group's orders until they are settled."""
    orders = pd.DataFrame(dict(zip(STATE_FIELDS, state.get if state.exists else ([], [], [], []), strict=True)))
    if not state.hasTimedOut:
        new = pd.concat(list(batches))
        new = new[new["order_id"].notna()]
        new = new.assign(delivered=new["at"].where(new["due"].isna()))[list(STATE_FIELDS)]
        orders = (pd.concat([orders, new]) if len(orders) else new).astype({"due": float, "delivered": float})
        orders = orders.groupby("order_id", as_index=False, sort=False).agg({"customer_id": "last", "due": "last", "delivered": "min"})
    in_time = orders["delivered"] < orders["due"]
    overdue = ~in_time & (orders["due"] - 1 <= state.getCurrentWatermarkMs())
    # Without a due time only the delivery is known: the other stream is behind.
    waiting = orders[~in_time & ~overdue]
    if len(waiting):
        state.update(tuple(waiting[field].tolist() for field in STATE_FIELDS))
        if waiting["due"].notna().any():
            state.setTimeoutTimestamp(int(waiting["due"].min()) - 1)  # runs out as soon as the watermark reaches the first due time
    elif state.exists:
        state.remove()
    if overdue.any():
        yield orders.loc[overdue, ["order_id", "customer_id", "due"]].astype({"due": "int64"})


def overdue_deliveries(placed: DataFrame, delivered: DataFrame) -> DataFrame:
    """(order_id, customer_id, due) from two streams of messages, once for every overdue order.

    An order delivered exactly at its due time is overdue.
    """
    reports = (
        _watched(placed)
        .union(_watched(delivered))
        .withColumn("group", F.pmod(F.xxhash64("order_id"), F.lit(GROUPS)))
        .groupBy("group")
        .applyInPandasWithState(
            _follow,
            outputStructType="order_id string, customer_id string, due long",
            stateStructType="order_id array<string>, customer_id array<string>, due array<double>, delivered array<double>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    return reports.select("order_id", "customer_id", F.expr(f"timestampadd(MILLISECOND, due, {_EPOCH})").alias("due"))


def start(spark: SparkSession, placed_path: str, delivered_path: str, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Follow two folders of Parquet messages; ``state_dir`` holds the checkpoint and the reports."""
    placed, delivered = (spark.readStream.schema(MESSAGE_SCHEMA).parquet(path) for path in (placed_path, delivered_path))
    writer = overdue_deliveries(placed, delivered).writeStream.outputMode("append").format("parquet")
    writer = writer.option("path", f"{state_dir}/reports").option("checkpointLocation", f"{state_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def reports(spark: SparkSession, state_dir: str) -> DataFrame:
    """All reports so far."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{state_dir}/reports")


# Reference SQL for overdue_deliveries over the order headers.
OVERDUE_DELIVERIES_SQL = """
WITH o AS (SELECT order_id, customer_id, order_purchase_timestamp AS placed, order_delivered_customer_date AS delivered,
                  order_estimated_delivery_date::DATE::TIMESTAMP + INTERVAL 1 DAY AS due
           FROM order_headers WHERE order_status NOT IN ('canceled', 'unavailable'))
SELECT order_id, customer_id, due FROM o
WHERE (delivered IS NULL OR delivered >= due) AND due <= (SELECT max(placed) FROM o)
"""
