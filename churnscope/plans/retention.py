"""What keeps customers: the effect of a late first delivery, and groups to measure a campaign with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.time import add_days, month_start
from churnscope.operators.ordering import global_running
from churnscope.operators.stats import with_aggregates, with_global
from churnscope.plans.fact import clean_order_fact, with_fact_ctes
from churnscope.plans.segments import customer_segments
from churnscope.session import materialized
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"
TS = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

#: Days after the first delivery in which another purchase counts as a return.
RETURN_DAYS = 180


def first_deliveries(fact: DataFrame, return_days: int = RETURN_DAYS) -> DataFrame:
    """(person, customer_state, month, late, returned) of every first order that could be followed for ``return_days``.

    Late means delivered on a later calendar day than estimated. The person returned if
    they purchased another order after the delivery and within ``return_days`` of it.
    """
    orders = materialized(fact.select(KEY, "order_id", TS, DELIVERED, ESTIMATED, "customer_state").distinct(), "delivered_orders")
    first = orders.groupBy(KEY).agg(F.min(F.struct(TS, "order_id", DELIVERED, ESTIMATED, "customer_state")).alias("first"))
    followed = with_global(first, orders.agg(F.max(TS).alias("latest"))).select(
        KEY,
        F.col("first.order_id").alias("first_order"),
        "first.customer_state",
        month_start("first." + TS).alias("month"),
        F.col("first." + DELIVERED).alias("delivered"),
        (F.col("first." + DELIVERED).cast("date") > F.col("first." + ESTIMATED).cast("date")).alias("late"),
        "latest",
    ).where(add_days("delivered", return_days) <= F.col("latest"))
    again = (F.col("order_id") != F.col("first_order")) & (F.col(TS) > F.col("delivered")) & (F.col(TS) < add_days("delivered", return_days))
    # Written first, so that Spark can split the orders of a person who has very many.
    people = materialized(followed.drop("latest"), "first_deliveries")
    return orders.select(KEY, "order_id", TS).join(people, KEY).groupBy(KEY, "customer_state", "month", "late").agg(F.max(again.cast("int")).alias("returned"))


def late_delivery_effect(fact: DataFrame, return_days: int = RETURN_DAYS) -> DataFrame:
    """Per customer state, how many customers returned after a late first delivery, and how many of their peers did.

    Peers had a punctual first delivery in the same state and month of purchase, so seasons
    and regions don't pass for an effect. Late customers without peers are left out.
    """
    late, returned = F.col("late"), F.col("returned")
    cells = first_deliveries(fact, return_days).groupBy("customer_state", "month").agg(
        F.count_if(late).alias("late_customers"),
        F.coalesce(F.sum(F.when(late, returned)), F.lit(0)).alias("late_returned"),
        F.avg(F.when(~late, returned)).alias("peer_rate"),
    )
    total = F.sum("late_customers")
    return (
        cells.where("late_customers > 0 and peer_rate is not null")
        .groupBy("customer_state")
        .agg(
            total.alias("late_customers"),
            (F.sum("late_returned") / total).alias("late_return_rate"),
            (F.sum(F.col("peer_rate") * F.col("late_customers")) / total).alias("peer_return_rate"),
        )
    )


def campaign_groups(segments: DataFrame, campaign: str = "") -> DataFrame:
    """Split the persons of every segment into ``mail`` and ``control``, as pairs of persons who spent alike.

    Chance decides which of a pair gets mail: a hash of the campaign's name, the segment and
    the pair. So a rerun gives the same groups and another campaign gives others. The
    persons are ranked over all tasks, since one segment can hold most of them.
    """
    people = segments.select(KEY, "segment", "monetary")
    ranked = materialized(global_running(people, [F.col("segment"), F.col("monetary").desc(), F.col(KEY)]), "segment_ranks")
    place = F.col("_pos") - F.col("_start")
    placed = with_aggregates(ranked, [F.min("_pos").alias("_start")], by=["segment"]).select(KEY, "segment", place.alias("_place"))
    chance = F.pmod(F.xxhash64(F.lit(campaign), "segment", "pair"), F.lit(2))
    return placed.withColumn("pair", F.expr("_place div 2 + 1")).select(
        KEY, "segment", "pair", F.when(F.col("_place") % 2 == chance, "mail").otherwise("control").alias("campaign_group")
    )


# ---- jobs -----------------------------------------------------------------


def late_delivery_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_delivery_effect(clean_order_fact(load_fact_tables(spark, data_dir)))


def campaign_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_groups(customer_segments(clean_order_fact(load_fact_tables(spark, data_dir))))


# Reference SQL for late_delivery_effect: every late person looks up their own peers.
LATE_DELIVERY_EFFECT_SQL = with_fact_ctes(
    """, o AS (SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp AS ts, customer_state,
                    order_delivered_customer_date AS delivered, order_estimated_delivery_date AS estimated FROM clean_fact),
f AS (SELECT *, delivered::DATE > estimated::DATE AS late, date_trunc('month', ts) AS month
      FROM o QUALIFY row_number() OVER (PARTITION BY person ORDER BY ts, order_id) = 1),
p AS (SELECT *, EXISTS (SELECT 1 FROM o WHERE o.person = f.person AND o.order_id != f.order_id
                        AND o.ts > f.delivered AND o.ts < f.delivered + INTERVAL 4320 HOURS)::INT AS returned
      FROM f WHERE delivered + INTERVAL 4320 HOURS <= (SELECT max(ts) FROM o)),
l AS (SELECT customer_state, returned, (SELECT avg(q.returned) FROM p q WHERE NOT q.late AND q.customer_state = p.customer_state AND q.month = p.month) AS peers
      FROM p WHERE late)
SELECT customer_state, count(*) AS late_customers, avg(returned) AS late_return_rate, avg(peers) AS peer_return_rate
FROM l WHERE peers IS NOT NULL GROUP BY 1"""
)
