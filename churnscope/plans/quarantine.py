"""Orders whose records are incomplete or contradict each other, set aside before they reach the order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import materialized, new_output_dir
from churnscope.sources.tables import Tables, load_tables

TABLES = ("order_headers", "order_lines", "order_payments", "order_reviews", "buyers", "products", "sellers")


def _known(table: DataFrame, key: str, flag: str) -> DataFrame:
    return table.select(key, F.lit(True).alias(flag))


def checked_orders(t: Tables) -> DataFrame:
    """Every order header with a list ``issues``; repeated lines and payments count once."""
    lines = (
        t.get("order_lines")
        .select("order_id", "order_item_id", "product_id", "seller_id", (F.col("price") + F.col("freight_value")).alias("due"))
        .dropDuplicates(["order_id", "order_item_id"])
        .join(_known(t.get("products"), "product_id", "product"), "product_id", "left")
        .join(_known(t.get("sellers"), "seller_id", "seller"), "seller_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("due").alias("due"),
            F.bool_or(F.col("product").isNull()).alias("strange_product"),
            F.bool_or(F.col("seller").isNull()).alias("strange_seller"),
        )
    )
    payments = (
        t.get("order_payments")
        .dropDuplicates(["order_id", "payment_sequential"])
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
    )
    headers = t.get("order_headers")
    issues = {
        "no_account": F.col("account").isNull(),
        "no_lines": F.col("due").isNull(),
        "no_payment": F.col("paid").isNull(),
        "unknown_product": F.col("strange_product"),
        "unknown_seller": F.col("strange_seller"),
        "payment_mismatch": F.col("due") != F.col("paid"),
        "undated_delivery": (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull(),
        "delivered_before_handover": F.col("order_delivered_customer_date") < F.col("order_delivered_carrier_date"),
    }
    found = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in issues.items()]))
    joined = (
        headers.join(_known(t.get("buyers"), "customer_id", "account"), "customer_id", "left")
        .join(lines, "order_id", "left")
        .join(payments, "order_id", "left")
    )
    return joined.select(*headers.columns, found.alias("issues"))


def unknown_orders(t: Tables) -> DataFrame:
    """Ids that lines, payments or reviews name but no order header has."""
    named = None
    for table in ("order_lines", "order_payments", "order_reviews"):
        ids = t.get(table).select("order_id")
        named = ids if named is None else named.union(ids)
    return named.distinct().join(t.get("order_headers"), "order_id", "left_anti")


def order_quarantine(t: Tables, quarantine_path: str, accepted_path: str) -> DataFrame:
    """Write the headers with and without issues to two tables; return (order_id, issue)."""
    checked = materialized(checked_orders(t), "checked_orders")
    faulty = F.size("issues") > 0
    checked.where(faulty).write.parquet(quarantine_path)
    checked.where(~faulty).drop("issues").write.parquet(accepted_path)
    issues = checked.select("order_id", F.explode("issues").alias("issue"))
    return issues.unionByName(unknown_orders(t).withColumn("issue", F.lit("unknown_order")))


def order_quarantine_job(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None, accepted_path: str | None = None
) -> DataFrame:
    """The issues of all orders; both tables go to new shared folders unless paths are given."""
    return order_quarantine(
        load_tables(spark, data_dir, TABLES),
        quarantine_path or new_output_dir(spark, "quarantined_orders"),
        accepted_path or new_output_dir(spark, "accepted_orders"),
    )


# Reference SQL for order_quarantine.
ORDER_QUARANTINE_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price + freight_value AS due FROM order_lines),
p AS (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments),
due AS (SELECT order_id, sum(due) AS due FROM l GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM p GROUP BY order_id)
SELECT DISTINCT order_id, 'unknown_order' AS issue
FROM (SELECT order_id FROM order_lines UNION SELECT order_id FROM order_payments UNION SELECT order_id FROM order_reviews)
WHERE order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL SELECT order_id, 'no_account' FROM order_headers ANTI JOIN buyers USING (customer_id)
UNION ALL SELECT order_id, 'no_lines' FROM order_headers ANTI JOIN l USING (order_id)
UNION ALL SELECT order_id, 'no_payment' FROM order_headers ANTI JOIN p USING (order_id)
UNION ALL SELECT order_id, 'unknown_product' FROM order_headers SEMI JOIN (SELECT * FROM l ANTI JOIN products USING (product_id)) USING (order_id)
UNION ALL SELECT order_id, 'unknown_seller' FROM order_headers SEMI JOIN (SELECT * FROM l ANTI JOIN sellers USING (seller_id)) USING (order_id)
UNION ALL SELECT order_id, 'payment_mismatch' FROM order_headers JOIN due USING (order_id) JOIN paid USING (order_id) WHERE due <> paid
UNION ALL SELECT order_id, 'undated_delivery' FROM order_headers WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, 'delivered_before_handover' FROM order_headers WHERE order_delivered_customer_date < order_delivered_carrier_date
"""
