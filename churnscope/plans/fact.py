"""The order fact: one wide row per order x line x payment x review.

The fact is defined as the chain

    order_headers LEFT order_lines (order_id)
      FULL order_payments (order_id) FULL order_reviews (order_id)
      FULL products (product_id) FULL buyers (customer_id) FULL sellers (seller_id)
      LEFT category_translation (product_category_name)

Evaluated literally, that chain shuffles the fanned-out rows three more times
after the order join, and full outer joins cannot broadcast or split a hot
seller. The plan here computes the same multiset of rows differently:

* line-level attributes (product, translation, seller) are joined to the
  lines and order-level attributes (buyer) to the headers *before* the single
  join on ``order_id``, so the fan-out rows are never shuffled again;
* full outer joins on one key are associative, so payments and reviews are
  combined first and then joined to the headers-with-lines;
* the outer-only rows of the dimension full joins (products, buyers and
  sellers that match no fact row) are added back with anti-joins.

The clean fact keeps complete rows only. It is written as null-rejecting
filters over this plan; Catalyst then turns every outer join into an inner
join, pushes ``IS NOT NULL`` into the Parquet scans and prunes the added
outer-only branches.

Nearly every job starts from the fact. ``share_fact`` writes it once, and all later
jobs of the session over the same tables read what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.cleaning import complete_cases, require_key
from churnscope.session import new_output_dir
from churnscope.sources.tables import Tables, load_fact_tables, written_fact_setting

# Output columns of the order fact, in order.
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
    "review_score",
    "review_creation_date",
    "review_answer_timestamp",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "seller_zip_code_prefix",
    "seller_city",
    "seller_state",
    "product_category_name_english",
)

REVIEW_COLUMNS = ("order_id", "review_score", "review_creation_date", "review_answer_timestamp")


def order_fact(t: Tables) -> DataFrame:
    """The full order fact (outer rows included), as a lazy DataFrame; read instead of joined where it was written before."""
    if t.order_fact is not None:
        return t.order_fact.select(*FACT_COLUMNS)
    headers = t.get("order_headers")
    lines = t.get("order_lines")
    payments = t.get("order_payments")
    reviews = t.get("order_reviews").select(*REVIEW_COLUMNS)
    buyers = t.get("buyers")
    sellers = t.get("sellers")
    # The translation table has one row per product category; Spark
    # broadcasts it when its measured size is under the broadcast threshold.
    products = t.get("products").join(t.get("category_translation"), "product_category_name", "left")

    lines_wide = lines.join(products, "product_id", "left").join(sellers, "seller_id", "left")
    headers_wide = headers.join(buyers, "customer_id", "left")
    order_side = headers_wide.join(lines_wide, "order_id", "left")
    money_side = payments.join(reviews, "order_id", "full")
    # An order has at most a few dozen rows, so no order id is hot.
    matched = order_side.join(money_side, "order_id", "full")

    # Dimension rows that no fact row matched appear once, padded with nulls.
    kept_lines = lines.join(headers.select("order_id"), "order_id", "left_semi")
    products_only = products.join(kept_lines.select("product_id"), "product_id", "left_anti")
    buyers_only = buyers.join(headers.select("customer_id"), "customer_id", "left_anti")
    sellers_only = sellers.join(kept_lines.select("seller_id"), "seller_id", "left_anti")

    fact = matched.select(*FACT_COLUMNS)
    for extra in (products_only, buyers_only, sellers_only):
        fact = fact.unionByName(extra, allowMissingColumns=True)
    return fact.select(*FACT_COLUMNS)


def clean_order_fact(t: Tables, key: str = "customer_unique_id") -> DataFrame:
    """Complete rows of the order fact that have a person key."""
    return complete_cases(require_key(order_fact(t), key))


def fact_rows(t: Tables, key: str = "customer_unique_id") -> DataFrame:
    """Order-fact rows with a person key and a purchase time, before cleaning."""
    return order_fact(t).where(
        F.col(key).isNotNull() & F.col("order_purchase_timestamp").isNotNull()
    )


def keyed_fact(t: Tables, key: str = "customer_unique_id") -> DataFrame:
    """Order-fact rows with a person key, before cleaning."""
    return require_key(order_fact(t), key)


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact as a Parquet table for later jobs."""
    fact.write.mode("overwrite").parquet(path)


def order_fact_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the order fact, write it as a table and return the written table."""
    path = out_dir or new_output_dir(spark, "order_fact")
    write_fact(order_fact(load_fact_tables(spark, data_dir)), path)
    return spark.read.parquet(path)


def share_fact(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the order fact of ``data_dir`` and let later jobs of this session read it.

    With ``path``, use the fact written there instead of joining the tables again. Call
    this anew when the tables have changed: jobs don't compare the fact with them.
    """
    stop_sharing(spark, data_dir)
    if path is None:
        path = new_output_dir(spark, "order_fact")
        write_fact(order_fact(load_fact_tables(spark, data_dir)), path)
    spark.conf.set(written_fact_setting(data_dir), path)
    return spark.read.parquet(path)


def stop_sharing(spark: SparkSession, data_dir: str) -> None:
    """Let jobs over ``data_dir`` join its tables themselves again."""
    spark.conf.unset(written_fact_setting(data_dir))


def clean_order_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean order fact over the tables in ``data_dir``."""
    return clean_order_fact(load_fact_tables(spark, data_dir))


# Reference SQL (DuckDB) for the order fact: the join chain as defined.
ORDER_FACT_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       payment_sequential, payment_type, payment_installments, payment_value,
       review_score, review_creation_date, review_answer_timestamp,
       product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       seller_zip_code_prefix, seller_city, seller_state, product_category_name_english
FROM order_headers
LEFT JOIN order_lines USING (order_id)
FULL JOIN order_payments USING (order_id)
FULL JOIN (SELECT order_id, review_score, review_creation_date, review_answer_timestamp
           FROM order_reviews) r USING (order_id)
FULL JOIN products USING (product_id)
FULL JOIN buyers USING (customer_id)
FULL JOIN sellers USING (seller_id)
LEFT JOIN category_translation USING (product_category_name)
"""

# Reference SQL (DuckDB) for the clean fact: complete rows with a person key.
CLEAN_ORDER_FACT_SQL = (
    "SELECT * FROM ("
    + ORDER_FACT_SQL
    + ") f WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in FACT_COLUMNS)
)


def with_clean_fact(sql: str) -> str:
    """Prefix a query over ``clean_fact`` with the clean fact as a CTE."""
    return f"WITH clean_fact AS ({CLEAN_ORDER_FACT_SQL})\n{sql}"


def with_keyed_fact(sql: str) -> str:
    """Prefix a query over ``keyed_fact`` (fact rows with a person key)."""
    return (
        f"WITH keyed_fact AS (SELECT * FROM ({ORDER_FACT_SQL}) f "
        f"WHERE customer_unique_id IS NOT NULL)\n{sql}"
    )


def with_fact_rows(sql: str) -> str:
    """Prefix a query over ``fact_rows`` (person key and purchase time present)."""
    return (
        f"WITH fact_rows AS (SELECT * FROM ({ORDER_FACT_SQL}) f "
        f"WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL)\n{sql}"
    )


# Reference SQL prelude defining fact, clean_fact, keyed_fact and fact_rows.
FACT_CTES = (
    f"WITH fact AS ({ORDER_FACT_SQL}),\n"
    "clean_fact AS (SELECT * FROM fact WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in FACT_COLUMNS)
    + "),\n"
    "keyed_fact AS (SELECT * FROM fact WHERE customer_unique_id IS NOT NULL),\n"
    "fact_rows AS (SELECT * FROM keyed_fact WHERE order_purchase_timestamp IS NOT NULL)"
)


def with_fact_ctes(sql: str) -> str:
    """Prefix ``sql`` (starting with ``, name AS (...)`` or ``SELECT``) with FACT_CTES."""
    return FACT_CTES + "\n" + sql
