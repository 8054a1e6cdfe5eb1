"""Declared schemas of the nine marketplace tables.

Every column is nullable. Money is ``decimal(12,2)`` so that sums are exact and
do not depend on row order; timestamps are zone-free (``timestamp_ntz``).
The column spelling ``lenght`` is the one used by the source data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_LINES = _schema(
    ("order_id", StringType()),
    ("order_item_id", ShortType()),
    ("product_id", StringType()),
    ("seller_id", StringType()),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", StringType()),
    ("payment_sequential", ShortType()),
    ("payment_type", StringType()),
    ("payment_installments", ShortType()),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _schema(
    ("review_id", StringType()),
    ("order_id", StringType()),
    ("review_score", IntegerType()),
    ("review_comment_title", StringType()),
    ("review_comment_message", StringType()),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

BUYERS = _schema(
    ("customer_id", StringType()),
    ("customer_unique_id", StringType()),
    ("customer_zip_code_prefix", IntegerType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
    ("product_name_lenght", ShortType()),
    ("product_description_lenght", ShortType()),
    ("product_photos_qty", ShortType()),
    ("product_weight_g", DoubleType()),
    ("product_length_cm", DoubleType()),
    ("product_height_cm", DoubleType()),
    ("product_width_cm", DoubleType()),
)

SELLERS = _schema(
    ("seller_id", StringType()),
    ("seller_zip_code_prefix", IntegerType()),
    ("seller_city", StringType()),
    ("seller_state", StringType()),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", IntegerType()),
    ("geolocation_lat", DoubleType()),
    ("geolocation_lng", DoubleType()),
    ("geolocation_city", StringType()),
    ("geolocation_state", StringType()),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", StringType()),
    ("product_category_name_english", StringType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "buyers": BUYERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
}

# The tables the order fact is built from (all but geolocation).
FACT_TABLES = (
    "order_headers",
    "order_lines",
    "order_payments",
    "order_reviews",
    "buyers",
    "products",
    "sellers",
    "category_translation",
)

# The timestamp columns of the raw dumps, parsed with declared types.
TIMESTAMP_COLUMNS = tuple(
    f.name
    for schema in TABLE_SCHEMAS.values()
    for f in schema.fields
    if isinstance(f.dataType, TimestampNTZType)
)
