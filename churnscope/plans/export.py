"""The wide export: raw dumps turned into one wide, de-duplicated CSV table.

Item side: sellers RIGHT JOIN order_lines, LEFT JOIN products and the category
translation, exact repeats removed. Order side: order_headers INNER JOIN buyers
INNER JOIN order_payments LEFT JOIN order_reviews. Sellers and buyers are LEFT
JOINed to a coordinate-free geography (distinct zip, city, state rows of
geolocation) by their zip, with prefixed column names. The order side is LEFT
JOINed to the item side on order_id.

Exact repeats are removed and one row is kept per value of all columns except
the two geography city spellings; of those, the smallest (seller city,
customer city) pair wins, nulls last, so the result never depends on row order.
Both steps are one grouping on the remaining columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.cleaning import distinct_ignoring
from churnscope.plans.fact import with_fact_ctes
from churnscope.session import new_output_dir
from churnscope.sources.files import load_raw_dumps, read_typed_csv, write_csv
from churnscope.sources.schemas import TABLE_SCHEMAS
from churnscope.sources.tables import Tables

CITY_SPELLINGS = ("seller_geolocation_city", "customer_geolocation_city")

# The columns the export job returns (the written CSV holds every column).
EXPORT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "payment_sequential",
    "payment_value",
    "review_id",
    "review_score",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "product_category_name_english",
    "seller_geolocation_city",
    "customer_geolocation_city",
    "customer_geolocation_state",
    "seller_geolocation_state",
)


def geography(geo: DataFrame, prefix: str) -> DataFrame:
    """One row per (zip, state) with its smallest city spelling, columns prefixed.

    The export keeps one spelling of a place, so choosing it here spares the joins
    a copy of every row for each spelling of both its places.
    """
    places = geo.groupBy("geolocation_zip_code_prefix", "geolocation_state").agg(
        F.min("geolocation_city").alias("geolocation_city")
    )
    places = places.select("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state")
    return places.toDF(*[f"{prefix}{c}" for c in places.columns])


def with_geography(df: DataFrame, geo: DataFrame, prefix: str, zip_col: str) -> DataFrame:
    """``df`` with the geography of its zip prefix, columns prefixed."""
    places = geography(geo, prefix)
    return df.join(places, df[zip_col] == places[f"{prefix}geolocation_zip_code_prefix"], "left")


def wide_export(t: Tables) -> DataFrame:
    """Every input column once, geography prefixed, de-duplicated.

    Sellers and buyers get their geography before they meet the orders. Both sides are
    then dealt out by order, as are the wide rows, which so are never shuffled themselves.
    """
    geo = t.get("geolocation")
    items = (
        with_geography(t.get("sellers"), geo, "seller_", "seller_zip_code_prefix")
        .join(t.get("order_lines"), "seller_id", "right")
        .join(t.get("products"), "product_id", "left")
        .join(t.get("category_translation"), "product_category_name", "left")
        .repartition("order_id")
        .distinct()
    )
    orders = (
        t.get("order_headers")
        .join(with_geography(t.get("buyers"), geo, "customer_", "customer_zip_code_prefix"), "customer_id")
        .join(t.get("order_payments"), "order_id")
        .join(t.get("order_reviews"), "order_id", "left")
    )
    wide = orders.join(items, "order_id", "left")
    sides = ("order_headers", "order_payments", "buyers", "order_reviews")
    first = [c for name in sides for c in t.get(name).columns]
    places = [c for c in wide.columns if c.startswith("seller_geo")] + [c for c in wide.columns if c.startswith("customer_geo")]
    rest = [c for c in wide.columns if c not in places]
    return distinct_ignoring(wide.select(*dict.fromkeys([*first, *rest, *places])), CITY_SPELLINGS)


def export_from_tables(spark: SparkSession, t: Tables, out_path: str) -> DataFrame:
    """Write the wide export as CSV with a header; return its main columns read back."""
    wide = wide_export(t)
    schema = wide.schema
    write_csv(wide, out_path)
    return read_typed_csv(spark, out_path, schema).select(*EXPORT_COLUMNS)


def wide_export_job(spark: SparkSession, dump_dir: str, out_path: str | None = None) -> DataFrame:
    """Read the raw CSV dumps in ``dump_dir`` and write the wide export."""
    t = load_raw_dumps(spark, dump_dir, TABLE_SCHEMAS)
    return export_from_tables(spark, t, out_path or new_output_dir(spark, "wide_export"))


def _wide_columns() -> list[str]:
    s = TABLE_SCHEMAS
    names = [f.name for f in s["order_headers"].fields]
    for table, key in (("order_payments", "order_id"), ("buyers", "customer_id"), ("order_reviews", "order_id"),
                       ("sellers", None), ("order_lines", "order_id"), ("products", "product_id"),
                       ("category_translation", "product_category_name")):
        names += [f.name for f in s[table].fields if f.name != key and f.name not in names]
    for side in ("seller_", "customer_"):
        names += [f"{side}geolocation_zip_code_prefix", f"{side}geolocation_city", f"{side}geolocation_state"]
    return names


# Reference SQL for the wide export, over the typed tables.
WIDE_EXPORT_SQL = with_fact_ctes(
    """, items AS (
  SELECT DISTINCT * FROM sellers RIGHT JOIN order_lines USING (seller_id)),
items2 AS (
  SELECT * FROM items LEFT JOIN products USING (product_id) LEFT JOIN category_translation USING (product_category_name)),
orders AS (
  SELECT * FROM order_headers JOIN order_payments USING (order_id) JOIN buyers USING (customer_id)
  LEFT JOIN order_reviews USING (order_id)),
geo AS (SELECT DISTINCT geolocation_zip_code_prefix AS z, geolocation_city AS c, geolocation_state AS s FROM geolocation),
w AS (
  SELECT o.*, i.* EXCLUDE (order_id), sg.z AS seller_geolocation_zip_code_prefix, sg.c AS seller_geolocation_city,
         sg.s AS seller_geolocation_state, cg.z AS customer_geolocation_zip_code_prefix,
         cg.c AS customer_geolocation_city, cg.s AS customer_geolocation_state
  FROM orders o LEFT JOIN items2 i USING (order_id)
  LEFT JOIN geo sg ON sg.z = i.seller_zip_code_prefix
  LEFT JOIN geo cg ON cg.z = o.customer_zip_code_prefix),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {partition}
            ORDER BY seller_geolocation_city NULLS LAST, customer_geolocation_city NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM w))
SELECT order_id, customer_id, customer_unique_id, payment_sequential, payment_value, review_id, review_score,
       order_item_id, product_id, seller_id, price, product_category_name_english, seller_geolocation_city,
       customer_geolocation_city, customer_geolocation_state, seller_geolocation_state
FROM ranked WHERE rn = 1""".replace(
        "{partition}", ", ".join(c for c in _wide_columns() if c not in CITY_SPELLINGS)
    )
)
