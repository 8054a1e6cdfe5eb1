"""Geography: zip centroids, person locations and the segment map feed.

A person's location is the mean of the zip centroids matched by their fact
rows, where each row's zip prefix matches every centroid (one per city
spelling) of that zip. That is a mean of per-spelling means weighted by fact
rows. It is computed without expanding rows x centroids: rows are counted per
(person, zip), centroids summed per zip, and the two small sums joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.plans.fact import clean_order_fact, keyed_fact, with_fact_ctes
from churnscope.plans.segments import CUSTOMER_SEGMENTS_SQL, customer_segments
from churnscope.session import new_output_dir
from churnscope.sources.files import write_json_lines
from churnscope.sources.tables import load_fact_tables, load_table

KEY = "customer_unique_id"


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean coordinates and point count per (city spelling, zip prefix)."""
    return geo.groupBy("geolocation_city", "geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.count(F.lit(1)).alias("points"),
    )


def customer_locations(rows: DataFrame, centroids: DataFrame, zip_col: str = "customer_zip_code_prefix") -> DataFrame:
    """Row-weighted mean of matched zip centroids per person (null if none match)."""
    per_zip = centroids.groupBy(F.col("geolocation_zip_code_prefix").alias(zip_col)).agg(
        F.sum("lat").alias("_sum_lat"),
        F.sum("lng").alias("_sum_lng"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    person_zip = rows.groupBy(KEY, zip_col).agg(F.count(F.lit(1)).alias("_rows"))
    matched = person_zip.join(per_zip, zip_col, "left")
    return matched.groupBy(KEY).agg(
        (F.sum(F.col("_rows") * F.col("_sum_lat")) / F.sum(F.col("_rows") * F.col("_spellings"))).alias("lat"),
        (F.sum(F.col("_rows") * F.col("_sum_lng")) / F.sum(F.col("_rows") * F.col("_spellings"))).alias("lng"),
    )


def segment_map_feed(segments: DataFrame, locations: DataFrame) -> DataFrame:
    """(risk, segment, lat, lng) per segmented person; the key is dropped."""
    return segments.select(KEY, "churn_risk", "segment").join(locations, KEY, "left").select(
        "churn_risk",
        "segment",
        F.col("lat").alias("geolocation_lat"),
        F.col("lng").alias("geolocation_lng"),
    )


FEED_SCHEMA = T.StructType(
    [
        T.StructField("churn_risk", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("geolocation_lat", T.DoubleType()),
        T.StructField("geolocation_lng", T.DoubleType()),
    ]
)


def zip_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_centroids(load_table(spark, data_dir, "geolocation"))


def customer_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_fact_tables(spark, data_dir)
    centroids = zip_centroids(load_table(spark, data_dir, "geolocation"))
    return customer_locations(keyed_fact(t), centroids)


def segment_map_feed_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the map feed, write it as JSON lines and return what was written."""
    t = load_fact_tables(spark, data_dir)
    centroids = zip_centroids(load_table(spark, data_dir, "geolocation"))
    feed = segment_map_feed(
        customer_segments(clean_order_fact(t)), customer_locations(keyed_fact(t), centroids)
    )
    path = out_path or new_output_dir(spark, "segment_map_feed")
    write_json_lines(feed, path)
    return spark.read.schema(FEED_SCHEMA).json(path)


# Reference SQL for zip_centroids.
ZIP_CENTROIDS_SQL = """
SELECT geolocation_city, geolocation_zip_code_prefix, avg(geolocation_lat) AS lat,
       avg(geolocation_lng) AS lng, count(*) AS points
FROM geolocation GROUP BY geolocation_city, geolocation_zip_code_prefix
"""

_LOCATIONS_CTE = f""", centroids AS ({ZIP_CENTROIDS_SQL}),
locations AS (
  SELECT k.customer_unique_id, avg(c.lat) AS lat, avg(c.lng) AS lng
  FROM keyed_fact k LEFT JOIN centroids c ON c.geolocation_zip_code_prefix = k.customer_zip_code_prefix
  GROUP BY k.customer_unique_id)
"""

# Reference SQL for customer_locations.
CUSTOMER_LOCATIONS_SQL = with_fact_ctes(_LOCATIONS_CTE + "SELECT customer_unique_id, lat, lng FROM locations")

# Reference SQL for segment_map_feed.
SEGMENT_MAP_FEED_SQL = with_fact_ctes(
    f", segments AS ({CUSTOMER_SEGMENTS_SQL})"
    + _LOCATIONS_CTE
    + """SELECT s.churn_risk, s.segment, l.lat AS geolocation_lat, l.lng AS geolocation_lng
FROM segments s LEFT JOIN locations l USING (customer_unique_id)"""
)
