"""Sales, delivery and review reports and the product hypothesis checks.

Unless said otherwise a report reads the clean fact and counts fan-out rows
each time. Reports on distributions (price histogram and density, dimension
counts, purchase dynamics, purchases against reviewing) read the fact before
cleaning, restricted to rows with a person key.

Patterns used throughout:

* top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a distributed
  top-k (each task keeps k rows) - never a full sort;
* per-account flags (repeat buyer, has a delivered order) are computed from a
  per-account aggregate of the rows and never joined back to the fact;
* correlations use one aggregate of covariance and deviations, null (not an
  error) when a side is constant;
* unbounded medians use the exact ranked quantile (``operators.ordering``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.binning import equal_width_bin
from churnscope.functions.labels import season, season_position, two_way_label
from churnscope.functions.time import delivery_days, hour, month_start, weekday
from churnscope.operators.ordering import weighted_exact_quantiles
from churnscope.operators.stats import gaussian_density, histogram, pearson, union_all, with_global
from churnscope.plans.fact import clean_order_fact, keyed_fact, with_fact_ctes
from churnscope.session import materialized
from churnscope.sources.tables import load_fact_tables

KEY = "customer_unique_id"
ACCOUNT = "customer_id"
TS = "order_purchase_timestamp"

# The two largest customer cities, compared with the rest.
LARGE_CITIES = ("porto calvane", "são revelo")
# The city whose favourite categories are listed.
FOCUS_CITY = "porto calvane"
# Features whose correlation with the review score is ranked.
REVIEW_FEATURES = (
    "delivery_days",
    "price",
    "freight_value",
    "payment_value",
    "payment_installments",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
DIMENSIONS = ("payment_type", "customer_state", "seller_state", "product_category_name", "review_score")


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank (distributed top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_delivery_days(fact: DataFrame) -> DataFrame:
    return fact.withColumn("delivery_days", delivery_days())


# ---- distributions (fact before cleaning) ---------------------------------


def price_histogram(rows: DataFrame, bins: int = 50) -> DataFrame:
    parts = []
    for measure, expr in (("price", F.col("price").cast("double")), ("log_price", F.log1p(F.col("price").cast("double")))):
        h = histogram(rows.select(expr.alias("_x")), "_x", bins)
        parts.append(h.select(F.lit(measure).alias("measure"), "bin", "bin_low", "bin_high", "rows"))
    return union_all(parts)


def price_density(rows: DataFrame, points: int = 200) -> DataFrame:
    parts = []
    for measure, expr in (("price", F.col("price").cast("double")), ("log_price", F.log1p(F.col("price").cast("double")))):
        d = gaussian_density(rows.select(expr.alias("_x")), "_x", points)
        parts.append(d.select(F.lit(measure).alias("measure"), "point", "x", "density"))
    return union_all(parts)


def dimension_distributions(rows: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Rows per value of each dimension, from one scan (unpivot, then count)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    )
    return (
        rows.select(pairs.alias("_p"))
        .select("_p.dimension", "_p.value")
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def purchase_dynamics(rows: DataFrame) -> DataFrame:
    """Rows per month and that count over all distinct persons of the input."""
    timed = rows.where(F.col(TS).isNotNull())
    persons = timed.agg(F.count_distinct(KEY).alias("_persons"))
    monthly = timed.groupBy(month_start(TS).alias("month")).agg(F.count(F.lit(1)).alias("rows"))
    return with_global(monthly, persons).select(
        "month", "rows", (F.col("rows") / F.col("_persons")).alias("mean_per_customer")
    )


def purchases_vs_reviewing(rows: DataFrame) -> DataFrame:
    per = rows.groupBy(KEY).agg(
        F.count_distinct("order_id").alias("_purchases"),
        F.max(F.col("review_score").isNotNull().cast("int")).alias("_reviewed"),
    )
    return per.agg(
        F.count(F.lit(1)).alias("persons"), pearson("_purchases", "_reviewed").alias("correlation")
    )


# ---- locations -------------------------------------------------------------


def top_locations(fact: DataFrame, k: int = 10) -> DataFrame:
    levels = {
        "state": F.col("customer_state"),
        "city": F.col("customer_city"),
        "city_state": F.concat(F.col("customer_city"), F.lit(", "), F.col("customer_state")),
    }
    # One pass over the fact; the levels add up its counts.
    places = materialized(fact.groupBy("customer_city", "customer_state").agg(F.count(F.lit(1)).alias("n")), "rows_by_place")
    parts = []
    for level, value in levels.items():
        counts = places.groupBy(value.alias("value")).agg(F.sum("n").alias("rows"))
        top = top_k(counts, [F.col("rows").desc(), F.col("value").asc()], k)
        parts.append(top.select(F.lit(level).alias("level"), "rank", "value", "rows"))
    return union_all(parts)


def top_categories_in_city(fact: DataFrame, city: str = FOCUS_CITY, k: int = 10) -> DataFrame:
    counts = (
        fact.where(F.col("customer_city") == F.lit(city))
        .groupBy(F.col("product_category_name_english").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return top_k(counts, [F.col("rows").desc(), F.col("value").asc()], k).select("rank", "value", "rows")


def city_spend(fact: DataFrame, k: int = 10) -> DataFrame:
    per = fact.groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("payment_value").cast("double")).alias("mean_payment"),
        F.avg(F.col("freight_value").cast("double")).alias("mean_freight"),
    )
    return top_k(per, [F.col("rows").desc(), F.col("customer_city").asc()], k).select(
        "rank", "customer_city", "rows", "mean_payment", "mean_freight"
    )


def slowest_cities(fact: DataFrame, k: int = 10) -> DataFrame:
    per = with_delivery_days(fact).groupBy("customer_city").agg(
        F.avg("delivery_days").alias("mean_delivery_days")
    ).where(F.col("mean_delivery_days").isNotNull())
    return top_k(per, [F.col("mean_delivery_days").desc(), F.col("customer_city").asc()], k).select(
        "rank", "customer_city", "mean_delivery_days"
    )


def busy_city_delivery(fact: DataFrame, k: int = 10) -> DataFrame:
    per = with_delivery_days(fact).groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("delivery_days").alias("mean_delivery_days")
    )
    busiest = per.orderBy(F.col("rows").desc(), F.col("customer_city").asc()).limit(k)
    order = [F.col("mean_delivery_days").desc_nulls_last(), F.col("customer_city").asc()]
    return busiest.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "customer_city", "rows", "mean_delivery_days"
    )


def city_group_frequency(fact: DataFrame, large=LARGE_CITIES) -> DataFrame:
    group = two_way_label(F.col("customer_city").isin(*large), "Large City", "Other City")
    per_account = fact.groupBy(group.alias("city_group"), ACCOUNT).agg(F.count(F.lit(1)).alias("_rows"))
    return per_account.groupBy("city_group").agg(
        F.count(F.lit(1)).alias("accounts"), F.avg("_rows").alias("mean_rows")
    )


# ---- products --------------------------------------------------------------


def photos_vs_orders(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("product_id").agg(
        F.avg("product_photos_qty").alias("_photos"), F.count_distinct("order_id").alias("_orders")
    )
    return per.agg(
        F.count_if(F.col("_photos").isNotNull() & F.col("_orders").isNotNull()).alias("products"),
        pearson("_photos", "_orders").alias("correlation"),
    )


def description_vs_orders(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("product_id").agg(
        F.avg("product_description_lenght").alias("_length"), F.count(F.lit(1)).alias("_rows")
    )
    return per.agg(
        F.count_if(F.col("_length").isNotNull()).alias("products"),
        pearson("_length", "_rows").alias("correlation"),
    )


def top_categories(fact: DataFrame, k: int = 10) -> DataFrame:
    per = fact.groupBy(F.col("product_category_name_english").alias("value")).agg(
        F.count_distinct("order_id").alias("orders")
    )
    return top_k(per, [F.col("orders").desc(), F.col("value").asc()], k).select("rank", "value", "orders")


def category_service(fact: DataFrame, k: int = 20) -> DataFrame:
    per = with_delivery_days(fact).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("delivery_days").alias("mean_delivery_days"),
        F.avg("review_score").alias("mean_score"),
    )
    busiest = (
        per.orderBy(F.col("rows").desc(), F.col("product_category_name").asc())
        .limit(k)
        .select(
            "product_category_name",
            F.row_number()
            .over(Window.orderBy(F.col("rows").desc(), F.col("product_category_name").asc()))
            .cast("int")
            .alias("busy_rank"),
        )
    )
    return per.join(F.broadcast(busiest), "product_category_name", "left").select(
        "product_category_name", "rows", "mean_delivery_days", "mean_score", "busy_rank"
    )


def seller_state_rating(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("review_score").alias("mean_score")
    )
    # One row per seller state: a small, bounded table.
    order = Window.orderBy(F.col("rows").desc(), F.col("seller_state").asc())
    return per.withColumn("rank", F.row_number().over(order).cast("int"))


# ---- accounts --------------------------------------------------------------


def reviewer_frequency(fact: DataFrame) -> DataFrame:
    per = fact.groupBy(ACCOUNT).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("order_status") == F.lit("delivered")).cast("int")).alias("_delivered"),
    )
    return per.groupBy(
        F.when(F.col("_delivered") == 1, F.lit("with")).otherwise(F.lit("without")).alias("group")
    ).agg(F.count(F.lit(1)).alias("accounts"), F.avg("_rows").alias("mean_rows"))


def _account_repeat(per_account: DataFrame, more_than: int) -> Column:
    return F.col("_account_rows") > F.lit(more_than)


def repeat_rate_by_weekday(fact: DataFrame, more_than: int = 1) -> DataFrame:
    cells = fact.groupBy(ACCOUNT, weekday(TS).alias("weekday")).agg(F.count(F.lit(1)).alias("_rows"))
    account = Window.partitionBy(ACCOUNT)
    flagged = cells.withColumn("_account_rows", F.sum("_rows").over(account))
    return flagged.groupBy("weekday").agg(
        F.sum("_rows").alias("rows"),
        (F.sum(F.when(_account_repeat(flagged, more_than), F.col("_rows")).otherwise(0)) / F.sum("_rows")).alias(
            "repeat_share"
        ),
    ).select("weekday", F.col("rows").cast("bigint"), "repeat_share")


def delivery_by_repeat(fact: DataFrame, more_than: int = 1) -> DataFrame:
    per = with_delivery_days(fact).groupBy(ACCOUNT).agg(
        F.count(F.lit(1)).alias("_account_rows"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_timed"),
    )
    return per.groupBy((F.col("_account_rows") > F.lit(more_than)).alias("is_repeat")).agg(
        F.sum("_account_rows").cast("bigint").alias("rows"),
        (F.sum("_days") / F.sum("_timed")).alias("mean_delivery_days"),
    )


def repeat_rate_by_price(fact: DataFrame, more_than: int = 1) -> DataFrame:
    median = weighted_exact_quantiles(fact, "price", [0.5])[0]
    cheap = F.col("price").cast("double") < F.lit(median)
    per = fact.groupBy(ACCOUNT).agg(
        F.count(F.lit(1)).alias("_account_rows"),
        F.count_if(cheap).alias("_cheap"),
    )
    repeat = F.col("_account_rows") > F.lit(more_than)
    per = per.select(
        F.col("_cheap").alias("Cheap"),
        (F.col("_account_rows") - F.col("_cheap")).alias("Expensive"),
        repeat.alias("_repeat"),
    )
    long = per.select(
        F.explode(
            F.array(
                F.struct(F.lit("Cheap").alias("price_category"), F.col("Cheap").alias("n"), F.col("_repeat").alias("r")),
                F.struct(F.lit("Expensive").alias("price_category"), F.col("Expensive").alias("n"), F.col("_repeat").alias("r")),
            )
        ).alias("_c")
    ).select("_c.*")
    return long.groupBy("price_category").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum(F.when(F.col("r"), F.col("n")).otherwise(0)) / F.sum("n")).alias("repeat_share"),
    ).where(F.col("rows") > 0)


def customer_ltv(fact: DataFrame, bins: int = 50) -> DataFrame:
    per = fact.groupBy(ACCOUNT).agg(
        (F.count_distinct("order_id") * F.avg(F.col("price").cast("double"))).alias("_ltv")
    )
    return histogram(per, "_ltv", bins, count_name="accounts")


# ---- time ------------------------------------------------------------------


def monthly_orders(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.year(TS).alias("year"), F.month(TS).alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("year", "month", F.make_date("year", "month", F.lit(1)).alias("month_start"), "rows")


def orders_by_hour(fact: DataFrame) -> DataFrame:
    return fact.groupBy(hour(TS).alias("hour")).agg(F.count(F.lit(1)).alias("rows"))


def orders_by_weekday(fact: DataFrame) -> DataFrame:
    return fact.groupBy(weekday(TS).alias("weekday")).agg(F.count(F.lit(1)).alias("rows"))


def score_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.month(TS).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("review_score").alias("mean_score")
    )


def score_by_season(fact: DataFrame) -> DataFrame:
    per = fact.groupBy(season(F.month(TS)).alias("season")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("review_score").alias("mean_score")
    )
    return per.select("season", season_position("season").alias("position"), "rows", "mean_score")


# ---- delivery promises -----------------------------------------------------


def _late() -> Column:
    """Delivered on a later calendar day than the estimated delivery date."""
    return F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")


def _delay_days() -> Column:
    """Calendar days from the estimated date to delivery; negative when early."""
    return F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))


def delivery_vs_estimate(fact: DataFrame) -> DataFrame:
    """Orders and the share delivered after their estimated date, per purchase month and state.

    The fact is first reduced to one row per order (the order's month, state
    and lateness are the same on all its rows), so an order with many lines,
    payments or reviews counts once.
    """
    orders = fact.select(
        "order_id", month_start(TS).alias("order_month"), "customer_state", _late().alias("_late")
    ).distinct()
    return orders.groupBy("order_month", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("_late").cast("bigint")).alias("late_orders"),
        F.avg(F.col("_late").cast("double")).alias("late_share"),
    )


def seller_scorecard(fact: DataFrame) -> DataFrame:
    """Per seller: rows, distinct orders, mean delay against the estimate, late share, mean review.

    The seller-side counterpart of the city reports. Means are over fact rows,
    like the other row-grain reports.
    """
    return fact.groupBy("seller_id", "seller_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.avg(_delay_days().cast("double")).alias("mean_delay_days"),
        F.avg(_late().cast("double")).alias("late_share"),
        F.avg("review_score").alias("mean_review_score"),
    )


# ---- reviews ---------------------------------------------------------------


def review_drivers(fact: DataFrame, features=REVIEW_FEATURES) -> DataFrame:
    df = with_delivery_days(fact)
    wide = df.agg(*[pearson(f, "review_score").alias(f) for f in features])
    long = wide.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r")) for f in features])).alias("_f")
    ).select("_f.feature", "_f.r")
    order = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature").asc())
    return long.withColumn("rank", F.row_number().over(order).cast("int"))


def delivery_by_score(fact: DataFrame) -> DataFrame:
    return with_delivery_days(fact).groupBy("review_score").agg(
        F.bround(F.avg("delivery_days"), 2).alias("mean_delivery_days")
    )


def half_even_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean of a decimal sum, rounded half-even to ``scale`` places.

    Works on the integer number of units (cents for two places), so no
    intermediate rounding can shift a value that lies exactly on a half.
    """
    units = (total * F.lit(10**scale)).cast(T.DecimalType(38, 0))
    q = F.floor(units / count).cast(T.DecimalType(38, 0))
    r = units - q * count
    up = (F.lit(2) * r > count) | ((F.lit(2) * r == count) & (F.pmod(q, F.lit(2)) == 1))
    return ((q + F.when(up, 1).otherwise(0)) / F.lit(10**scale)).cast(T.DecimalType(16, scale))


def price_by_score(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("review_score").agg(F.sum("price").alias("_s"), F.count("price").alias("_n"))
    return per.select("review_score", half_even_mean(F.col("_s"), F.col("_n")).alias("mean_price"))


def basket_vs_rating(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"), F.avg("review_score").alias("_score"))
    return per.agg(F.count(F.lit(1)).alias("orders"), pearson("_rows", "_score").alias("correlation"))


def price_vs_freight(fact: DataFrame, bins: int = 50) -> DataFrame:
    x = fact.select(F.col("price").cast("double").alias("_p"), F.col("freight_value").cast("double").alias("_f"))
    bounds = x.agg(F.min("_p").alias("_pl"), F.max("_p").alias("_ph"), F.min("_f").alias("_fl"), F.max("_f").alias("_fh"))
    binned = with_global(x, bounds).select(
        equal_width_bin("_p", F.col("_pl"), F.col("_ph"), bins).alias("price_bin"),
        equal_width_bin("_f", F.col("_fl"), F.col("_fh"), bins).alias("freight_bin"),
    )
    return binned.where(F.col("price_bin").isNotNull() & F.col("freight_bin").isNotNull()).groupBy(
        "price_bin", "freight_bin"
    ).agg(F.count(F.lit(1)).alias("rows"))


# ---- jobs -----------------------------------------------------------------


def _clean(spark, data_dir):
    return clean_order_fact(load_fact_tables(spark, data_dir))


def _keyed(spark, data_dir):
    return keyed_fact(load_fact_tables(spark, data_dir))


def price_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_histogram(_keyed(spark, data_dir).where(F.col("price").isNotNull()))


def price_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_density(_keyed(spark, data_dir).where(F.col("price").isNotNull()))


def dimension_distributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_distributions(_keyed(spark, data_dir))


def purchase_dynamics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_dynamics(_keyed(spark, data_dir))


def purchases_vs_reviewing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_vs_reviewing(_keyed(spark, data_dir))


def top_locations_job(spark, data_dir):
    return top_locations(_clean(spark, data_dir))


def top_categories_in_city_job(spark, data_dir):
    return top_categories_in_city(_clean(spark, data_dir))


def city_spend_job(spark, data_dir):
    return city_spend(_clean(spark, data_dir))


def slowest_cities_job(spark, data_dir):
    return slowest_cities(_clean(spark, data_dir))


def busy_city_delivery_job(spark, data_dir):
    return busy_city_delivery(_clean(spark, data_dir))


def city_group_frequency_job(spark, data_dir):
    return city_group_frequency(_clean(spark, data_dir))


def photos_vs_orders_job(spark, data_dir):
    return photos_vs_orders(_clean(spark, data_dir))


def description_vs_orders_job(spark, data_dir):
    return description_vs_orders(_clean(spark, data_dir))


def top_categories_job(spark, data_dir):
    return top_categories(_clean(spark, data_dir))


def category_service_job(spark, data_dir):
    return category_service(_clean(spark, data_dir))


def delivery_vs_estimate_job(spark, data_dir):
    return delivery_vs_estimate(_clean(spark, data_dir))


def seller_scorecard_job(spark, data_dir):
    return seller_scorecard(_clean(spark, data_dir))


def seller_state_rating_job(spark, data_dir):
    return seller_state_rating(_clean(spark, data_dir))


def reviewer_frequency_job(spark, data_dir):
    return reviewer_frequency(_clean(spark, data_dir))


def payment_type_value(fact: DataFrame) -> DataFrame:
    return fact.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("payment_value").cast("double")).alias("mean_payment")
    )


def payment_type_value_job(spark, data_dir):
    return payment_type_value(_clean(spark, data_dir))


def repeat_rate_by_weekday_job(spark, data_dir):
    return repeat_rate_by_weekday(_clean(spark, data_dir))


def delivery_by_repeat_job(spark, data_dir):
    return delivery_by_repeat(_clean(spark, data_dir))


def repeat_rate_by_price_job(spark, data_dir):
    return repeat_rate_by_price(_clean(spark, data_dir))


def customer_ltv_job(spark, data_dir):
    return customer_ltv(_clean(spark, data_dir))


def monthly_orders_job(spark, data_dir):
    return monthly_orders(_clean(spark, data_dir))


def orders_by_hour_job(spark, data_dir):
    return orders_by_hour(_clean(spark, data_dir))


def orders_by_weekday_job(spark, data_dir):
    return orders_by_weekday(_clean(spark, data_dir))


def score_by_month_job(spark, data_dir):
    return score_by_month(_clean(spark, data_dir))


def score_by_season_job(spark, data_dir):
    return score_by_season(_clean(spark, data_dir))


def review_drivers_job(spark, data_dir):
    return review_drivers(_clean(spark, data_dir))


def delivery_by_score_job(spark, data_dir):
    return delivery_by_score(_clean(spark, data_dir))


def price_by_score_job(spark, data_dir):
    return price_by_score(_clean(spark, data_dir))


def basket_vs_rating_job(spark, data_dir):
    return basket_vs_rating(_clean(spark, data_dir))


def price_vs_freight_job(spark, data_dir):
    return price_vs_freight(_clean(spark, data_dir))


# ---- reference SQL (DuckDB) -----------------------------------------------

DD = "CAST(floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS BIGINT)"


def _corr(x: str, y: str) -> str:
    """SQL Pearson correlation over rows where both are non-null; null if constant."""
    both = f"({x}) IS NOT NULL AND ({y}) IS NOT NULL"
    xs = f"CASE WHEN {both} THEN CAST({x} AS DOUBLE) END"
    ys = f"CASE WHEN {both} THEN CAST({y} AS DOUBLE) END"
    return (
        f"CASE WHEN stddev_samp({xs}) > 0 AND stddev_samp({ys}) > 0 "
        f"THEN covar_samp({xs}, {ys}) / (stddev_samp({xs}) * stddev_samp({ys})) END"
    )


def _top(value: str, measure: str, k: int, where: str = "") -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY {measure} DESC, value) AS INTEGER) AS rank, value, {measure}
FROM (SELECT {value} AS value, count(*) AS rows FROM clean_fact {where} GROUP BY 1) t
ORDER BY {measure} DESC, value LIMIT {k}"""


def _hist_sql(src: str, x: str, bins: int, count_name: str) -> str:
    return f"""(WITH xs AS (SELECT CAST({x} AS DOUBLE) AS x FROM {src} WHERE {x} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM xs),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / (hi - lo) * {bins}) AS BIGINT) + 1, {bins}) END AS bin,
             count(*) AS n FROM xs, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / {bins} AS bin_low,
       lo + g.bin * (hi - lo) / {bins} AS bin_high, CAST(coalesce(c.n, 0) AS BIGINT) AS {count_name}
FROM b, range(1, {bins} + 1) g(bin) LEFT JOIN c ON c.bin = g.bin WHERE lo IS NOT NULL)"""


PRICE_HISTOGRAM_SQL = with_fact_ctes(
    f"""SELECT 'price' AS measure, * FROM {_hist_sql('keyed_fact', 'price', 50, 'rows')}
UNION ALL SELECT 'log_price', * FROM {_hist_sql('keyed_fact', 'ln(1 + CAST(price AS DOUBLE))', 50, 'rows')}"""
)

DIMENSION_DISTRIBUTIONS_SQL = with_fact_ctes(
    "SELECT dimension, value, count(*) AS rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value FROM keyed_fact" for d in DIMENSIONS
    )
    + ") u WHERE value IS NOT NULL GROUP BY 1, 2"
)

PURCHASE_DYNAMICS_SQL = with_fact_ctes(
    """, t AS (SELECT * FROM keyed_fact WHERE order_purchase_timestamp IS NOT NULL)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*) AS rows,
       count(*) / (SELECT count(DISTINCT customer_unique_id) FROM t) AS mean_per_customer
FROM t GROUP BY 1"""
)

PURCHASES_VS_REVIEWING_SQL = with_fact_ctes(
    f""", per AS (SELECT customer_unique_id, count(DISTINCT order_id) AS p,
                    max(CASE WHEN review_score IS NOT NULL THEN 1 ELSE 0 END) AS r
             FROM keyed_fact GROUP BY 1)
SELECT count(*) AS persons, {_corr('p', 'r')} AS correlation FROM per"""
)

TOP_LOCATIONS_SQL = with_fact_ctes(
    f"""SELECT 'state' AS level, * FROM ({_top('customer_state', 'rows', 10)})
UNION ALL SELECT 'city', * FROM ({_top('customer_city', 'rows', 10)})
UNION ALL SELECT 'city_state', * FROM ({_top("customer_city || ', ' || customer_state", 'rows', 10)})"""
)

TOP_CATEGORIES_IN_CITY_SQL = with_fact_ctes(
    _top("product_category_name_english", "rows", 10, f"WHERE customer_city = '{FOCUS_CITY}'")
)

CITY_SPEND_SQL = with_fact_ctes(
    """SELECT CAST(row_number() OVER (ORDER BY rows DESC, customer_city) AS INTEGER) AS rank, customer_city, rows,
       mean_payment, mean_freight FROM (
  SELECT customer_city, count(*) AS rows, avg(CAST(payment_value AS DOUBLE)) AS mean_payment,
         avg(CAST(freight_value AS DOUBLE)) AS mean_freight FROM clean_fact GROUP BY 1) t
ORDER BY rows DESC, customer_city LIMIT 10"""
)

SLOWEST_CITIES_SQL = with_fact_ctes(
    f"""SELECT CAST(row_number() OVER (ORDER BY m DESC, customer_city) AS INTEGER) AS rank, customer_city,
       m AS mean_delivery_days FROM (
  SELECT customer_city, avg({DD}) AS m FROM clean_fact GROUP BY 1) t WHERE m IS NOT NULL
ORDER BY m DESC, customer_city LIMIT 10"""
)

BUSY_CITY_DELIVERY_SQL = with_fact_ctes(
    f"""SELECT CAST(row_number() OVER (ORDER BY m DESC NULLS LAST, customer_city) AS INTEGER) AS rank, customer_city,
       rows, m AS mean_delivery_days FROM (
  SELECT customer_city, count(*) AS rows, avg({DD}) AS m FROM clean_fact GROUP BY 1
  ORDER BY rows DESC, customer_city LIMIT 10) t"""
)

CITY_GROUP_FREQUENCY_SQL = with_fact_ctes(
    f"""SELECT city_group, count(*) AS accounts, avg(n) AS mean_rows FROM (
  SELECT CASE WHEN customer_city IN ('{LARGE_CITIES[0]}', '{LARGE_CITIES[1]}') THEN 'Large City' ELSE 'Other City' END
         AS city_group, customer_id, count(*) AS n FROM clean_fact GROUP BY 1, 2) t GROUP BY 1"""
)

PHOTOS_VS_ORDERS_SQL = with_fact_ctes(
    f"""SELECT count(*) FILTER (WHERE ph IS NOT NULL AND o IS NOT NULL) AS products, {_corr('ph', 'o')} AS correlation
FROM (SELECT product_id, avg(product_photos_qty) AS ph, count(DISTINCT order_id) AS o FROM clean_fact GROUP BY 1) t"""
)

DESCRIPTION_VS_ORDERS_SQL = with_fact_ctes(
    f"""SELECT count(*) FILTER (WHERE l IS NOT NULL) AS products, {_corr('l', 'n')} AS correlation
FROM (SELECT product_id, avg(product_description_lenght) AS l, count(*) AS n FROM clean_fact GROUP BY 1) t"""
)

TOP_CATEGORIES_SQL = with_fact_ctes(
    """SELECT CAST(row_number() OVER (ORDER BY orders DESC, value) AS INTEGER) AS rank, value, orders FROM (
  SELECT product_category_name_english AS value, count(DISTINCT order_id) AS orders FROM clean_fact GROUP BY 1) t
ORDER BY orders DESC, value LIMIT 10"""
)

REVIEWER_FREQUENCY_SQL = with_fact_ctes(
    """SELECT CASE WHEN d = 1 THEN 'with' ELSE 'without' END AS "group", count(*) AS accounts, avg(n) AS mean_rows
FROM (SELECT customer_id, count(*) AS n, max(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END) AS d
      FROM clean_fact GROUP BY 1) t GROUP BY 1"""
)

PAYMENT_TYPE_VALUE_SQL = with_fact_ctes(
    "SELECT payment_type, count(*) AS rows, avg(CAST(payment_value AS DOUBLE)) AS mean_payment FROM clean_fact GROUP BY 1"
)

MONTHLY_ORDERS_SQL = with_fact_ctes(
    """SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       make_date(year(order_purchase_timestamp), month(order_purchase_timestamp), 1) AS month_start, count(*) AS rows
FROM clean_fact GROUP BY 1, 2, 3"""
)

ORDERS_BY_HOUR_SQL = with_fact_ctes(
    "SELECT CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, count(*) AS rows FROM clean_fact GROUP BY 1"
)

ORDERS_BY_WEEKDAY_SQL = with_fact_ctes(
    "SELECT CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS weekday, count(*) AS rows FROM clean_fact GROUP BY 1"
)

_REPEAT = """, acc AS (SELECT customer_id, count(*) AS n FROM clean_fact GROUP BY 1),
r AS (SELECT f.*, acc.n > 1 AS is_repeat FROM clean_fact f JOIN acc USING (customer_id))
"""

REPEAT_RATE_BY_WEEKDAY_SQL = with_fact_ctes(
    _REPEAT
    + """SELECT CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS weekday, count(*) AS rows,
       avg(CASE WHEN is_repeat THEN 1.0 ELSE 0.0 END) AS repeat_share FROM r GROUP BY 1"""
)

DELIVERY_BY_REPEAT_SQL = with_fact_ctes(
    _REPEAT + f"SELECT is_repeat, count(*) AS rows, avg({DD}) AS mean_delivery_days FROM r GROUP BY 1"
)

REPEAT_RATE_BY_PRICE_SQL = with_fact_ctes(
    _REPEAT
    + """, med AS (SELECT quantile_cont(CAST(price AS DOUBLE), 0.5) AS m FROM clean_fact)
SELECT CASE WHEN CAST(price AS DOUBLE) < m THEN 'Cheap' ELSE 'Expensive' END AS price_category, count(*) AS rows,
       avg(CASE WHEN is_repeat THEN 1.0 ELSE 0.0 END) AS repeat_share FROM r, med GROUP BY 1"""
)

SCORE_BY_MONTH_SQL = with_fact_ctes(
    """SELECT CAST(month(order_purchase_timestamp) AS INTEGER) AS month, count(*) AS rows, avg(review_score) AS mean_score
FROM clean_fact GROUP BY 1"""
)

SCORE_BY_SEASON_SQL = with_fact_ctes(
    """SELECT season, CAST(CASE season WHEN 'winter' THEN 1 WHEN 'spring' THEN 2 WHEN 'summer' THEN 3 ELSE 4 END AS INTEGER)
       AS position, count(*) AS rows, avg(review_score) AS mean_score FROM (
  SELECT *, CASE WHEN month(order_purchase_timestamp) IN (12, 1, 2) THEN 'winter'
                 WHEN month(order_purchase_timestamp) IN (3, 4, 5) THEN 'spring'
                 WHEN month(order_purchase_timestamp) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
  FROM clean_fact) t GROUP BY 1"""
)

CATEGORY_SERVICE_SQL = with_fact_ctes(
    f""", per AS (SELECT product_category_name, count(*) AS rows, avg({DD}) AS mean_delivery_days,
                    avg(review_score) AS mean_score FROM clean_fact GROUP BY 1),
rk AS (SELECT product_category_name, row_number() OVER (ORDER BY rows DESC, product_category_name) AS r FROM per)
SELECT product_category_name, rows, mean_delivery_days, mean_score,
       CAST(CASE WHEN r <= 20 THEN r END AS INTEGER) AS busy_rank FROM per JOIN rk USING (product_category_name)"""
)

SELLER_STATE_RATING_SQL = with_fact_ctes(
    """SELECT seller_state, rows, mean_score, CAST(row_number() OVER (ORDER BY rows DESC, seller_state) AS INTEGER) AS rank
FROM (SELECT seller_state, count(*) AS rows, avg(review_score) AS mean_score FROM clean_fact GROUP BY 1) t"""
)

BASKET_VS_RATING_SQL = with_fact_ctes(
    f"""SELECT count(*) AS orders, {_corr('n', 's')} AS correlation
FROM (SELECT order_id, count(*) AS n, avg(review_score) AS s FROM clean_fact GROUP BY 1) t"""
)

REVIEW_DRIVERS_SQL = with_fact_ctes(
    ", d AS (SELECT *, " + DD + " AS delivery_days FROM clean_fact),\n"
    "w AS (SELECT "
    + ", ".join(f"{_corr(f, 'review_score')} AS {f}" for f in REVIEW_FEATURES)
    + " FROM d),\nl AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS feature, {f} AS r FROM w" for f in REVIEW_FEATURES)
    + ")\nSELECT feature, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank FROM l"
)

DELIVERY_BY_SCORE_SQL = with_fact_ctes(
    f"SELECT review_score, round_even(avg({DD}), 2) AS mean_delivery_days FROM clean_fact GROUP BY 1"
)

PRICE_BY_SCORE_SQL = with_fact_ctes(
    """, per AS (SELECT review_score, CAST(sum(price) * 100 AS HUGEINT) AS u, count(price) AS n FROM clean_fact GROUP BY 1),
qr AS (SELECT review_score, n, u // n AS q, u - (u // n) * n AS r FROM per)
SELECT review_score, CAST((q + CASE WHEN 2 * r > n OR (2 * r = n AND q % 2 = 1) THEN 1 ELSE 0 END) / 100.0
       AS DECIMAL(16,2)) AS mean_price FROM qr"""
)

PRICE_VS_FREIGHT_SQL = with_fact_ctes(
    """, b AS (SELECT min(CAST(price AS DOUBLE)) AS pl, max(CAST(price AS DOUBLE)) AS ph,
                min(CAST(freight_value AS DOUBLE)) AS fl, max(CAST(freight_value AS DOUBLE)) AS fh FROM clean_fact)
SELECT CAST(CASE WHEN ph = pl THEN 1 ELSE least(floor((CAST(price AS DOUBLE) - pl) / (ph - pl) * 50) + 1, 50) END AS INTEGER) AS price_bin,
       CAST(CASE WHEN fh = fl THEN 1 ELSE least(floor((CAST(freight_value AS DOUBLE) - fl) / (fh - fl) * 50) + 1, 50) END AS INTEGER) AS freight_bin,
       count(*) AS rows
FROM clean_fact, b GROUP BY 1, 2"""
)

CUSTOMER_LTV_SQL = with_fact_ctes(
    ", per AS (SELECT customer_id, count(DISTINCT order_id) * avg(CAST(price AS DOUBLE)) AS ltv FROM clean_fact GROUP BY 1)\n"
    + "SELECT * FROM " + _hist_sql("per", "ltv", 50, "accounts")
)

DELIVERY_VS_ESTIMATE_SQL = with_fact_ctes(
    """, o AS (
  SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month, customer_state,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late
  FROM clean_fact)
SELECT order_month, customer_state, count(*) AS orders, CAST(sum(CAST(late AS BIGINT)) AS BIGINT) AS late_orders,
       avg(CAST(late AS DOUBLE)) AS late_share
FROM o GROUP BY 1, 2"""
)

SELLER_SCORECARD_SQL = with_fact_ctes(
    """SELECT seller_id, seller_state, count(*) AS rows, count(DISTINCT order_id) AS orders,
       avg(CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE))
                AS DOUBLE)) AS mean_delay_days,
       avg(CAST(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS DOUBLE))
         AS late_share,
       avg(review_score) AS mean_review_score
FROM clean_fact GROUP BY 1, 2"""
)
