"""Approximate and sketch-based reports.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``, exact
while a group holds few values), quantiles use ``percentile_approx``. Both are
ordinary partial aggregates: each task builds a small sketch and only the
sketches are shuffled, so their cost does not grow with a hot key.

Heavy hitters and top phrases are counted exactly with a partial aggregation:
the key spaces (products of the catalogue, normalized search phrases) are
combined on the map side, which is cheaper on Spark than a sketch that would
still need a candidate pass, and exact counts meet any error bound.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.clicks import flatten_clicks
from shoplake.plans import base
from shoplake.plans.marts import normalize_phrase
from shoplake.sources import feeds


def approx_daily_sessions(spark: SparkSession, raw_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct sessions and event ids per local day of the click log.

    DataSketches HLL sketches: exact while a day has few values (list mode),
    about 1% relative standard error beyond, and mergeable across days.
    """
    c = flatten_clicks(feeds.click_log(spark, raw_dir))
    return c.where(F.col("event_time").isNotNull()).groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).cast("bigint").alias("sessions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("event_id", lg_k)).cast("bigint").alias("events"))


def approx_basket_quantiles(spark: SparkSession, raw_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of paid basket value per payment method."""
    b = base.paid_bookings(feeds.booking_feed(spark, raw_dir)).where(F.col("items_value").isNotNull())
    q = F.percentile_approx("items_value", [0.5, 0.9, 0.99], accuracy)
    return b.groupBy("payment_method").agg(F.count(F.lit(1)).cast("bigint").alias("bookings"), q.alias("q")) \
        .select("payment_method", "bookings",
                F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
                F.col("q")[2].cast("bigint").alias("p99"))


def approx_hot_products(spark: SparkSession, raw_dir: str, share: float = 0.001) -> DataFrame:
    """Products whose cart adds exceed ``share`` of all cart adds (repeated events included)."""
    c = flatten_clicks(feeds.click_log(spark, raw_dir))
    adds = c.where((F.col("event_name") == "ADD_TO_CART") & F.col("product_id").isNotNull())
    counts = adds.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("cart_adds"))
    total = adds.agg(F.count(F.lit(1))).first()[0]
    return counts.where(F.col("cart_adds") > F.lit(share * total))


def approx_top_search_keywords(spark: SparkSession, raw_dir: str, top: int = 50) -> DataFrame:
    """The ``top`` most searched normalized phrases over the whole click log (repeats included)."""
    c = flatten_clicks(feeds.click_log(spark, raw_dir)).where(F.col("event_name") == "SEARCH")
    p = c.select(normalize_phrase(F.col("search_keywords")).alias("phrase")).where(F.col("phrase").isNotNull())
    counts = p.groupBy("phrase").agg(F.count(F.lit(1)).cast("bigint").alias("searches"))
    return counts.orderBy(F.col("searches").desc(), F.col("phrase").asc()).limit(top)


def monthly_buyer_sketches(spark: SparkSession, raw_dir: str, lg_k: int = 16) -> DataFrame:
    """Per local month: a mergeable HLL sketch of paid buyers and the exact paid order count.

    Sketches of data blocks or months merge with ``hll_union_agg``.
    """
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir)).where(F.col("month").isNotNull())
    return paid.groupBy("month").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("buyers_sketch"),
        F.count_distinct("booking_id").cast("bigint").alias("orders"))


def approx_monthly_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct paying customers and exact orders per local month."""
    s = monthly_buyer_sketches(spark, raw_dir)
    return s.select("month", F.hll_sketch_estimate("buyers_sketch").cast("bigint").alias("buyers"), "orders")

