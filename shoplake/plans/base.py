"""Shared inputs of the marts: distinct bookings with item statistics, deduplicated clicks.

Bookings
    One row per distinct booking-feed row (exact repeats once; rows that
    differ count separately), with local times, the parsed cart, and per-row
    item statistics computed with higher-order functions on the cart array:
    ``n_items`` (0 for an unusable cart), ``units`` (sum of non-null
    quantities) and ``items_value`` (sum of quantity x item_price over items
    with both, 64-bit). ``units`` and ``items_value`` are null when no item
    qualifies, as SQL sums are. ``paid`` means payment_status is exactly
    ``Success``.

Clicks
    Click-log rows flattened to the twelve click columns and kept once per
    event_id (the log repeats events; copies are identical).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.config import PAID_STATUS
from shoplake.functions.cart import item_count, items_value, units
from shoplake.functions.clicks import flatten_clicks
from shoplake.functions.times import month_start
from shoplake.plans.ingest import bookings_with_items, clean_products
from shoplake.sources import feeds


def bookings(feed: DataFrame) -> DataFrame:
    """Distinct booking rows with local times, ``items`` and item statistics."""
    b = bookings_with_items(feed.distinct(), amounts="bigint")
    return b.withColumns({
        "paid": F.coalesce(F.col("payment_status") == PAID_STATUS, F.lit(False)),
        "n_items": item_count(F.col("items")),
        "units": units(F.col("items")),
        "items_value": items_value(F.col("items")),
        "local_date": F.to_date("created_at"),
        "month": month_start(F.col("created_at")),
    })


def paid_bookings(feed: DataFrame) -> DataFrame:
    """Distinct bookings with a successful payment; the status filter reaches the scan."""
    return bookings(feed.where(F.col("payment_status") == PAID_STATUS))


def paid_items(feed: DataFrame) -> DataFrame:
    """One row per item of a paid distinct booking row, with ``value`` (null unless both fields are present)."""
    b = paid_bookings(feed).select("booking_id", "customer_id", "created_at", "month", "session_id",
                                   F.explode("items").alias("it"))
    return b.select("booking_id", "customer_id", "created_at", "month", "session_id",
                    F.col("it.product_id").alias("product_id"), F.col("it.quantity").alias("quantity"),
                    F.col("it.item_price").alias("item_price"),
                    (F.col("it.quantity").cast("bigint") * F.col("it.item_price").cast("bigint")).alias("value"))


def clicks(log: DataFrame, event_names=None) -> DataFrame:
    """Flattened click rows, one per event_id, optionally only of some event names.

    Copies of an event are identical rows, so filtering by event name before
    the deduplication gives the same rows and shuffles only what is needed.
    """
    if event_names is not None:
        log = log.where(F.col("event_name").isin(list(event_names)))
    return flatten_clicks(log.dropDuplicates(["event_id"]))


def product_attributes(products_feed: DataFrame) -> DataFrame:
    """One row per product id: its smallest brand and its smallest (master, sub) category pair, nulls last."""
    p = clean_products(products_feed).where(F.col("id").isNotNull())
    cat_key = F.struct(F.col("master_category").isNull().alias("m0"), F.col("master_category").alias("m"),
                       F.col("sub_category").isNull().alias("s0"), F.col("sub_category").alias("s"))
    agg = p.groupBy("id").agg(F.min("brand").alias("brand"), F.min(cat_key).alias("cat"))
    return agg.select(F.col("id").alias("product_id"), "brand",
                      F.col("cat.m").alias("master_category"), F.col("cat.s").alias("sub_category"))


def read_bookings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return bookings(feeds.booking_feed(spark, raw_dir))


def read_clicks(spark: SparkSession, raw_dir: str, event_names=None) -> DataFrame:
    return clicks(feeds.click_log(spark, raw_dir), event_names)
