"""Reports for the product pages and the shop's monitor: companions of a product, and the day's figures."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.config import FAILED_STATUS, PAID_STATUS
from shoplake.functions.cart import parse_cart
from shoplake.functions.clicks import decode_clicks, flatten_clicks
from shoplake.plans import base
from shoplake.sources import feeds

#: Products of a basket that are paired in one step; the pairs of a larger basket are dealt out.
_BLOCK = 200


def paid_baskets(feed: DataFrame) -> DataFrame:
    """``basket``: the distinct products of every booking with a successful payment; none without products."""
    items = feed.where(F.col("payment_status") == PAID_STATUS).select("booking_id", F.explode(parse_cart(F.col("product_metadata"))).alias("it"))
    return (items.where(F.col("it.product_id").isNotNull()).groupBy("booking_id")
            .agg(F.array_sort(F.collect_set("it.product_id")).alias("basket")).select("basket"))


def product_pairs(baskets: DataFrame, block: int = _BLOCK) -> DataFrame:
    """``a``, ``b`` (a < b) and ``together``: in how many baskets both products are.

    A basket is cut into blocks, and every two of its blocks are paired for themselves. Baskets of one block
    stay where they are; the block pairs of larger ones go to different tasks, so no task pairs a huge basket alone.
    Counts are added up by pair before the shuffle, so a product in most baskets is spread over its partners.
    """
    last = F.floor((F.size("basket") - 1) / block).cast("int")
    part = lambda i: F.slice("basket", F.col(i) * block + 1, F.lit(block))

    def pairs(rows):
        return (rows.select(part("i").alias("left"), F.explode(part("j")).alias("b"))
                .select("b", F.explode(F.filter("left", lambda a: a < F.col("b"))).alias("a")))

    small = baskets.where(F.size("basket").between(2, block)).select("basket", F.lit(0).alias("i"), F.lit(0).alias("j"))
    large = (baskets.where(F.size("basket") > block).select("basket", F.explode(F.sequence(F.lit(0), last)).alias("j"))
             .select("basket", "j", F.explode(F.sequence(F.lit(0), "j")).alias("i")).repartition("basket", "i", "j"))
    return pairs(small).unionByName(pairs(large)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def also_bought(spark: SparkSession, raw_dir: str, top: int = 10) -> DataFrame:
    """For each product the ten products most often bought together with it, and how much oftener than by chance."""
    baskets = paid_baskets(feeds.booking_feed(spark, raw_dir))
    pairs = product_pairs(baskets)
    both = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), "together").unionByName(
        pairs.select(F.col("b").alias("product_id"), F.col("a").alias("companion_id"), "together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("together"), "companion_id")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sold = baskets.select(F.explode("basket").alias("id")).groupBy("id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    of = lambda key: sold.select(F.col("id").alias(key), F.col("n").alias(f"{key}_n"))
    everything = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    return best.join(of("product_id"), "product_id").join(of("companion_id"), "companion_id").select(
        "product_id", "rank", "companion_id", "together",
        (F.col("together") * everything / (F.col("product_id_n") * F.col("companion_id_n"))).alias("lift"))


def daily_business_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per local day: sessions, paid and failed orders, buyers, revenue of the day and of seven days, best product."""
    day = lambda c: F.to_date(c).alias("day")
    clicks = flatten_clicks(feeds.click_log(spark, raw_dir)).unionByName(decode_clicks(feeds.click_messages(spark, raw_dir)))
    sessions = clicks.where(F.col("event_time").isNotNull()).groupBy(day("event_time")).agg(F.count_distinct("session_id").alias("sessions"))

    bookings = base.read_bookings(spark, raw_dir).where(F.col("created_at").isNotNull()).withColumnRenamed("local_date", "day")
    paid = bookings.where("paid")
    orders = bookings.groupBy("day").agg(
        F.count_distinct(F.when(F.col("paid"), F.col("booking_id"))).alias("orders"),
        F.count_distinct(F.when(F.col("payment_status") == FAILED_STATUS, F.col("booking_id"))).alias("failed"),
        F.count_distinct(F.when(F.col("paid"), F.col("customer_id"))).alias("buyers"))
    revenue = paid.groupBy("day").agg(F.sum("items_value").alias("revenue"))
    # a day counts for itself and the six after it, whether or not they have bookings
    week = revenue.select(F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"), F.col("revenue").alias("revenue_7d"))
    new_buyers = (paid.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min("day").alias("day"))
                  .groupBy("day").agg(F.count(F.lit(1)).alias("new_buyers")))
    value = F.col("it.quantity").cast("bigint") * F.col("it.item_price")
    best = (paid.select("day", F.explode("items").alias("it")).where(F.col("it.product_id").isNotNull())
            .groupBy("day", "it.product_id").agg(F.coalesce(F.sum(value), F.lit(0)).alias("value"))
            .groupBy("day").agg(F.max_by("product_id", F.struct("value", -F.col("product_id"))).alias("top_product_id")))

    figures = ["sessions", "orders", "failed", "buyers", "new_buyers", "revenue", "revenue_7d"]
    parts = [p.withColumn("seen", F.lit(p is not week)) for p in (sessions, orders, revenue, week, new_buyers)]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("day").agg(
        F.max("seen").alias("seen"), *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in figures])
    return days.where("seen").join(best, "day", "left").select("day", *figures, "top_product_id")
