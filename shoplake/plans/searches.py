"""Which search phrases lead to sales: what shoppers put into the cart after a search, and what of it was paid."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.config import PAID_STATUS
from shoplake.plans.marts import normalize_phrase
from shoplake.sources import feeds
from shoplake.streaming.history import merged_clicks

_HOUR = ["session_id", "hour"]


def credit_searches(events: DataFrame) -> DataFrame:
    """``phrase``, ``searches``, ``cart_adds``, ``paid_adds`` and ``revenue`` of every phrase searched.

    An item put into the cart is credited to the last search before it in its session; one at the same time is
    too late. It is paid when a successful booking of the session follows, at the same time or later. Events
    without a session or time are left out, and so are searches without a phrase.

    Sessions are cut into hours, so that a crawler's endless session is spread over many tasks: within an hour
    the events are put in order, and from hour to hour only the last phrase is carried on.
    """
    name = F.col("event_name")
    phrase = F.when(name == "SEARCH", normalize_phrase(F.col("search_keywords")))
    paid = (name == "BOOKING") & (F.col("payment_status") == PAID_STATUS)
    steps = (events.where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
             .select("session_id", (F.unix_date(F.to_date("event_time")) * 24 + F.hour("event_time")).alias("hour"), "event_time",
                     "event_id", phrase.alias("phrase"), (name == "ADD_TO_CART").alias("added"), F.when(paid, F.col("event_time")).alias("paid_at"),
                     (F.col("quantity").cast("bigint") * F.col("item_price")).alias("value"))
             .where(F.col("phrase").isNotNull() | F.col("added") | F.col("paid_at").isNotNull()).checkpoint())

    by_hour = Window.partitionBy("session_id").orderBy("hour")
    everything = by_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    searched = F.when(F.col("phrase").isNotNull(), F.struct("event_time", "event_id", "phrase"))
    hours = steps.groupBy(*_HOUR).agg(F.max(searched).alias("last"), F.max("paid_at").alias("paid_at")).select(
        *_HOUR, F.last("last.phrase", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
        F.max("paid_at").over(everything).alias("last_paid"))

    # at equal times, additions to the cart come before searches
    in_order = Window.partitionBy(*_HOUR).orderBy("event_time", F.col("phrase").isNotNull(), "event_id")
    before = F.last("phrase", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = steps.withColumn("before", before).join(hours, _HOUR).select(
        F.when(F.col("added"), F.coalesce("before", "carried")).otherwise(F.col("phrase")).alias("phrase"), "added", "value",
        (F.col("added") & F.coalesce(F.col("last_paid") >= F.col("event_time"), F.lit(False))).alias("sold"))
    return credited.where(F.col("phrase").isNotNull()).groupBy("phrase").agg(
        F.count_if(~F.col("added")).alias("searches"), F.count_if("added").alias("cart_adds"), F.count_if("sold").alias("paid_adds"),
        F.coalesce(F.sum(F.when(F.col("sold"), F.col("value"))), F.lit(0)).cast("bigint").alias("revenue"))


def search_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Searches, additions to the cart, paid ones and revenue by search phrase, over the click log and the topic."""
    return credit_searches(merged_clicks(feeds.click_log(spark, raw_dir), feeds.click_messages(spark, raw_dir)))
