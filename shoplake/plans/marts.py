"""Gold marts for the shop's four insight areas: customer spend, product performance,
business growth and customer activity.

Every mart is one lazy plan over the distinct bookings and deduplicated
clicks of :mod:`shoplake.plans.base`. Aggregations use partial (map-side)
aggregation, so a very active customer or a crawler session is combined on
the map side before any shuffle; a distinct count shuffles on (group, value)
first, so a hot group is spread too. Per-group rankings use window functions
with a rank limit, which Spark turns into a partial top-k before the exchange.
Product and customer lookups carry no join hint: adaptive execution broadcasts
them only when their measured size allows it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.config import PAID_STATUS
from shoplake.functions.checks import parse_date
from shoplake.functions.times import month_start
from shoplake.operators.ranking import ntile_by
from shoplake.plans import base
from shoplake.plans.ingest import booking_lines
from shoplake.sources import feeds

LONG = "bigint"


def _sum(c):
    return F.sum(c).cast(LONG)


# -- revenue ----------------------------------------------------------------

def monthly_revenue_by_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, units and merchandise revenue of successful bookings by local month and payment method.

    Counted over bronze cart lines (repeated booking rows count again in units
    and revenue); lines with a null quantity or price add nothing.
    """
    lines = booking_lines(feeds.booking_feed(spark, raw_dir))
    paid = lines.where((F.col("payment_status") == PAID_STATUS) & F.col("created_at").isNotNull())
    valued = F.col("quantity").isNotNull() & F.col("item_price").isNotNull()
    return paid.groupBy(
        F.year("created_at").alias("year"), F.month("created_at").alias("month"), "payment_method",
    ).agg(
        F.count_distinct("booking_id").cast(LONG).alias("orders"),
        _sum(F.when(valued, F.col("quantity"))).alias("units"),
        _sum(F.when(valued, F.col("quantity").cast(LONG) * F.col("item_price").cast(LONG))).alias("revenue"),
    )


def customer_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lifetime paid spend, orders, first and last purchase per customer; ``known`` if in the shopper export."""
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir)).where(F.col("customer_id").isNotNull())
    per_customer = paid.groupBy("customer_id").agg(
        F.count_distinct("booking_id").cast(LONG).alias("orders"),
        _sum("items_value").alias("items_value"),
        _sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("paid_total"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
    )
    shoppers = feeds.shopper_feed(spark, raw_dir).select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct().withColumn("known", F.lit(True))
    return per_customer.join(shoppers, "customer_id", "left").select(
        "customer_id", "orders", "items_value", "paid_total", "first_order", "last_order",
        F.coalesce("known", F.lit(False)).alias("known"))


def brand_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units, revenue and orders of paid items per product brand (null for unknown products)."""
    items = base.paid_items(feeds.booking_feed(spark, raw_dir))
    attrs = base.product_attributes(feeds.product_feed(spark, raw_dir)).select("product_id", "brand")
    return items.join(attrs, "product_id", "left").groupBy("brand").agg(
        _sum("quantity").alias("units"),
        _sum("value").alias("revenue"),
        F.count_distinct("booking_id").cast(LONG).alias("orders"),
    )


def monthly_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Paid revenue, orders and customers per local month, with month-on-month revenue growth."""
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir)).where(F.col("created_at").isNotNull())
    per_month = paid.groupBy("month").agg(
        F.coalesce(_sum("items_value"), F.lit(0).cast(LONG)).alias("revenue"),
        F.count_distinct("booking_id").cast(LONG).alias("orders"),
        F.count_distinct("customer_id").cast(LONG).alias("customers"),
    )
    # one row per calendar month between the first and the last (a few hundred rows at most)
    span = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    filled = months.join(per_month, "month", "left").select(
        "month",
        F.coalesce("revenue", F.lit(0).cast(LONG)).alias("revenue"),
        F.coalesce("orders", F.lit(0).cast(LONG)).alias("orders"),
        F.coalesce("customers", F.lit(0).cast(LONG)).alias("customers"),
    )
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return filled.withColumn(
        "revenue_growth", F.when(prev.isNotNull() & (prev != 0), F.col("revenue") / prev - 1).cast("double"))


def product_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product: item views, cart adds, paid units and revenue; ``in_catalogue`` if the catalogue has it."""
    clicks = base.read_clicks(spark, raw_dir, ["ITEM_DETAIL", "ADD_TO_CART"]).where(F.col("product_id").isNotNull())
    click_counts = clicks.groupBy("product_id").agg(
        F.count(F.when(F.col("event_name") == "ITEM_DETAIL", 1)).cast(LONG).alias("views"),
        F.count(F.when(F.col("event_name") == "ADD_TO_CART", 1)).cast(LONG).alias("cart_adds"),
    )
    b = base.bookings(feeds.booking_feed(spark, raw_dir))
    items = b.select("paid", F.explode("items").alias("it")).where(F.col("it.product_id").isNotNull())
    sales = items.groupBy(F.col("it.product_id").alias("product_id")).agg(
        _sum(F.when(F.col("paid"), F.col("it.quantity"))).alias("units"),
        _sum(F.when(F.col("paid"), F.col("it.quantity").cast(LONG) * F.col("it.item_price").cast(LONG))).alias("revenue"),
    )
    catalogue = feeds.product_feed(spark, raw_dir).select(F.col("id").cast("int").alias("product_id")) \
        .where(F.col("product_id").isNotNull()).distinct().withColumn("in_catalogue", F.lit(True))
    zero = F.lit(0).cast(LONG)
    return click_counts.join(sales, "product_id", "full").join(catalogue, "product_id", "left").select(
        "product_id",
        F.coalesce("views", zero).alias("views"), F.coalesce("cart_adds", zero).alias("cart_adds"),
        F.coalesce("units", zero).alias("units"), F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"))


def promo_effectiveness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per promotion code as written: bookings, paid bookings, paid discount and mean paid basket value."""
    b = base.bookings(feeds.booking_feed(spark, raw_dir)).where(F.col("promo_code").isNotNull())
    return b.groupBy("promo_code").agg(
        F.count_distinct("booking_id").cast(LONG).alias("bookings"),
        F.count_distinct(F.when(F.col("paid"), F.col("booking_id"))).cast(LONG).alias("paid"),
        F.coalesce(_sum(F.when(F.col("paid"), F.coalesce(F.col("promo_amount"), F.lit(0)))),
                   F.lit(0).cast(LONG)).alias("discount"),
        F.avg(F.when(F.col("paid"), F.col("items_value"))).cast("double").alias("avg_items_value"),
    )


def payment_failure_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of failed payments per local month and payment method."""
    b = base.bookings(feeds.booking_feed(spark, raw_dir)).where(
        F.col("created_at").isNotNull() & F.col("payment_status").isin("Success", "Failed"))
    return b.groupBy("month", "payment_method").agg(
        F.count(F.lit(1)).cast(LONG).alias("bookings"),
        F.count(F.when(F.col("payment_status") == "Failed", 1)).cast(LONG).alias("failed"),
    ).withColumn("failure_rate", (F.col("failed") / F.col("bookings")).cast("double"))


def _customer_home(spark, raw_dir, with_location: bool = True) -> DataFrame:
    """Each customer's home from its shopper row with the smallest (country, location), nulls last."""
    s = feeds.shopper_feed(spark, raw_dir).where(F.col("customer_id").isNotNull())
    parts = [F.col("home_country").isNull().alias("c0"), F.col("home_country").alias("c")]
    if with_location:
        parts += [F.col("home_location").isNull().alias("l0"), F.col("home_location").alias("l")]
    home = s.groupBy("customer_id").agg(F.min(F.struct(*parts)).alias("h"))
    cols = [F.col("h.c").alias("home_country")] + ([F.col("h.l").alias("home_location")] if with_location else [])
    return home.select("customer_id", *cols)


def country_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Paid revenue, buyers and orders per customer home country and province."""
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir))
    joined = paid.join(_customer_home(spark, raw_dir), "customer_id", "left")
    return joined.groupBy("home_country", "home_location").agg(
        _sum("items_value").alias("revenue"),
        F.count_distinct("customer_id").cast(LONG).alias("buyers"),
        F.count_distinct("booking_id").cast(LONG).alias("orders"),
    )


def category_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly paid units and revenue by master and sub category, with each category's share of the month."""
    items = base.paid_items(feeds.booking_feed(spark, raw_dir)).where(F.col("month").isNotNull())
    attrs = base.product_attributes(feeds.product_feed(spark, raw_dir)).drop("brand")
    per = items.join(attrs, "product_id", "left").groupBy("month", "master_category", "sub_category").agg(
        _sum("quantity").alias("units"), _sum("value").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.withColumn("share", F.when(total != 0, F.col("revenue") / total).cast("double"))


def top_products_per_category(spark: SparkSession, raw_dir: str, top: int = 10) -> DataFrame:
    """Top products by paid revenue in each master category; ties share a rank and are all kept."""
    items = base.paid_items(feeds.booking_feed(spark, raw_dir))
    attrs = base.product_attributes(feeds.product_feed(spark, raw_dir)).select("product_id", "master_category")
    revenue = items.join(attrs, "product_id", "inner").groupBy("master_category", "product_id").agg(
        _sum("value").alias("revenue")).where(F.col("revenue").isNotNull())
    rank = F.rank().over(Window.partitionBy("master_category").orderBy(F.col("revenue").desc()))
    return revenue.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top) \
        .select("master_category", "product_id", "revenue", "rank")


# -- customers ---------------------------------------------------------------

def new_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shoppers joining per month and how many bought (paid) within 30 days of joining."""
    s = feeds.shopper_feed(spark, raw_dir).where(F.col("customer_id").isNotNull())
    joined = s.select("customer_id", parse_date(F.col("first_join_date")).alias("joined_on")) \
        .where(F.col("joined_on").isNotNull()).groupBy("customer_id").agg(F.min("joined_on").alias("joined_on"))
    # distinct paid (customer, day) pairs: at most one row per customer and day before the join
    days = base.paid_bookings(feeds.booking_feed(spark, raw_dir)).where(
        F.col("customer_id").isNotNull() & F.col("local_date").isNotNull()).select("customer_id", "local_date").distinct()
    converted = joined.join(days, "customer_id").where(
        F.datediff("local_date", "joined_on").between(0, 30)).select("customer_id").distinct() \
        .withColumn("converted", F.lit(1))
    return joined.join(converted, "customer_id", "left").groupBy(
        F.trunc("joined_on", "month").alias("month")).agg(
        F.count(F.lit(1)).cast(LONG).alias("joined"),
        F.count("converted").cast(LONG).alias("converted"))


def cohort_retention(spark: SparkSession, raw_dir: str, horizon: int = 12) -> DataFrame:
    """Share of each first-purchase cohort buying again 0..12 months later."""
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir)).where(
        F.col("customer_id").isNotNull() & F.col("month").isNotNull())
    active = paid.select("customer_id", "month").distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).cast(LONG).alias("cohort_size"))
    after = F.months_between("month", "cohort").cast("int")
    counts = active.join(cohort, "customer_id").withColumn("months_after", after) \
        .where(F.col("months_after").between(0, horizon)) \
        .groupBy("cohort", "months_after").agg(F.count(F.lit(1)).cast(LONG).alias("active"))
    # one value, the data's last month, bounds the grid of (cohort, months_after)
    last_month = active.agg(F.max("month")).first()[0]
    grid = sizes.select("cohort", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("months_after"))
    grid = grid.where(F.add_months("cohort", F.col("months_after")) <= F.lit(last_month))
    return grid.join(counts, ["cohort", "months_after"], "left").select(
        "cohort", F.col("months_after").cast("int"), "cohort_size",
        F.coalesce("active", F.lit(0).cast(LONG)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention"))


def repeat_purchase_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of buyers with two or more paid bookings, per home country."""
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir)).where(F.col("customer_id").isNotNull())
    per_customer = paid.groupBy("customer_id").agg(F.count_distinct("booking_id").alias("n"))
    home = _customer_home(spark, raw_dir, with_location=False)
    return per_customer.join(home, "customer_id", "left").groupBy("home_country").agg(
        F.count(F.lit(1)).cast(LONG).alias("buyers"),
        F.count(F.when(F.col("n") >= 2, 1)).cast(LONG).alias("repeat_buyers"),
    ).withColumn("rate", (F.col("repeat_buyers") / F.col("buyers")).cast("double"))


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Paid booking rows and their units by number of cart items."""
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir))
    return paid.groupBy(F.col("n_items").cast("int").alias("items")).agg(
        F.count(F.lit(1)).cast(LONG).alias("bookings"), _sum("units").alias("total_units"))


def customer_rfm(spark: SparkSession, raw_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary values and 1..5 quintile scores (5 best) per buying customer."""
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir)).where(
        F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    rfm = paid.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("local_date")).cast("int").alias("recency_days"),
        F.count_distinct("booking_id").cast(LONG).alias("frequency"),
        _sum("items_value").alias("monetary"),
    )
    # ascending keys: most recent last (score 5), then most frequent, then highest spend
    rfm = ntile_by(rfm, 5, [-F.col("recency_days"), F.col("customer_id")], "r_score")
    rfm = ntile_by(rfm, 5, [F.col("frequency"), F.col("customer_id")], "f_score")
    rfm = ntile_by(rfm, 5, [F.col("monetary").isNotNull(), F.col("monetary"), F.col("customer_id")], "m_score")
    return rfm.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def age_band_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Paid spend, buyers and orders by customer age band (at booking time) and gender."""
    s = feeds.shopper_feed(spark, raw_dir).where(F.col("customer_id").isNotNull())
    key = F.struct(parse_date(F.col("birthdate")).isNull().alias("b0"), parse_date(F.col("birthdate")).alias("b"),
                   F.col("gender").isNull().alias("g0"), F.col("gender").alias("g"))
    attrs = s.groupBy("customer_id").agg(F.min(key).alias("k")).select(
        "customer_id", F.col("k.b").alias("birthdate"), F.col("k.g").alias("gender"))
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir))
    j = paid.join(attrs, "customer_id", "left")
    d, b = F.col("local_date"), F.col("birthdate")
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    age = F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    band = (F.when(age.isNull(), "unknown").when(age < 18, "under 18").when(age <= 24, "18-24")
            .when(age <= 34, "25-34").when(age <= 44, "35-44").when(age <= 54, "45-54").otherwise("55+"))
    return j.withColumn("age_band", band).groupBy("age_band", "gender").agg(
        F.count_distinct("customer_id").cast(LONG).alias("buyers"),
        F.count_distinct("booking_id").cast(LONG).alias("orders"),
        _sum("items_value").alias("revenue"))


# -- clicks ------------------------------------------------------------------

def _sessions(clicks: DataFrame) -> DataFrame:
    """One row per session: span, event counts, outcome flags and traffic source."""
    name = F.col("event_name")
    return clicks.groupBy("session_id").agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).cast(LONG).alias("events"),
        F.count(F.when(name == "SEARCH", 1)).cast(LONG).alias("searches"),
        F.count(F.when(name == "ADD_TO_CART", 1)).cast(LONG).alias("cart_adds"),
        F.max(F.coalesce(name == "BOOKING", F.lit(False))).alias("booked"),
        F.max(F.coalesce(name == "ITEM_DETAIL", F.lit(False))).alias("viewed"),
        F.max(F.coalesce((name == "BOOKING") & (F.col("payment_status") == PAID_STATUS), F.lit(False))).alias("paid"),
        F.min("traffic_source").alias("traffic_source"),
        _sum(F.when(name == "ADD_TO_CART", F.col("quantity").cast(LONG) * F.col("item_price").cast(LONG))).alias("cart_value"),
    )


def session_summary_from(clicks: DataFrame) -> DataFrame:
    s = _sessions(clicks)
    micros = F.timestamp_diff("MICROSECOND", F.col("first_event"), F.col("last_event"))
    return s.select("session_id", "first_event", "last_event", "events", "searches", "cart_adds", "booked",
                    "traffic_source", F.floor(micros / 1_000_000).cast(LONG).alias("duration_seconds"))


def session_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per browsing session: first and last event, event counts, booking flag, source, duration."""
    return session_summary_from(base.read_clicks(spark, raw_dir))


def session_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions per local month reaching item view, cart, booking and paid booking."""
    s = _sessions(base.read_clicks(spark, raw_dir)).where(F.col("first_event").isNotNull())
    return s.groupBy(month_start(F.col("first_event")).alias("month")).agg(
        F.count(F.lit(1)).cast(LONG).alias("sessions"),
        F.count(F.when(F.col("viewed"), 1)).cast(LONG).alias("viewed"),
        F.count(F.when(F.col("cart_adds") > 0, 1)).cast(LONG).alias("carted"),
        F.count(F.when(F.col("booked"), 1)).cast(LONG).alias("booked"),
        F.count(F.when(F.col("paid"), 1)).cast(LONG).alias("paid"))


def cart_abandonment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per local day: sessions that carted, those that never booked, and the value left in their carts."""
    s = _sessions(base.read_clicks(spark, raw_dir)).where(
        (F.col("cart_adds") > 0) & F.col("first_event").isNotNull())
    abandoned = ~F.col("booked")
    return s.groupBy(F.to_date("first_event").alias("day")).agg(
        F.count(F.lit(1)).cast(LONG).alias("carting_sessions"),
        F.count(F.when(abandoned, 1)).cast(LONG).alias("abandoned"),
        _sum(F.when(abandoned, F.col("cart_value"))).alias("abandoned_value"))


def traffic_source_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sessions, sessions converted to a paid booking, and their revenue by traffic source and month."""
    s = _sessions(base.read_clicks(spark, raw_dir)).where(F.col("first_event").isNotNull()) \
        .select("session_id", "traffic_source", month_start(F.col("first_event")).alias("month"))
    paid = base.paid_bookings(feeds.booking_feed(spark, raw_dir)).groupBy("session_id").agg(
        _sum("items_value").alias("revenue")).withColumn("converted", F.lit(True))
    j = s.join(paid, "session_id", "left")
    return j.groupBy("month", "traffic_source").agg(
        F.count(F.lit(1)).cast(LONG).alias("sessions"),
        F.count(F.when(F.col("converted"), 1)).cast(LONG).alias("converted"),
        _sum("revenue").alias("revenue"))


def crawler_sessions(spark: SparkSession, raw_dir: str, max_events: int = 1000, max_days: int = 30) -> DataFrame:
    """Sessions with more than 1,000 events or events on more than 30 local days."""
    c = base.read_clicks(spark, raw_dir)
    s = c.groupBy("session_id").agg(
        F.count(F.lit(1)).cast(LONG).alias("events"),
        F.count_distinct(F.to_date("event_time")).cast(LONG).alias("active_days"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
    return s.where((F.col("events") > max_events) | (F.col("active_days") > max_days))


def normalize_phrase(text) -> "F.Column":
    """Search text lower-cased, whitespace runs collapsed to one space, ends trimmed; empty gives null."""
    p = F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
    return F.when(p != "", p)


def top_search_keywords(spark: SparkSession, raw_dir: str, top: int = 20) -> DataFrame:
    """The most searched normalized phrases per local month, ranked by searches then phrase."""
    c = base.read_clicks(spark, raw_dir, ["SEARCH"]).where(F.col("event_time").isNotNull())
    p = c.select(month_start(F.col("event_time")).alias("month"),
                 normalize_phrase(F.col("search_keywords")).alias("phrase"), "session_id").where(
        F.col("phrase").isNotNull())
    counts = p.groupBy("month", "phrase").agg(
        F.count(F.lit(1)).cast(LONG).alias("searches"),
        F.count_distinct("session_id").cast(LONG).alias("sessions"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("searches").desc(), F.col("phrase").asc()))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top) \
        .select("month", "rank", "phrase", "searches", "sessions")
