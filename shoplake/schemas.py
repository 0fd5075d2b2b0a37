"""Declared schemas of the raw exports, the warehouse tables and the topic.

Raw exports are read with these schemas instead of inferring types, so a
changed export fails at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCT_FEED = _struct([
    ("id", L), ("gender", S), ("masterCategory", S), ("subCategory", S), ("articleType", S),
    ("baseColour", S), ("season", S), ("year", S), ("usage", S), ("productDisplayName", S),
])

SHOPPER_FEED = _struct([
    ("customer_id", L), ("first_name", S), ("last_name", S), ("username", S), ("email", S),
    ("gender", S), ("birthdate", S), ("device_type", S), ("device_id", S), ("device_version", S),
    ("home_location_lat", D), ("home_location_long", D), ("home_location", S), ("home_country", S),
    ("first_join_date", S),
])

BOOKING_FEED = _struct([
    ("created_at", S), ("customer_id", L), ("booking_id", S), ("session_id", S),
    ("product_metadata", S), ("payment_method", S), ("payment_status", S), ("promo_amount", L),
    ("promo_code", S), ("shipment_fee", L), ("shipment_date_limit", S),
    ("shipment_location_lat", D), ("shipment_location_long", D), ("total_amount", L),
])

CLICK_LOG = _struct([
    ("session_id", S), ("event_name", S), ("event_time", S), ("event_id", S),
    ("traffic_source", S), ("event_metadata", S),
])

# The layout a Kafka source produces; the offline topic folders use it too.
TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", S, True),
    T.StructField("partition", I, True),
    T.StructField("offset", L, True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", I, True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

FEEDS = {
    "product_feed": PRODUCT_FEED,
    "shopper_feed": SHOPPER_FEED,
    "booking_feed": BOOKING_FEED,
    "click_log": CLICK_LOG,
    "click_messages": TOPIC_MESSAGES,
}

# Warehouse tables, in stored column order.
BRONZE_PRODUCT = (
    "id int, gender string, master_category string, sub_category string, article_type string, "
    "base_colour string, season string, year int, usage string, product_display_name string, "
    "brand string"
)
BRONZE_CUSTOMER = (
    "customer_id bigint, first_name string, last_name string, username string, email string, "
    "gender string, birthdate date, device_type string, device_id string, device_version string, "
    "home_location_lat double, home_location_long double, home_location string, "
    "home_country string, first_join_date date"
)
BRONZE_TRANSACTION = (
    "created_at timestamp_ntz, customer_id bigint, booking_id string, session_id string, "
    "payment_method string, payment_status string, promo_amount int, promo_code string, "
    "shipment_fee int, shipment_date_limit timestamp_ntz, shipment_location_lat double, "
    "shipment_location_long double, total_amount int, product_id int, quantity int, item_price int"
)
CLICK_ACTIVITY = (
    "session_id string, event_name string, event_time timestamp_ntz, event_id string, "
    "traffic_source string, product_id int, quantity int, item_price int, payment_status string, "
    "search_keywords string, promo_code string, promo_amount int"
)

BRONZE = {
    "product": BRONZE_PRODUCT,
    "customer": BRONZE_CUSTOMER,
    "transaction": BRONZE_TRANSACTION,
}


def column_names(ddl: str) -> list:
    """Column names of a DDL schema string, in order."""
    return [part.strip().split(" ")[0] for part in ddl.split(",")]


TRANSACTION_COLUMNS = column_names(BRONZE_TRANSACTION)
CLICK_COLUMNS = column_names(CLICK_ACTIVITY)

# The seven metadata keys of a click event that become columns.
CLICK_META_INT = ("product_id", "quantity", "item_price", "promo_amount")
CLICK_META_TEXT = ("payment_status", "search_keywords", "promo_code")
CLICK_META_KEYS = ("product_id", "quantity", "item_price", "payment_status",
                   "search_keywords", "promo_code", "promo_amount")
