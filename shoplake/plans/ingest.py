"""Batch ingest: raw exports to the bronze layer.

Each cleaning step is a narrow ``DataFrame -> DataFrame`` function, so a whole
ingest is one lazy plan per table: scan, rename, convert, check, write. Only
key checks shuffle. A load validates first and writes nothing when the
proposed table would break its keys or types; it returns the rows the load
would write either way.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.config import NULL_TOKENS, SHOPPER_NULL_TOKENS
from shoplake.functions import checks
from shoplake.functions.cart import explode_cart, parse_cart
from shoplake.functions.names import normalize_headers
from shoplake.functions.product import brand_of, null_text_tokens, year_of
from shoplake.functions.times import to_local_time
from shoplake.operators.integrity import has_rows, key_violations
from shoplake.schemas import BRONZE, TRANSACTION_COLUMNS
from shoplake.sources import feeds
from shoplake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


# -- cleaning ---------------------------------------------------------------

def clean_products(feed: DataFrame) -> DataFrame:
    """Raw catalogue rows to bronze product rows: snake_case, null tokens, int year, brand."""
    df = normalize_headers(null_text_tokens(feed, NULL_TOKENS))
    return df.select(
        F.col("id").try_cast("int").alias("id"),
        "gender", "master_category", "sub_category", "article_type", "base_colour", "season",
        year_of(F.col("year")).alias("year"),
        "usage", "product_display_name",
        brand_of(F.col("product_display_name")).alias("brand"),
    )


def clean_customers(feed: DataFrame) -> DataFrame:
    """Raw shopper rows to bronze customer rows: null tokens and dates; text unchanged."""
    df = normalize_headers(null_text_tokens(feed, SHOPPER_NULL_TOKENS))
    return df.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "first_name", "last_name", "username", "email", "gender",
        checks.parse_date(F.col("birthdate")).alias("birthdate"),
        "device_type", "device_id", "device_version",
        "home_location_lat", "home_location_long", "home_location", "home_country",
        checks.parse_date(F.col("first_join_date")).alias("first_join_date"),
    )


def localize_booking_times(df: DataFrame) -> DataFrame:
    """created_at and shipment_date_limit as local whole-second ``timestamp_ntz``."""
    return df.withColumns({
        "created_at": to_local_time(F.col("created_at"), keep_fraction=False),
        "shipment_date_limit": to_local_time(F.col("shipment_date_limit"), keep_fraction=False),
    })


def bookings_with_items(feed: DataFrame, amounts: str = "int") -> DataFrame:
    """One row per booking row: typed booking columns, local times and the parsed cart ``items``.

    ``amounts`` is the type of the money columns; one that does not fit is null.
    """
    df = localize_booking_times(normalize_headers(feed))
    return df.select(
        "created_at",
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "booking_id", "session_id", "payment_method", "payment_status",
        F.col("promo_amount").try_cast(amounts).alias("promo_amount"),
        "promo_code",
        F.col("shipment_fee").try_cast(amounts).alias("shipment_fee"),
        "shipment_date_limit", "shipment_location_lat", "shipment_location_long",
        F.col("total_amount").try_cast(amounts).alias("total_amount"),
        parse_cart(F.col("product_metadata")).alias("items"),
    )


def booking_lines(feed: DataFrame) -> DataFrame:
    """Raw booking rows to bronze cart lines: one line per item, booking columns repeated."""
    return explode_cart(bookings_with_items(feed)).select(*TRANSACTION_COLUMNS)


# -- validation -------------------------------------------------------------

def product_violations(rows: DataFrame) -> DataFrame:
    """Key violations of bronze product rows."""
    return key_violations(rows, "id", "product")


def product_type_violations(feed: DataFrame) -> DataFrame:
    """Catalogue ids that do not fit the 32-bit id column."""
    bad = feed.where(F.col("id").isNotNull() & F.col("id").try_cast("int").isNull())
    return bad.select(F.lit("product_feed").alias("table_name"), F.col("id").cast("string").alias("row_key"),
                      F.lit("id").alias("column_name"), F.col("id").cast("string").alias("raw_value"))


def customer_violations(feed: DataFrame) -> DataFrame:
    """Type and key violations of a shopper export: table_name, row_key, column_name, raw_value."""
    raw = null_text_tokens(feed, SHOPPER_NULL_TOKENS)
    key = F.col("customer_id").cast("string")
    types = raw.select(key.alias("row_key"), F.explode(F.filter(F.array(
        F.when(checks.bad_char1(F.col("gender")), F.struct(F.lit("gender").alias("c"), F.col("gender").alias("v"))),
        F.when(checks.bad_date(F.col("birthdate")), F.struct(F.lit("birthdate").alias("c"), F.col("birthdate").alias("v"))),
        F.when(checks.bad_date(F.col("first_join_date")),
               F.struct(F.lit("first_join_date").alias("c"), F.col("first_join_date").alias("v"))),
    ), lambda x: x.isNotNull())).alias("x")).select(
        F.lit("shopper_feed").alias("table_name"), "row_key",
        F.col("x.c").alias("column_name"), F.col("x.v").alias("raw_value"))
    keys = key_violations(raw.select("customer_id"), "customer_id", "shopper_feed").select(
        "table_name", F.col("key_value").cast("string").alias("row_key"),
        F.lit("customer_id").alias("column_name"), F.col("key_value").cast("string").alias("raw_value"))
    return types.unionByName(keys)


@dataclass
class LoadResult:
    """What a load did: the rows it writes (or would write), its violation reports and whether it wrote."""

    rows: DataFrame
    violations: list
    written: bool


def _load(warehouse: Warehouse, rows: DataFrame, violations: list, table: str,
          mode: str = "full", check: bool = True, strict: bool = True) -> LoadResult:
    """Load a bronze table; with ``check`` the violations are stored in ``bronze._<table>_violations``.

    A ``strict`` load writes nothing if there are any.
    """
    warehouse.ensure_layers()
    warehouse.create_if_absent("bronze", table, BRONZE[table])
    if check:
        reported = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), violations)
        warehouse.replace(reported, "bronze", f"_{table}_violations")
        if strict and has_rows(warehouse.read("bronze", f"_{table}_violations")):
            log.warning("bronze.%s not written: see bronze._%s_violations", table, table)
            return LoadResult(rows, violations, False)
    if mode == "full":
        warehouse.replace(rows, "bronze", table)
    elif mode == "append":
        warehouse.append(rows, "bronze", table)
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    return LoadResult(rows, violations, True)


def load_products(spark: SparkSession, raw_dir: str, warehouse: Warehouse = None, check: bool = True) -> LoadResult:
    wh = warehouse or Warehouse(spark)
    feed = feeds.product_feed(spark, raw_dir)
    rows = clean_products(feed)
    return _load(wh, rows, [product_violations(rows), product_type_violations(feed)], "product", check=check)


def load_customers(spark: SparkSession, raw_dir: str, warehouse: Warehouse = None, check: bool = True) -> LoadResult:
    wh = warehouse or Warehouse(spark)
    feed = feeds.shopper_feed(spark, raw_dir)
    return _load(wh, clean_customers(feed), [customer_violations(feed)], "customer", check=check)


def _booking_violations(feed: DataFrame, bad: dict) -> DataFrame:
    return feed.select("booking_id", F.explode(F.filter(F.array(*[
        F.when(is_bad(F.col(c)), F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))) for c, is_bad in bad.items()
    ]), lambda x: x.isNotNull())).alias("x")).select(
        F.lit("booking_feed").alias("table_name"), F.col("booking_id").alias("row_key"),
        F.col("x.c").alias("column_name"), F.col("x.v").alias("raw_value"))


def transaction_time_violations(feed: DataFrame) -> DataFrame:
    """Booking rows whose non-null time text does not parse."""
    return _booking_violations(feed, {c: checks.bad_time for c in ("created_at", "shipment_date_limit")})


def transaction_violations(feed: DataFrame) -> DataFrame:
    """Booking times that do not parse and amounts beyond 32 bits."""
    return _booking_violations(feed, {**{c: checks.bad_time for c in ("created_at", "shipment_date_limit")},
                                      **{c: checks.bad_int32 for c in ("promo_amount", "shipment_fee", "total_amount")}})


def load_transactions(spark: SparkSession, raw_dir: str, warehouse: Warehouse = None, mode: str = "full",
                      check: bool = True) -> LoadResult:
    """Bronze cart lines. Values that do not fit are reported and stored as null; the lines are written."""
    wh = warehouse or Warehouse(spark)
    feed = feeds.booking_feed(spark, raw_dir)
    return _load(wh, booking_lines(feed), [transaction_violations(feed)], "transaction", mode=mode, check=check, strict=False)


# -- jobs: (spark, raw export folder) -> DataFrame ---------------------------

def product_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full load of bronze.product; returns the rows the load writes (or would write)."""
    return load_products(spark, raw_dir).rows


def customer_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full load of bronze.customer; returns the rows the load writes (or would write)."""
    return load_customers(spark, raw_dir).rows


def transaction_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full load of bronze.transaction; returns the stored cart lines."""
    result = load_transactions(spark, raw_dir)
    return Warehouse(spark).read("bronze", "transaction") if result.written else result.rows


def product_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """id and integer year of every catalogue row."""
    feed = feeds.product_feed(spark, raw_dir)
    return feed.select("id", year_of(F.when(~F.col("year").isin(list(NULL_TOKENS)), F.col("year"))).alias("year"))


def product_brand(spark: SparkSession, raw_dir: str) -> DataFrame:
    """id, display name and derived brand of every catalogue row."""
    feed = feeds.product_feed(spark, raw_dir)
    return feed.select("id", "productDisplayName", brand_of(F.col("productDisplayName")).alias("brand")) \
        .withColumnRenamed("productDisplayName", "product_display_name")


def cart_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """booking_id, item_no and the item columns of every cart item (one null line for an empty cart)."""
    feed = feeds.booking_feed(spark, raw_dir)
    items = feed.select("booking_id", parse_cart(F.col("product_metadata")).alias("items"))
    return explode_cart(items, keep_position=True)


def booking_time_localize(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw and local booking times per booking row, flagging text that does not parse."""
    feed = feeds.booking_feed(spark, raw_dir)
    created = to_local_time(F.col("created_at"), keep_fraction=False)
    limit = to_local_time(F.col("shipment_date_limit"), keep_fraction=False)
    bad = (F.col("created_at").isNotNull() & created.isNull()) | \
          (F.col("shipment_date_limit").isNotNull() & limit.isNull())
    return feed.select("booking_id", F.col("created_at").alias("created_at_raw"),
                       created.alias("created_at"), limit.alias("shipment_date_limit"),
                       bad.alias("bad_time"))
