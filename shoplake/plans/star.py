"""Silver star schema: two entity dimensions, three derived dimensions and the cart-line fact.

* ``dim_customer`` and ``dim_product`` rename and reorder bronze columns.
* ``dim_payment`` (method, status), ``dim_promotion`` (code, amount; code not
  null) and ``dim_shipment`` (fee, deadline, latitude, longitude) are the
  distinct tuples among bronze lines, numbered 1..N in ascending order of
  their columns, nulls last, so the same input always gets the same ids.
* The fact keeps one row per bronze line and looks up each surrogate key by
  equality on all the dimension's columns: a null in any of them gives a null
  key, as SQL equality does.

Payment and promotion dimensions are small and are broadcast by AQE when
their measured size allows; the shipment dimension has about one row per
booking, so its ids come from the range-partitioned numbering and its lookup
is a shuffled join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.dense_ids import dense_ids
from shoplake.plans import ingest
from shoplake.sources import feeds
from shoplake.sources.warehouse import Release, Warehouse

PAYMENT_KEYS = ["payment_method", "payment_status"]
PROMOTION_KEYS = ["promo_code", "promo_amount"]
SHIPMENT_KEYS = ["shipment_fee", "shipment_date_limit", "shipment_location_lat", "shipment_location_long"]

FACT_COLUMNS = ["created_at", "customer_id", "booking_id", "session_id", "payment_id", "shipment_id",
                "promotion_id", "total_amount", "product_id", "quantity", "item_price"]


def dim_customer_from(customers: DataFrame) -> DataFrame:
    return customers.distinct().select(
        "customer_id", "first_name", "last_name", "username", "email", "gender",
        F.col("birthdate").alias("dob"), "home_location", F.col("home_country").alias("country"),
        "first_join_date", "device_id", "device_type", "device_version",
        "home_location_long", "home_location_lat",
    )


def dim_product_from(products: DataFrame) -> DataFrame:
    return products.distinct().select(
        F.col("id").alias("product_id"), F.col("product_display_name").alias("display_name"), "brand",
        "master_category", "sub_category", "article_type", "gender", F.col("base_colour").alias("colour"),
        "year", "usage", "season",
    )


def dim_payment_from(lines: DataFrame) -> DataFrame:
    return dense_ids(lines.select(*PAYMENT_KEYS).distinct(), PAYMENT_KEYS, "payment_id")


def dim_promotion_from(lines: DataFrame) -> DataFrame:
    rows = lines.where(F.col("promo_code").isNotNull()).select(*PROMOTION_KEYS).distinct()
    return dense_ids(rows, PROMOTION_KEYS, "promotion_id")


def dim_shipment_from(lines: DataFrame) -> DataFrame:
    return dense_ids(lines.select(*SHIPMENT_KEYS).distinct(), SHIPMENT_KEYS, "shipment_id")


def _lookup(lines: DataFrame, dim: DataFrame, keys, id_col: str) -> DataFrame:
    """Left join on equality of every key column; null never matches."""
    d = dim.select(id_col, *[F.col(k).alias(f"_d_{k}") for k in keys])
    cond = [lines[k] == d[f"_d_{k}"] for k in keys]
    return lines.join(d, cond, "left").drop(*[f"_d_{k}" for k in keys])


def fact_from(lines: DataFrame, payment: DataFrame, shipment: DataFrame, promotion: DataFrame) -> DataFrame:
    """One fact row per bronze line with the three surrogate keys."""
    out = _lookup(lines, payment, PAYMENT_KEYS, "payment_id")
    out = _lookup(out, promotion, PROMOTION_KEYS, "promotion_id")
    out = _lookup(out, shipment, SHIPMENT_KEYS, "shipment_id")
    return out.select(*FACT_COLUMNS)


def _release_fact(release: Release, lines: DataFrame) -> DataFrame:
    """Write the three derived dimensions and the fact joined to them, as stored."""
    payment = release.write(dim_payment_from(lines), "dim_payment")
    promotion = release.write(dim_promotion_from(lines), "dim_promotion")
    shipment = release.write(dim_shipment_from(lines), "dim_shipment")
    return release.write(fact_from(lines, payment, shipment, promotion), "fact_transaction")


def build_star(warehouse: Warehouse) -> DataFrame:
    """Rebuild every silver table from bronze; all six switch together, so ids always match. Returns the fact."""
    release = Release(warehouse, "silver")
    release.write(dim_customer_from(warehouse.read("bronze", "customer")), "dim_customer")
    release.write(dim_product_from(warehouse.read("bronze", "product")), "dim_product")
    fact = _release_fact(release, warehouse.read("bronze", "transaction"))
    release.publish()
    return fact


# -- jobs: (spark, raw export folder) -> DataFrame ---------------------------

def star_schema_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load bronze in full (without key checks), rebuild silver, return the fact."""
    wh = Warehouse(spark)
    ingest.load_products(spark, raw_dir, wh, check=False)
    ingest.load_customers(spark, raw_dir, wh, check=False)
    ingest.load_transactions(spark, raw_dir, wh, check=False)
    return build_star(wh)


def _lines(spark, raw_dir):
    return ingest.booking_lines(feeds.booking_feed(spark, raw_dir))


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    dim = dim_customer_from(ingest.clean_customers(feeds.shopper_feed(spark, raw_dir)))
    Warehouse(spark).replace(dim, "silver", "dim_customer")
    return Warehouse(spark).read("silver", "dim_customer")


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    dim = dim_product_from(ingest.clean_products(feeds.product_feed(spark, raw_dir)))
    Warehouse(spark).replace(dim, "silver", "dim_product")
    return Warehouse(spark).read("silver", "dim_product")


def dim_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dim_payment_from(_lines(spark, raw_dir))


def dim_promotion(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dim_promotion_from(_lines(spark, raw_dir))


def dim_shipment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dim_shipment_from(_lines(spark, raw_dir))


def fact_transaction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the three derived dimensions and the fact to silver; return the fact."""
    wh = Warehouse(spark)
    wh.replace(_lines(spark, raw_dir), "bronze", "transaction")
    release = Release(wh, "silver")
    fact = _release_fact(release, wh.read("bronze", "transaction"))
    release.publish()
    return fact


def fact_key_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per key column of the fact: all rows and rows where the key is null."""
    fact = fact_transaction(spark, raw_dir)
    keys = ["customer_id", "product_id", "payment_id", "shipment_id", "promotion_id"]
    agg = fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                   *[F.count(F.when(F.col(k).isNull(), 1)).alias(k) for k in keys])
    stack = ", ".join(f"'{k}', {k}" for k in keys)
    return agg.select("fact_rows", F.expr(f"stack({len(keys)}, {stack}) as (key_column, null_rows)")) \
        .select("key_column", F.col("fact_rows").cast("bigint"), F.col("null_rows").cast("bigint"))


def unreferenced_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipment dimension rows no fact row points to (each has a null column)."""
    fact = fact_transaction(spark, raw_dir)
    dim = Warehouse(spark).read("silver", "dim_shipment")
    used = fact.select("shipment_id").where(F.col("shipment_id").isNotNull()).distinct()
    return dim.join(used, "shipment_id", "left_anti")
