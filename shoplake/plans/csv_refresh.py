"""The daily full refresh from the shop's CSV exports.

Every table takes the same way: land the export, clean it, stage the cleaned rows,
and load bronze from the staged files. Nothing in an export stops the load.
What bronze does not take over is stored with its reason in ``bronze.rejected``:

* lines that do not fit the header,
* values that do not fit their column's type, which become null,
* catalogue and shopper rows without an id, or with one that another row keeps.

Cart lines whose customer or product is unknown stay in bronze and are listed in
``bronze.unknown_parents``. Silver is then rebuilt as one release.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import checks
from shoplake.operators.conform import conform, conformance_violations
from shoplake.operators.integrity import one_per_key, orphans, surplus_rows
from shoplake.plans import ingest, star
from shoplake.plans.refresh import KEYS, read_stage, stage
from shoplake.schemas import BRONZE, FEEDS
from shoplake.sources.csv import read_csv_export
from shoplake.sources.feeds import feed_path
from shoplake.sources.warehouse import Warehouse

EXPORTS = {"product": "product_feed", "customer": "shopper_feed", "transaction": "booking_feed"}
CLEAN = {"product": ingest.clean_products, "customer": ingest.clean_customers, "transaction": ingest.booking_lines}

#: Columns that bronze gives a narrower type than the export has.
_NARROWER = {
    "product": {"id": checks.bad_int32},
    "customer": {"gender": checks.bad_char1, "birthdate": checks.bad_date, "first_join_date": checks.bad_date},
    "transaction": {"created_at": checks.bad_time, "shipment_date_limit": checks.bad_time, "promo_amount": checks.bad_int32,
                    "shipment_fee": checks.bad_int32, "total_amount": checks.bad_int32},
}


def land(warehouse: Warehouse, csv_dir: str, table: str) -> DataFrame:
    """Parse a CSV export once: all columns as text, null tokens as null, and lines that do not fit marked.

    Quoted text may hold line breaks, so a file is read by one task; large exports come as many files.
    """
    feed = EXPORTS[table]
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in FEEDS[feed].fields])
    warehouse.replace(read_csv_export(warehouse.spark, feed_path(csv_dir, feed, "csv"), text, multi_line=True), "bronze", f"_{table}_export")
    return warehouse.read("bronze", f"_{table}_export")


def _rejects(rows: DataFrame, table: str, key: Column, column: Column, value: Column, reason) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), key.cast("string").alias("row_key"), column.cast("string").alias("column_name"),
                       value.cast("string").alias("value"), reason.alias("reason"))


def fit_types(text: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The typed export rows, with values that fit neither export nor bronze type as null; and those values."""
    schema, key = FEEDS[EXPORTS[table]], KEYS[table]
    typed = conform(text, schema)
    narrower = _NARROWER[table]
    misfits = [F.when(bad(F.col(c)), F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))) for c, bad in narrower.items()]
    late = typed.select(F.col(key).alias("key"), F.explode(F.filter(F.array(*misfits), lambda x: x.isNotNull())).alias("x"))
    early = conformance_violations(text, schema, key)
    reason = F.lit("value does not fit its column's type")
    found = _rejects(early, table, F.col("row_key"), F.col("column_name"), F.col("raw_value"), reason).unionByName(
        _rejects(late, table, F.col("key"), F.col("x.c"), F.col("x.v"), reason))
    return typed.withColumns({c: F.when(~F.coalesce(bad(F.col(c)), F.lit(False)), F.col(c)) for c, bad in narrower.items()}), found


def load_export(warehouse: Warehouse, csv_dir: str, table: str, start: str, end: str) -> DataFrame:
    """Replace one bronze table from its CSV export, through staged files; return what was rejected."""
    landed = land(warehouse, csv_dir, table)
    broken = landed.where(F.col("_corrupt_record").isNotNull())
    rejected = [_rejects(broken, table, F.col(KEYS[table]), F.lit(None), F.col("_corrupt_record"), F.lit("line does not fit the header"))]
    typed, misfits = fit_types(landed.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record"), table)
    rejected.append(misfits)
    folder = stage(CLEAN[table](typed), f"{warehouse.root}/_staging", table, start, end, "full")
    rows = read_stage(warehouse.spark, folder, BRONZE[table])
    if table != "transaction":  # a booking has a row for every cart line
        kept = one_per_key(rows, KEYS[table])
        surplus = surplus_rows(rows, kept, KEYS[table])
        whole = F.to_json(F.struct(*rows.columns))
        rejected.append(_rejects(surplus, table, F.col(KEYS[table]), F.lit(None), whole, F.col("reason")))
        rows = kept
    warehouse.replace(rows, "bronze", table)
    return reduce(DataFrame.unionByName, rejected)


def unknown_parents(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines that name a customer or product which bronze does not hold: booking_id, parent, missing_id."""
    found = [orphans(lines, rows, child, key).select("booking_id", F.lit(parent).alias("parent"), F.col(child).cast("long").alias("missing_id"))
             for parent, rows, child, key in (("customer", customers, "customer_id", "customer_id"), ("product", products, "product_id", "id"))]
    return found[0].unionByName(found[1])


def sales(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every cart line with its customer's country and its product's brand and category, null where unknown."""
    return (lines.join(customers.select("customer_id", "home_country"), "customer_id", "left")
            .join(products.select(F.col("id").alias("product_id"), "brand", "master_category"), "product_id", "left")
            .select("created_at", "booking_id", "session_id", "customer_id", "home_country", "payment_method", "payment_status",
                    "promo_code", "promo_amount", "total_amount", "product_id", "brand", "master_category", "quantity", "item_price"))


def refresh_from_csv(spark: SparkSession, csv_dir: str, warehouse: Warehouse = None, start: str = "2023-01-01T00:00:00",
                     end: str = "2025-01-01T00:00:00") -> DataFrame:
    """Replace bronze and silver from the exports ``<feed>.csv`` in ``csv_dir``; return the sales table ``gold.sales``.

    ``start`` and ``end`` name the interval that the staged files cover.
    """
    wh = warehouse or Warehouse(spark)
    rejected = [load_export(wh, csv_dir, table, start, end) for table in EXPORTS]
    wh.replace(reduce(DataFrame.unionByName, rejected), "bronze", "rejected")
    products, customers, lines = (wh.read("bronze", t) for t in EXPORTS)
    wh.replace(unknown_parents(lines, customers, products), "bronze", "unknown_parents")
    star.build_star(wh)
    wh.replace(sales(lines, customers, products), "gold", "sales")
    return wh.read("gold", "sales")
