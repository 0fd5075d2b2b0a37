"""The daily warehouse refresh, staging, incremental loads and ad-hoc SQL.

A refresh loads each bronze table in its own mode and then rebuilds silver:

* ``full`` replaces only its own table (a new version; see
  :mod:`shoplake.sources.warehouse`).
* ``incremental`` appends only new rows: integer keys above the stored
  high-water mark (products, customers), and for bookings either the keys
  not stored yet (``new_keys``, the default) or the UUID high-water mark
  (``high_water_mark``, the classic daily-load rule; it drops most random UUIDs).

Exports repeat keys and leave some out. Products and customers load one row for
every non-null key; the rows left out are stored with their reason in
``bronze._<table>_surplus``. Parents are written before the bookings that refer
to them, then silver is rebuilt in full.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.conform import conform, conformance_violations
from shoplake.operators.incremental import select_new
from shoplake.operators.integrity import has_rows, one_per_key, surplus_rows
from shoplake.plans import ingest, star
from shoplake.schemas import BRONZE, BRONZE_TRANSACTION
from shoplake.sources import feeds
from shoplake.sources.csv import read_staged, staging_path, write_staged
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming.ingest import ingest_clicks

log = logging.getLogger(__name__)

KEYS = {"product": "id", "customer": "customer_id", "transaction": "booking_id"}


def incoming_rows(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """The cleaned bronze rows of one raw export."""
    if table == "product":
        return ingest.clean_products(feeds.product_feed(spark, raw_dir))
    if table == "customer":
        return ingest.clean_customers(feeds.shopper_feed(spark, raw_dir))
    if table == "transaction":
        return ingest.booking_lines(feeds.booking_feed(spark, raw_dir))
    raise ValueError(f"unknown table {table!r}")


def incremental_rows(incoming: DataFrame, stored: DataFrame, table: str, strategy: str = None) -> DataFrame:
    """Rows of ``incoming`` an incremental load appends to ``stored``."""
    if strategy is None:
        strategy = "new_keys" if table == "transaction" else "high_water_mark"
    return select_new(incoming, stored, KEYS[table], strategy)


def keyed_rows(warehouse: Warehouse, rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with one row per key for products and customers; what is left out is stored."""
    if table == "transaction":  # a booking has a row for every cart line
        return rows
    kept = one_per_key(rows, KEYS[table])
    surplus = surplus_rows(rows, kept, KEYS[table])
    warehouse.replace(surplus, "bronze", f"_{table}_surplus")
    return kept


def load_incremental(warehouse: Warehouse, incoming: DataFrame, table: str, strategy: str = None,
                     keep_increment: bool = True, clean: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Append the new rows of ``incoming`` to bronze ``table``; return all new rows, repeats included.

    ``clean`` turns rows as exported into the table's rows. It runs on new rows alone, so it must keep their keys.

    With ``keep_increment`` the new rows are first written as a table version
    of their own, so they can be returned and reread after the append; without
    it they are appended straight from the selecting plan, which is safe
    because a plan lists its input files before the append commits new ones.
    Then None is returned.
    """
    if not warehouse.exists("bronze", table):
        warehouse.replace(clean(incoming.limit(0)), "bronze", table)
    stored = warehouse.read("bronze", table)
    new = clean(incremental_rows(incoming, stored, table, strategy))
    if not keep_increment:
        warehouse.append(keyed_rows(warehouse, new, table), "bronze", table)
        return None
    staged_loc = warehouse.replace(new, "bronze", f"_{table}_increment")
    new = warehouse.spark.read.parquet(staged_loc)
    warehouse.append(keyed_rows(warehouse, new, table), "bronze", table)
    return new


def refresh(spark: SparkSession, raw_dir: str, modes: dict = None, warehouse: Warehouse = None,
            transaction_strategy: str = "new_keys") -> DataFrame:
    """Load product, customer and transaction in their modes ('full' by default), then rebuild silver.

    Returns the rebuilt fact table.
    """
    wh = warehouse or Warehouse(spark)
    modes = {"product": "full", "customer": "full", "transaction": "full", **(modes or {})}
    for table, mode in modes.items():
        if mode not in ("full", "incremental"):
            raise ValueError(f"mode of {table} must be 'full' or 'incremental', not {mode!r}")
    for table in ("product", "customer", "transaction"):
        rows = incoming_rows(spark, raw_dir, table)
        if modes[table] == "full":
            wh.replace(keyed_rows(wh, rows, table), "bronze", table)
        else:
            load_incremental(wh, rows, table, transaction_strategy if table == "transaction" else None)
    return star.build_star(wh)


def warehouse_refresh_full(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily refresh with every table in full mode; returns the rebuilt fact."""
    return refresh(spark, raw_dir, {"product": "full", "customer": "full", "transaction": "full"})


def warehouse_refresh_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily refresh with every table in incremental mode; returns the rebuilt fact."""
    return refresh(spark, raw_dir, {"product": "incremental", "customer": "incremental",
                                    "transaction": "incremental"})


# -- staging ------------------------------------------------------------------

def stage(rows: DataFrame, staging_root: str, table: str, start: str, end: str, mode: str) -> str:
    """Write cleaned rows to the staging folder of (table, interval, mode); return the folder."""
    path = staging_path(staging_root, table, start, end, mode)
    write_staged(rows, path)
    return path


def read_stage(spark: SparkSession, path: str, ddl: str = BRONZE_TRANSACTION) -> DataFrame:
    """A staged batch read back with the bronze types, columns bound by header name."""
    schema = spark.createDataFrame([], ddl).schema
    return conform(read_staged(spark, path, ddl), schema)


def staged_extract(spark: SparkSession, raw_dir: str, table: str = "transaction", start: str = "2023-01-01T00:00:00",
                   end: str = "2025-01-01T00:00:00", mode: str = "full") -> DataFrame:
    """Stage the cleaned rows of a table's export; return them read back from the staging folder."""
    root = f"{Warehouse(spark).root}/_staging"
    path = stage(incoming_rows(spark, raw_dir, table), root, table, start, end, mode)
    return read_stage(spark, path, BRONZE[table])


def append_staged(warehouse: Warehouse, path: str, table: str = "transaction",
                  ddl: str = BRONZE_TRANSACTION) -> DataFrame:
    """Append a staged batch to a bronze table, binding by name; reject the whole batch on a type violation.

    Returns the bronze table after the load.
    """
    spark = warehouse.spark
    schema = spark.createDataFrame([], ddl).schema
    raw = read_staged(spark, path, ddl)
    bad = conformance_violations(raw, schema, KEYS[table])
    if has_rows(bad):
        log.warning("staged batch %s rejected: values do not fit bronze.%s", path, table)
    else:
        warehouse.append(conform(raw, schema), "bronze", table)
    return warehouse.read("bronze", table)


# -- ad-hoc SQL ---------------------------------------------------------------

def run_sql(spark: SparkSession, query: str, warehouse: Warehouse = None) -> DataFrame:
    """Run an analyst's SQL over every bronze, silver, gold and stream table of the warehouse."""
    (warehouse or Warehouse(spark)).register_all()
    return spark.sql(query)


# An example analyst query over the silver and stream layers: paid orders and
# revenue per local month beside the month's browsing sessions.
MONTHLY_ORDERS_AND_SESSIONS_SQL = """
WITH revenue AS (
  SELECT trunc(to_date(f.created_at), 'MM') AS month, count(DISTINCT f.booking_id) AS orders,
         sum(CAST(f.quantity AS BIGINT) * f.item_price) AS revenue
  FROM silver.fact_transaction f
  JOIN silver.dim_payment pay ON f.payment_id = pay.payment_id
  WHERE pay.payment_status = 'Success'
  GROUP BY 1),
visits AS (
  SELECT trunc(to_date(event_time), 'MM') AS month, count(DISTINCT session_id) AS sessions
  FROM stream.click_activity
  GROUP BY 1)
SELECT coalesce(r.month, v.month) AS month, r.orders, r.revenue, v.sessions
FROM revenue r FULL OUTER JOIN visits v ON r.month = v.month
"""


def warehouse_sql(spark: SparkSession, raw_dir: str, query: str = MONTHLY_ORDERS_AND_SESSIONS_SQL) -> DataFrame:
    """Refresh bronze and silver from the exports, ingest the click topic, then run an analyst's SQL."""
    wh = Warehouse(spark)
    refresh(spark, raw_dir, warehouse=wh)
    ingest_clicks(spark, f"{raw_dir.rstrip('/')}/click_messages.parquet", wh)
    return run_sql(spark, query, wh)
