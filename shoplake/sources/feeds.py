"""Raw exports: read a feed with its declared schema.

A raw folder holds one export per feed (``<name>.parquet``, or a headered CSV
folder ``<name>.csv``). Declared schemas mean a changed export fails at the
scan instead of silently changing types, and let Spark prune columns and push
filters into the Parquet reader.
"""

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import FEEDS
from shoplake.sources.csv import read_csv_export


def feed_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{name}.{fmt}"


def read_feed(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw export as a DataFrame with the declared raw schema."""
    schema = FEEDS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(feed_path(raw_dir, name, fmt))
    if fmt == "csv":
        return read_csv_export(spark, feed_path(raw_dir, name, fmt), schema).drop("_corrupt_record")
    raise ValueError(f"unknown export format {fmt!r}")


def product_feed(spark, raw_dir):
    return read_feed(spark, raw_dir, "product_feed")


def shopper_feed(spark, raw_dir):
    return read_feed(spark, raw_dir, "shopper_feed")


def booking_feed(spark, raw_dir):
    return read_feed(spark, raw_dir, "booking_feed")


def click_log(spark, raw_dir):
    return read_feed(spark, raw_dir, "click_log")


def click_messages(spark, raw_dir):
    """The click topic as a batch of Kafka-layout messages."""
    return read_feed(spark, raw_dir, "click_messages")
