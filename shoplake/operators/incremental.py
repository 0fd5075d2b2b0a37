"""Incremental selection: high-water marks and the rows a load should append.

Two strategies:

* ``high_water_mark``: keep incoming rows whose key is strictly above the
  largest stored key (0 for an empty integer key, the all-zero UUID for an
  empty UUID key). Changed rows at or below the mark are ignored. For random
  UUID keys this admits almost nothing; it is kept for loads that are
  defined by this rule.
* ``new_keys``: keep incoming rows whose key is not stored yet. Rerunning it appends nothing, and a series of loads equals one full
  load of the keys seen.

The mark is a single aggregated value; it is applied as a literal filter so
Spark can push it into the scan of the incoming export.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.config import ZERO_UUID
from shoplake.session import checkpoint_dir

#: So many new keys can be sent to every task.
FEW_KEYS = 100_000


def _is_integer(df: DataFrame, key: str) -> bool:
    dt = df.schema[key].dataType
    return isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))


def high_water_mark(stored: DataFrame, key: str) -> DataFrame:
    """One row, column ``mark``: the largest non-null stored key, or the empty-table default.

    Integer keys give 0 when empty; text keys (UUIDs) compare as lower-case
    text and give the all-zero UUID when empty. A missing column raises.
    """
    if key not in stored.columns:
        raise ValueError(f"column {key!r} not in table columns {stored.columns}")
    if _is_integer(stored, key):
        return stored.agg(F.coalesce(F.max(F.col(key).cast("bigint")), F.lit(0).cast("bigint")).alias("mark"))
    return stored.agg(F.coalesce(F.max(F.lower(F.col(key))), F.lit(ZERO_UUID)).alias("mark"))


def mark_value(stored: DataFrame, key: str):
    """The high-water mark as a Python value (one aggregated value reaches the driver)."""
    return high_water_mark(stored, key).first()["mark"]


def above_mark(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key is strictly above the stored high-water mark.

    The mark is applied as a literal, so the comparison is pushed into the
    Parquet scan of the incoming export.
    """
    mark = mark_value(stored, key)
    if _is_integer(stored, key):
        return incoming.where(F.col(key).cast("bigint") > F.lit(mark))
    return incoming.where(F.lower(F.col(key)) > F.lit(mark))


def new_keys(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key does not occur in the stored rows (rows with a null key are kept out).

    Only keys are exchanged to find the new ones. A daily load has few of them, so they
    go to the rows; the rows are exchanged only when the new keys are many.
    """
    checkpoint_dir(incoming.sparkSession)
    known = incoming.select(key, F.lit(0).alias("_stored")).unionByName(stored.select(key, F.lit(1).alias("_stored")))
    fresh = (known.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("_stored").alias("_stored"))
             .where("_stored = 0").select(key).checkpoint())
    few = fresh.count() <= FEW_KEYS
    return incoming.join(F.broadcast(fresh) if few else fresh, key, "left_semi").select(*incoming.columns)


def select_new(incoming: DataFrame, stored: DataFrame, key: str, strategy: str) -> DataFrame:
    if strategy == "high_water_mark":
        return above_mark(incoming, stored, key)
    if strategy == "new_keys":
        return new_keys(incoming, stored, key)
    raise ValueError(f"unknown incremental strategy {strategy!r}")
