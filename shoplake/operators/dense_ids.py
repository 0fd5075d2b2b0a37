"""Dense surrogate ids 1..N in key order, computed without a single-partition window.

``row_number().over(Window.orderBy(...))`` sends every row to one task. The
dimension rows here are instead range-partitioned on the keys and sorted
within partitions; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position in
the lower 33 bits). After a reliable checkpoint fixes the partitioning, a
per-partition count (one row per partition, so its size is bounded by the
partition count) gives each partition's starting offset. The ids are exactly
1..N in ascending key order, nulls last, whatever the partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import checkpoint_dir

_POS_BITS = 33


def _order(keys):
    return [F.col(k).asc_nulls_last() for k in keys]


def dense_ids(df: DataFrame, keys, id_col: str, num_partitions: int = None) -> DataFrame:
    """Number the rows of ``df`` 1..N by ``keys`` ascending, nulls last; ``id_col`` comes first.

    ``df`` should already be distinct on ``keys`` for the ids to be a key.
    ``num_partitions`` fixes the number of range partitions; by default
    adaptive execution chooses it from the data size.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without an explicit count, adaptive execution sizes the range partitions and
    # only merges neighbours, so partition order still follows key order.
    ranged = df.repartitionByRange(num_partitions, *_order(keys)) if num_partitions \
        else df.repartitionByRange(*_order(keys))
    ordered = ranged.sortWithinPartitions(*_order(keys))
    mid = F.monotonically_increasing_id()
    staged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (mid - F.shiftleft(F.spark_partition_id().cast("bigint"), _POS_BITS)).alias("_pos"),
    ).checkpoint(eager=True)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # one row per partition: a bounded, broadcastable side
    numbered = staged.join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return numbered.select((F.col("_offset") + F.col("_pos") + 1).alias(id_col), *cols)
