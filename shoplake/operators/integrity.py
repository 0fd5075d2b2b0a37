"""Integrity checks a relational warehouse would enforce on write.

Parquet tables have no primary or foreign keys, so loads check them first:

* key violations: a null key, or a key on two or more rows;
* orphans: a non-null foreign key with no parent row.

Both are aggregations or anti joins that run distributed; a hot key is
counted with partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row per null or repeated key: table_name, key_value, rows, distinct_rows.

    ``distinct_rows`` counts the distinct full rows under the key (1 means exact copies).
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    )


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row for every non-null key: the first by its columns in order, nulls last, so reruns choose alike."""
    order = [part for i, c in enumerate(df.columns) for part in (F.col(c).isNull().alias(f"null{i}"), F.col(c).alias(f"value{i}"))]
    first = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*order)).alias("_row"))
    return first.select(*[F.col(f"_row.value{i}").alias(c) for i, c in enumerate(df.columns)])


def surplus_rows(df: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` that ``kept`` leaves out, each with its ``reason``."""
    reason = F.when(F.col(key).isNull(), "null key").otherwise("repeated key")
    return df.exceptAll(kept).withColumn("reason", reason)


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``child_key`` has no parent row."""
    keys = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull()).distinct()
    return child.where(F.col(child_key).isNotNull()).join(keys, child_key, "left_anti")


def has_rows(df: DataFrame) -> bool:
    """True when the frame has at least one row (reads at most one row)."""
    return len(df.limit(1).collect()) > 0
