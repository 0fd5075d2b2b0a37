"""Joins in which one key may hold a large share of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key's rows go to one task only while they are fewer than this share of all.
SHARE = 10_000
#: Rows that one task always takes.
LEAST = 1_000


def join_spread(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "inner", least: int = LEAST) -> DataFrame:
    """Join ``rows`` to ``keys``, which has one row per key and in ``n`` how many rows hold it; ``n`` is left out.

    Keys with many rows are split: their rows go to different tasks by the
    partition they come from, and the key goes to each of these. No more than
    ``SHARE`` keys can be that frequent, so every task can know them all.
    ``keys`` is read several times and should be a stored table. Null keys match nothing.
    """
    most = max((keys.agg(F.sum("n")).first()[0] or 0) // SHARE, least)
    parts = F.greatest(F.ceil(F.col("n") / most), F.lit(1)).cast("int")
    frequent = F.broadcast(keys.where(F.col("n") > most).select(*on, parts.alias("_parts")))
    # the partition is the same when a lost task runs again
    dealt = rows.join(frequent, on, "left").withColumn(
        "_part", F.coalesce(F.pmod(F.spark_partition_id(), F.col("_parts")), F.lit(0))).drop("_parts")
    copied = keys.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("n")
    return dealt.join(copied, [*on, "_part"], how).drop("_part")
