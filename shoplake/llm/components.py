"""Connected components of a graph stored as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import written


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger neighbours of every node (or else the node and its smaller ones) to the smallest of them all.

    In every link, ``a`` is the smaller node. With ``larger``, links may repeat in the result.
    """
    ends = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    if larger:
        ends = ends.unionByName(links.select("a", "b"))
    moved = ends.join(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "a")
    if larger:
        return moved.where("b > a").select(F.col("to").alias("a"), "b")
    # the link to the smallest one keeps the node itself
    return moved.select(F.col("to").alias("a"), F.when(F.col("b") == F.col("to"), F.col("a")).otherwise(F.col("b")).alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link, given links ``a``-``b``.

    Alternates two rewrites that shorten all paths until every component is a
    star around its smallest node; the number of steps grows with the logarithm of the longest path.
    """
    links = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = written(_toward_smallest(_toward_smallest(links, True), False))
    centres = links.select("a").distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        centres.select(F.col("a").alias("node"), F.col("a").alias("component")))
