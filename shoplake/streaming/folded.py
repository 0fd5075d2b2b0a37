"""Results of a stream's micro-batches, folded into one state.

Every micro-batch adds its rows under ``<path>/batches/<name>``. Folding merges the
batches that are not part of the state yet into a new version of it under
``<path>/folded``; a list of batch names, written last, makes that version current.
So a reader pays for the state's keys and not for the stream's history, a failed
fold leaves the old state, and a micro-batch that runs again after it was folded
changes nothing. One that runs twice before may leave its rows twice: merges must
take repeated rows of a batch as one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.warehouse import latest_version, list_dirs, new_version_name, path_exists

_NAMES = "_names"


class FoldedStream:
    """Batches and state of one stream result under a folder of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, rows: DataFrame, name: str) -> None:
        """Store the result of a micro-batch."""
        rows.write.mode("append").parquet(f"{self.path}/batches/{name}")

    def state(self) -> str | None:
        """Folder of the current state, None before the first fold."""
        return latest_version(self.spark, f"{self.path}/folded", markers=(f"{_NAMES}/_SUCCESS",))

    def fold(self, merge: Callable[[Callable[[str], DataFrame | None], DataFrame], dict[str, DataFrame]]) -> str | None:
        """Merge finished batches into the state and return its folder (None if nothing ever arrived).

        ``merge`` gets a function that reads a table of the old state (None before the first fold) and the
        new batches' rows; it returns all tables of the new state.
        """
        old = self.state()
        names = self.spark.read.parquet(f"{old}/{_NAMES}") if old else self.spark.createDataFrame([], "name string")
        known = {r.name for r in names.collect()}  # a name for every micro-batch so far
        batches = f"{self.path}/batches"
        new = [n for n in list_dirs(self.spark, batches) if n not in known and path_exists(self.spark, f"{batches}/{n}/_SUCCESS")]
        if not new:
            return old
        rows = self.spark.read.parquet(*[f"{batches}/{n}" for n in new])
        path = f"{self.path}/folded/{new_version_name()}"
        for table, df in merge(lambda t: self.spark.read.parquet(f"{old}/{t}") if old else None, rows).items():
            df.write.parquet(f"{path}/{table}")
        self.spark.createDataFrame([(n,) for n in sorted(known | set(new))], "name string").coalesce(1).write.parquet(f"{path}/{_NAMES}")
        return path


def first_rows(rows: DataFrame, key: str, rank: list[str]) -> DataFrame:
    """The first row of every non-null key by ``rank``; rows equal in rank are told apart by their other columns."""
    others = [c for c in rows.columns if c != key and c not in rank]
    row = F.min(F.struct(*rank, *others)).alias("_row")
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(row).select(
        *[key if c == key else F.col(f"_row.{c}").alias(c) for c in rows.columns])


class FirstRows(FoldedStream):
    """One row for every key: the first by ``rank`` among all rows that ever arrived, in whatever order."""

    def __init__(self, spark: SparkSession, path: str, key: str, rank: list[str]):
        super().__init__(spark, path)
        self.key, self.rank = key, rank

    def first(self, rows: DataFrame) -> DataFrame:
        return first_rows(rows, self.key, self.rank)

    def add(self, rows: DataFrame, name: str) -> None:
        super().add(self.first(rows), name)

    def table(self) -> DataFrame | None:
        """The table after all finished batches (None if nothing ever arrived)."""
        path = self.fold(lambda old, new: {"rows": self.first(new.unionByName(old("rows")) if old("rows") else new)})
        return self.spark.read.parquet(f"{path}/rows") if path else None
