"""Layered warehouse tables (bronze, silver, stream) as Parquet in catalog namespaces.

Parquet tables are not transactional, so a replacement never overwrites the
folder a table currently reads from. Each replacement writes a new version
folder ``<root>/<layer>/<table>/v=<stamp>`` and only then points the catalog
table at it: readers see the old or the new version, never a mix, and a plan
that reads a table can replace it safely. Appends add files to the current
version in one job commit. Old versions are kept (they are the history a
rollback would use); nothing is deleted.

Tables that refer to each other are replaced together: a :class:`Release` writes
them all into one run folder ``<root>/<layer>/_runs/v=<stamp>``, and a list of its
tables, written last, makes the whole run current at once. Whoever reads several
tables of a layer takes them from one :meth:`Warehouse.snapshot`.

The root is the session's ``spark.sql.warehouse.dir`` unless given, so on a
cluster the tables live on the cluster's shared storage.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jfs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list:
    """Names of the sub-folders of ``path`` (metadata only; empty if absent)."""
    fs, p = _jfs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jfs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, not a folder of them."""
    fs, p = _jfs(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).isFile()


def new_version_name() -> str:
    """A version folder name that sorts by creation time."""
    now = time.time_ns()  # one reading, so names of different seconds never mix
    second = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000_000))
    return f"v={second}{now % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, base: str, markers=("_SUCCESS", "_spark_metadata")):
    """Path of the newest committed version folder under ``base``, or None.

    A batch write commits with ``_SUCCESS``; a streaming file sink keeps its
    commit log in ``_spark_metadata``.
    """
    for name in reversed(list_dirs(spark, base)):
        if name.startswith("v=") and any(path_exists(spark, f"{base}/{name}/{m}") for m in markers):
            return f"{base}/{name}"
    return None


_TABLES = "_tables"  # the list of a release's tables, written last


class Warehouse:
    """Bronze, silver, gold and stream tables under one root folder."""

    LAYERS = ("bronze", "silver", "gold", "stream")

    def __init__(self, spark: SparkSession, root: str = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    # -- layout -------------------------------------------------------------
    def base(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def ensure_layers(self) -> None:
        """Create the layer namespaces if they are absent."""
        for layer in self.LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")

    def runs(self, layer: str) -> str:
        return f"{self.root}/{layer}/_runs"

    def snapshot(self, layer: str) -> dict:
        """Folder of every table in the layer's newest complete release (empty without one)."""
        run = latest_version(self.spark, self.runs(layer), markers=(f"{_TABLES}/_SUCCESS",))
        return {t: f"{run}/{t}" for t in list_dirs(self.spark, run) if not t.startswith("_")} if run else {}

    def location(self, layer: str, table: str):
        """Folder the table currently reads from, or None if the table does not exist.

        That is the newest of its own versions, of the layer's releases, and of what a stream wrote.
        """
        base = self.base(layer, table)
        stream = latest_version(self.spark, base, markers=("data/_spark_metadata",))
        found = [latest_version(self.spark, base), self.snapshot(layer).get(table), f"{stream}/data" if stream else None]
        return max(filter(None, found), key=lambda path: path[path.rindex("/v="):], default=None)

    def exists(self, layer: str, table: str) -> bool:
        return self.location(layer, table) is not None

    # -- reads --------------------------------------------------------------
    def read(self, layer: str, table: str) -> DataFrame:
        loc = self.location(layer, table)
        if loc is None:
            raise LookupError(f"{layer}.{table} does not exist under {self.root}")
        return self.spark.read.parquet(loc)

    def read_or_empty(self, layer: str, table: str, ddl: str) -> DataFrame:
        loc = self.location(layer, table)
        if loc is None:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(loc)

    # -- writes -------------------------------------------------------------
    def _register(self, layer: str, table: str, loc: str) -> None:
        """Point the catalog table at ``loc``; a table whose columns stay the same never goes missing."""
        self.ensure_layers()
        name = f"{layer}.`{table}`"
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).schema == self.spark.read.parquet(loc).schema:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{loc}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=loc, source="parquet")

    def replace(self, df: DataFrame, layer: str, table: str) -> str:
        """Write ``df`` as a new version of the table and switch the table to it."""
        loc = f"{self.base(layer, table)}/{new_version_name()}"
        df.write.mode("errorifexists").parquet(loc)
        self._register(layer, table, loc)
        return loc

    def create_if_absent(self, layer: str, table: str, ddl: str) -> str:
        """Create an empty typed table if it does not exist yet; return its location."""
        loc = self.location(layer, table)
        if loc is None:
            return self.replace(self.spark.createDataFrame([], ddl), layer, table)
        self._register(layer, table, loc)
        return loc

    def append(self, df: DataFrame, layer: str, table: str) -> str:
        """Append rows to the table's current version in one job commit (creates it if absent)."""
        loc = self.location(layer, table)
        if loc is None:
            return self.replace(df, layer, table)
        df.write.mode("append").parquet(loc)
        self._register(layer, table, loc)
        return loc

    def register_all(self) -> None:
        """Expose every existing table of every layer in the session catalog (for ad-hoc SQL)."""
        self.ensure_layers()
        for layer in self.LAYERS:
            tables = {t for t in list_dirs(self.spark, f"{self.root}/{layer}") if not t.startswith("_")}
            for table in sorted(tables | set(self.snapshot(layer))):
                loc = self.location(layer, table)
                if loc is not None:
                    self._register(layer, table, loc)


class Release:
    """Several tables of one layer that become current together, or not at all."""

    def __init__(self, warehouse: Warehouse, layer: str):
        self.warehouse, self.layer = warehouse, layer
        self.path = f"{warehouse.runs(layer)}/{new_version_name()}"
        self.tables = []

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write a table of the release and return it as stored; readers of the layer do not see it yet."""
        df.write.mode("errorifexists").parquet(f"{self.path}/{table}")
        self.tables.append(table)
        return self.warehouse.spark.read.parquet(f"{self.path}/{table}")

    def publish(self) -> None:
        """Make all tables of the release current in one step, then point the catalog at them."""
        spark = self.warehouse.spark
        listed = spark.createDataFrame([(t,) for t in self.tables], "table string")
        listed.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/{_TABLES}")
        for table in self.tables:
            self.warehouse._register(self.layer, table, f"{self.path}/{table}")
