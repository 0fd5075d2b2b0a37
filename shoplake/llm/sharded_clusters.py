"""Clusters of vectors around centroids, with the dimensions dealt out to shards.

Every vector is cut into blocks of columns. A task holds the columns of one shard
for a block of vectors and the same slice of every centroid: it computes exact
partial distances, reduceByKey adds them over the shards, and the smallest sum
names the nearest centroid. That goes back to the shards, each of which updates its
own slice of the centroids. So no task needs whole vectors or whole centroids.

Vectors become whole numbers first, so sums do not depend on their order and
every run gives the same clusters.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import written

SCALE = 1024
#: Vectors that travel together.
ROWS = 4096
#: With larger components a squared distance could pass 64 bits.
_LARGEST = 2.0**26


def _whole(size: int):
    """Keep the vectors that fit, each component x as floor(SCALE * x)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.flatnonzero(batch.column(1).value_lengths().fill_null(-1).to_numpy() == size)
            lists = batch.column(1).take(pa.array(fits))
            x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)  # null becomes NaN
            with np.errstate(over="ignore"):
                x = np.floor(SCALE * x)
            good = (np.abs(x) <= _LARGEST).all(axis=1)
            values = pa.array(x[good].astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(fits[good])), pa.ListArray.from_arrays(np.arange(good.sum() + 1, dtype=np.int32) * size, values)],
                names=["vec_id", "x"])

    return run


def _dealt(size: int, width: int):
    """Blocks of vectors: one row for the columns of every shard, the first of them with the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, size)
            for first in range(0, len(x), ROWS):
                slices = [np.ascontiguousarray(x[first:first + ROWS, at:at + width]).tobytes() for at in range(0, size, width)]
                ids = [batch.column(0).slice(first, ROWS).to_pylist()] + [None] * (len(slices) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().int >> 65] * len(slices), pa.int64()), pa.array(range(len(slices)), pa.int32()),
                     pa.array(slices), pa.array(ids, pa.list_(pa.int64()))], names=["block", "shard", "x", "ids"])

    return run


def _distances(slices: RDD, centroids: list[np.ndarray], parts: int) -> RDD:
    """Squared distances of every block's vectors to all centroids, added up over the shards."""
    def partial(row):
        (shard, block), x = row
        x, own = x.astype(np.int64), centroids[shard]
        d = (x * x).sum(axis=1)[:, None] - 2 * x @ own.T + (own * own).sum(axis=1)
        return block, d.astype(np.uint32) if d.max() < 2**32 else d  # half the bytes to move

    return slices.map(partial).reduceByKey(lambda a, b: a.astype(np.int64) + b, parts)


def _updated(slices: RDD, nearest: RDD, centroids: list[np.ndarray], parts: int, place) -> list[np.ndarray]:
    """Every shard's slice of the centroids, moved to the floor of its vectors' mean; one without vectors stays."""
    shards, k = len(centroids), len(centroids[0])

    def sums(row):
        (shard, _), both = row
        own, x = sorted(both, key=np.ndim)
        total = np.zeros((k, x.shape[1] + 1), dtype=np.int64)
        np.add.at(total, own, np.column_stack([x, np.ones(len(x), dtype=np.int64)]))
        return shard, total

    def moved(row):
        shard, total = row
        count = total[:, -1:]
        return shard, np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids[shard])

    back = nearest.flatMap(lambda row: [((shard, row[0]), row[1]) for shard in range(shards)]).partitionBy(parts, place)
    beside = slices.union(back).groupByKey(parts, place)  # both are placed alike, so the vectors stay where they are
    # one slice for each shard reaches the driver: as many numbers as the centroids have
    return [own for _, own in sorted(beside.map(sums).reduceByKey(np.add, shards).map(moved).collect(), key=lambda r: r[0])]


def _per_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, own, distance in zip(*(batch.column(c) for c in ("ids", "cluster", "distance"))):
            yield pa.RecordBatch.from_arrays([ids.values, pa.array(np.frombuffer(own.as_py(), np.int32)),
                                              pa.array(np.frombuffer(distance.as_py(), np.int64))], names=["vec_id", "cluster", "distance"])


def find_clusters(vectors: DataFrame, size: int = 64, k: int = 8, rounds: int = 10, seed: int = 3,
                  width: int = 32) -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of every vector (``vec_id``, ``cluster``, squared ``distance``), and all centroids.

    ``vectors`` has a ``vec_id`` and an ``embedding``. Vectors without exactly ``size`` components, or with one
    that is null, not finite or beyond 65,536, are left out. Components count in steps of 1/1024, and so do
    distances. The first centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, or
    all if there are fewer; of equal distances the smaller number wins. Repeated rows count each; without
    any vector there is no cluster. ``width`` columns form a shard.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_whole(size), "vec_id long, x array<int>")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(by_hash.asc_nulls_last(), "x").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, size), dtype=np.int64)
    start = np.array([r.x for r in first], dtype=np.int64)
    centroids = [start[:, at:at + width] for at in range(0, size, width)]
    shards = len(centroids)
    blocks = written(whole.mapInArrow(_dealt(size, width), "block long, shard int, x binary, ids array<long>"))
    groups = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    parts = groups * shards

    def place(key):
        return key[1] % groups * shards + key[0]  # a partition holds one shard only

    # read from the stored table again if an executor is lost
    slices = (blocks.select("block", "shard", "x").rdd.map(
        lambda r: ((r.shard, r.block), np.frombuffer(r.x, dtype=np.int32).reshape(-1, centroids[r.shard].shape[1])))
        .partitionBy(parts, place).persist(StorageLevel.MEMORY_AND_DISK))
    for _ in range(rounds):
        nearest = _distances(slices, centroids, parts).mapValues(lambda d: d.argmin(axis=1).astype(np.int32))
        centroids = _updated(slices, nearest, centroids, parts, place)
    last = _distances(slices, centroids, parts).map(
        lambda row: (row[0], row[1].argmin(axis=1).astype(np.int32).tobytes(), row[1].min(axis=1).astype(np.int64).tobytes()))
    assigned = written(spark.createDataFrame(last, "block long, cluster binary, distance binary")
                       .join(blocks.where("shard = 0").select("block", "ids"), "block")
                       .mapInArrow(_per_vector, "vec_id long, cluster int, distance long"))
    slices.unpersist()
    return assigned, np.concatenate(centroids, axis=1)
