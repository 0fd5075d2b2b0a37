"""Each text beside the text of the next id, with every text moved once.

A window over all rows would put them into one task. Here ids are cut into
ranges; the first text of each range is also sent to the range before it, so
each range can pair its rows alone while they stream by in order.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWEST = -(2**63)


def map_with_next(docs: DataFrame, run: Callable[[Iterator[tuple]], Iterator[pa.RecordBatch]], schema: str,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``run`` to (id, text, next text) triples of all rows, by ascending id.

    The last row's next text is the first one's; a single row is its own next.
    Equal ids are ordered by their texts' bytes in compressed form; null ids
    come first. Null texts count as empty. ``run`` yields record batches of ``schema``.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce(F.col(key).cast("long"), F.lit(_LOWEST))
    ids = docs.select(at.alias("at"))
    # one value per range reaches the driver
    cuts = np.unique(ids.approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts)).astype(np.int64)
    if not len(cuts):
        cuts = np.zeros(1, dtype=np.int64)
    limits = F.array(*[F.lit(int(c)) for c in cuts])
    firsts = {r.part: r.first for r in ids.groupBy(
        F.size(F.filter(limits, lambda c: c <= F.col("at"))).alias("part")).agg(F.min("at").alias("first")).collect()}
    filled = sorted(firsts)
    #: first id of a range -> the range whose last row it follows
    follows = {firsts[p]: filled[i - 1] for i, p in enumerate(filled)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            values = batch.column(0).to_pylist()
            ranges = np.searchsorted(cuts, np.array(values, dtype=np.int64), side="right").tolist()
            rows = []
            for value, part, own in zip(values, ranges, batch.column(1).to_pylist()):
                packed = packer.compress((own or "").encode())
                rows.append((part, False, value, packed))
                if value in follows:
                    rows.append((follows[value], True, value, packed))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int32(), pa.bool_(), pa.int64(), pa.binary()))], names=["part", "after", "at", "packed"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        unpacker = zstandard.ZstdDecompressor()
        before, done = None, False  # the row waiting for its next text; whether its range has ended
        for batch in batches:
            for part, after, value, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if before and before[0] != part:
                    before, done = None, False
                if done:
                    continue
                own = unpacker.decompress(packed).decode()
                if before:
                    yield before[1], before[2], own
                before, done = (part, None if value == _LOWEST else value, own), after

    dealt = docs.select(at.alias("at"), text).mapInArrow(deal, "part int, after boolean, at long, packed binary")
    ordered = dealt.repartition(parts, "part").sortWithinPartitions("part", "after", "at", "packed")
    return ordered.mapInArrow(lambda batches: run(pairs(batches)), schema)
