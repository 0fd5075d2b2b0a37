"""Pack a corpus into fixed-length training sequences that keep the mixture of its sources.

Every source is a queue of its documents' tokens, cut into quanta. Deficit
round-robin serves them: each round credits a source with its share of one
sequence, it sends as many whole quanta as its credit covers, and what is left
carries over to the next round. The credit after any round is a product, so
the round that sends a quantum is known from its position in the queue alone,
and every partition can place its own quanta: the deficits carry across
sequences and partitions without anything running in order. Sequences are
consecutive runs of the resulting stream.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import written
from shoplake.llm.word_bpe import WordEncoder
from shoplake.llm.words import text_blocks
from shoplake.operators.dense_ids import dense_ids

SEQUENCE = 4096
QUANTUM = 128
END_OF_TEXT = 2
_QUEUED = "part int, source string, doc_id long, ids binary, queued long"
_PIECES = "source string, quantum long, at long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def tokenize(docs: DataFrame, tokenizer_path: str, end: int = END_OF_TEXT) -> DataFrame:
    """Ids of every document (unsigned 16-bit, ``end`` last) and how many its source queued before it in the same partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, queued = WordEncoder(tokenizer_path), {}
        part = TaskContext.get().partitionId()
        last = np.array([end], dtype=np.uint16).tobytes()
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(2), 1 << 22):
                n = len(offsets) - 1
                ids, bounds = encoder.encode(data, offsets)
                flat, bounds = ids.tobytes(), (2 * bounds).tolist()
                found = [flat[a:b] + last for a, b in zip(bounds, bounds[1:])]
                sources, before = batch.column(1).slice(first, n), []
                for source, own in zip(sources.to_pylist(), found):
                    before.append(queued.get(source, 0))
                    queued[source] = before[-1] + len(own) // 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n, pa.int32()), sources, batch.column(0).slice(first, n),
                     pa.array(found, pa.binary()), pa.array(before, pa.int64())],
                    names=["part", "source", "doc_id", "ids", "queued"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"), "text")
    return rows.mapInArrow(run, _QUEUED)


def _cut(quantum: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut documents where their source's queue reaches a multiple of the quantum."""
        for batch in batches:
            rows = []
            for source, doc, ids, queued in zip(*(c.to_pylist() for c in batch.columns)):
                total, start = len(ids) // 2, 0
                wide = np.frombuffer(ids, dtype=np.uint16).astype("<u4").tobytes()
                while start < total:
                    number, at = divmod(queued + start, quantum)
                    length = min(total - start, quantum - at)
                    rows.append((source, number, at, doc, start, length,
                                 zlib.crc32(wide[4 * start:4 * (start + length)]), total))
                    start += length
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), *[pa.int64()] * 7])],
                    names=["source", "quantum", "at", "doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def pack(docs: DataFrame, tokenizer_path: str, shares: dict[str, float] | None = None, sequence: int = SEQUENCE,
         quantum: int = QUANTUM, end: int = END_OF_TEXT) -> DataFrame:
    """Place every token of every document; one row per piece.

    ``shares`` are target proportions by source. By default each source has its
    share of all tokens, so all queues end together and every sequence has the
    same mixture; with other targets the sources that run out leave the rest to
    the others. A null source is a source of its own, as an empty name. Null and
    empty texts consist of ``end`` alone. Repeated documents are packed each.
    Only the last quantum of a source can be short, which is all the padding there is.
    """
    if sequence % quantum:
        raise ValueError("a sequence must hold whole quanta")
    queued = written(tokenize(docs, tokenizer_path, end))
    sizes = queued.groupBy("source", "part").agg(F.sum(F.length("ids") / 2).cast("long").alias("n"))
    order = Window.partitionBy("source").orderBy("part")
    sizes = written(sizes.select("source", "part", "n", (F.sum("n").over(order) - F.col("n")).alias("before")))
    pieces = written(queued.join(sizes, ["source", "part"])
                     .select("source", "doc_id", "ids", (F.col("queued") + F.col("before")).alias("queued"))
                     .mapInArrow(_cut(quantum), _PIECES))

    totals = sizes.groupBy("source").agg(F.sum("n").alias("tokens"))
    if shares:
        target = F.coalesce(F.create_map(*[F.lit(x) for kv in shares.items() for x in kv])[F.col("source")], F.lit(0.0))
        totals = totals.withColumn("share", target.cast("double"))
    else:
        everything = totals.agg(F.sum("tokens")).first()[0] or 1  # one number
        totals = totals.withColumn("share", F.col("tokens") / everything)
    # credit after round r is r * share * sequence; quantum q leaves once it covers q + 1 quanta
    credit = F.greatest(F.col("share"), F.lit(1e-12)) * sequence
    full = pieces.groupBy("source", "quantum").agg(F.sum("length").alias("size"))
    served = full.join(totals, "source").select(
        "source", "quantum", F.when(F.col("size") == quantum, F.ceil((F.col("quantum") + 1) * quantum / credit))
        .otherwise(F.lit(2**62)).alias("round"))  # short last quanta close the stream
    slots = dense_ids(served, ["round", "source", "quantum"], "slot")
    placed = pieces.join(slots.select("source", "quantum", (F.col("slot") - 1).alias("slot")), ["source", "quantum"])
    per_sequence = sequence // quantum
    stream = Window.partitionBy("sequence_id").orderBy("slot", "at")
    return (placed.withColumn("sequence_id", F.floor(F.col("slot") / per_sequence).cast("long"))
            .withColumn("offset", F.sum("length").over(stream) - F.col("length"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"))
