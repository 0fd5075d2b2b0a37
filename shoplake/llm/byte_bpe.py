"""Byte-level BPE for a whole corpus, encoding each distinct word once.

Words repeat all over a corpus, so texts are read in chunks and only a chunk's
distinct words are shuffled, by hash. Each shuffle partition encodes a word
once, however many chunks sent it, and returns its ids to them. A chunk then
puts the ids in place of its words, position by position. A word here is a run
without white space with the one space before it, or what white space is left
between two such runs: the split pattern never joins these. Decoding looks ids
up in the table of token bytes.
"""

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shoplake.llm.words import gather, span_hashes, text_blocks, word_spans

#: The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space outside ASCII, as UTF-8.
_WIDE_SPACE = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
CHUNK_BYTES = 1 << 22
_CHUNK = "chunk binary, shard int, keys binary, sizes binary, packed binary"


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pre_token_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the words of a block of texts; they cover every byte once, in order."""
    start, end = word_spans(data, offsets)
    text = np.searchsorted(offsets, start, side="right") - 1
    free = np.maximum(np.concatenate([[0], end[:-1]])[:len(start)], offsets[text])
    spaced = (start > free) & (data[start - 1] == 0x20)
    # white space before a word: one piece, but its last character stands alone if it is no space
    gap_end = start - spaced
    lone = ~spaced & (gap_end > free)
    first_end = gap_end - lone
    rest = first_end > free
    last = np.searchsorted(start, offsets[1:]) - 1
    closing = np.where(last >= 0, np.maximum(offsets[:-1], end[last] if len(end) else 0), offsets[:-1])
    tail = closing < offsets[1:]
    starts = np.concatenate([gap_end, free[rest], gap_end[lone] - 1, closing[tail]])
    ends = np.concatenate([end, first_end[rest], gap_end[lone], offsets[1:][tail]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    wide = {int(np.searchsorted(offsets, m.start(), side="right")) - 1 for m in _WIDE_SPACE.finditer(data.tobytes())}
    if wide:  # these texts are split by the pattern itself
        split, odd = regex.compile(PATTERN).findall, sorted(wide)
        kept = ~np.isin(np.searchsorted(offsets, starts, side="right") - 1, odd)
        more = []
        for i in odd:
            sizes = [len(p.encode()) for p in split(data[offsets[i]:offsets[i + 1]].tobytes().decode())]
            more.append(offsets[i] + np.cumsum([0, *sizes]))
        starts = np.concatenate([starts[kept], *(m[:-1] for m in more)])
        ends = np.concatenate([ends[kept], *(m[1:] for m in more)])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
    return starts, ends


class _Chunk:
    """A block of texts with its distinct words, ordered by shard and hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, shards: int):
        self.data = data
        start, end = pre_token_spans(data, offsets)
        hashes, first, self.which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        shard = (hashes % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))
        self.start, self.size = start[first][order], (end - start)[first][order]
        self.cuts = np.searchsorted(shard[order], np.arange(shards + 1)).tolist()
        self.bounds = np.searchsorted(start, offsets)

    def ids_of_texts(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Ids of every text, given those of the distinct words in a row and how many each has."""
        at, which = np.cumsum(sizes) - sizes, self.place[self.which]
        ends = (np.concatenate([[0], np.cumsum(sizes[which])])[self.bounds] * 4).tolist()
        flat = gather(ids, at[which], sizes[which]).tobytes()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 3)


def _unpack(packed: bytes, dtype=np.uint32) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype=dtype)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["chunk", "shard", "keys", "sizes", "packed"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, pa.Array, np.ndarray, np.ndarray]]:
    """(content hash, row keys, bytes, offsets) of every chunk."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1), CHUNK_BYTES):
            content = xxhash.xxh3_128(data.tobytes())
            content.update(offsets.tobytes())
            yield content.digest(), batch.column(0).slice(first, len(offsets) - 1), data, offsets


def encode_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` (bigint) and ``ids`` of every row: token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids; null and repeated keys keep their rows.
    Every executor must find the vocabulary under ``ranks_path``. ``docs`` is
    read twice and must give the same rows in the same partitions both times,
    as a stored table does; a chunk that finds no ids stops the job.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, data, offsets in _blocks(batches):
            chunk = _Chunk(data, offsets, shards)
            rows = [(name, shard, None, _pack(chunk.size[a:b].astype(np.uint32)),
                     _pack(gather(data, chunk.start[a:b], chunk.size[a:b])))
                    for shard, (a, b) in enumerate(zip(chunk.cuts, chunk.cuts[1:])) if a < b]
            if rows:
                yield _rows(rows)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path),
                                   special_tokens={}).encode_ordinary
        known = {}
        for batch in batches:
            for name, shard, _, sizes, packed in zip(*(c.to_pylist() for c in batch.columns)):
                words, at, found = zstandard.decompress(packed), 0, []
                for size in _unpack(sizes).tolist():
                    word = words[at:at + size]
                    at += size
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = np.array(encode(word.decode()), dtype=np.uint32).tobytes()
                    found.append(ids)
                yield _rows([(name, shard, None, _pack(np.fromiter(map(len, found), np.uint32, len(found)) // 4),
                              zstandard.compress(b"".join(found), 3))])

    def send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, keys, data, offsets in _blocks(batches):
            own = np.concatenate([keys.is_null().to_numpy(zero_copy_only=False), keys.fill_null(0).to_numpy()])
            yield _rows([(name, shards, _pack(own.astype(np.int64)), _pack(offsets), _pack(data))])

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, sizes, ids = None, {}, {}
        for batch in batches:
            for i in range(batch.num_rows):  # row by row, as a batch may hold many chunks
                own, shard, keys, size, packed = (c[i].as_py() for c in batch.columns)
                if own != name:
                    name, sizes, ids = own, {}, {}
                if shard < shards:
                    sizes[shard], ids[shard] = _unpack(size), _unpack(packed)
                    continue
                offsets = _unpack(size, np.int64)
                chunk = _Chunk(_unpack(packed, np.uint8), offsets, shards)
                parts = [s for s, (a, b) in enumerate(zip(chunk.cuts, chunk.cuts[1:])) if a < b]
                if not all(len(sizes.get(s, ())) == chunk.cuts[s + 1] - chunk.cuts[s] for s in parts):
                    raise RuntimeError("the texts changed between two reads; store them as a table first")
                empty = np.zeros(0, dtype=np.uint32)
                found = chunk.ids_of_texts(np.concatenate([empty, *(ids[s] for s in parts)]),
                                           np.concatenate([empty, *(sizes[s] for s in parts)]).astype(np.int64))
                nulls, values = _unpack(keys, np.int64).reshape(2, -1)
                rows = pa.RecordBatch.from_arrays([pa.array(values, pa.int64(), mask=nulls > 0), pa.array(found, pa.binary())],
                                                  names=[key, "ids"])
                yield from (rows.slice(first, 500) for first in range(0, len(found), 500))

    rows = docs.select(F.col(key).cast("long").alias("key"), text)
    words = rows.mapInArrow(send_words, _CHUNK).repartition(shards, "shard").mapInArrow(encode_words, _CHUNK)
    together = words.unionByName(rows.mapInArrow(send_texts, _CHUNK)).repartition(shards, "chunk")
    return together.sortWithinPartitions("chunk", "shard").mapInArrow(reassemble, f"`{key}` long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes of its ids, joined. Null ids decode to nothing."""
    columns = [f for f in encoded.columns if f != "decoded"]
    at = columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b""] * (1 + max((ranks := read_ranks(ranks_path)).values()))
        for token, rank in ranks.items():
            table[rank] = token
        for batch in batches:
            found = [b"".join(map(table.__getitem__, np.frombuffer(i or b"", dtype=np.uint32).tolist()))
                     for i in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*columns, "decoded"])

    kept = encoded.select(*columns)
    return kept.mapInArrow(decode, StructType([*kept.schema, StructField("decoded", BinaryType())]))
