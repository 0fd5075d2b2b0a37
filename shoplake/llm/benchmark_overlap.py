"""Which documents repeat passages of benchmark items.

Winnowing: of the five-word hashes in a window of ten words only the smallest
is kept as its fingerprint. Windows side by side mostly keep the same one, so
there are few, and two texts that share ten words always share a fingerprint.
Fingerprints of documents are first held against those of all items, in a table
of bits. Where they meet, the hit is extended to the windows that kept the
fingerprint, and these are joined exactly with the items' windows.

Texts never leave their task, so a passage that a third of all documents
share makes no hot key. The items' windows reach the tasks in blocks of bounded
size; with several blocks the later ones read only the extended hits, not the texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bits import bit_table, may_hold
from shoplake.llm.storage import written
from shoplake.llm.words import Words, byte_set, gather, text_blocks

#: ASCII letters and digits and all other scripts; the rest separates words.
WORD_BYTES = byte_set([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
GRAM = 5
#: Item windows sent to the tasks at once, 16 bytes each.
BLOCK = 4_000_000
_NO_ID = -(2**63)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and fingerprint of every window of ``length`` words within one text."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    k = min(GRAM, length)
    grams = words.shingles(k)
    least = grams[:n].copy()
    for j in range(1, length - k + 1):
        np.minimum(least, grams[j:j + n], out=least)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    first = np.flatnonzero(text[:n] == text[length - 1:])
    return first, (grams if k == length else words.shingles(length))[first], least[first]


def _item_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                words = Words(data, offsets, lower=True, word_bytes=WORD_BYTES)
                sizes = np.minimum(np.diff(words.bounds), length)
                for size in np.unique(sizes[sizes > 0]).tolist():
                    first, whole, least = windows(words, size)
                    item = np.searchsorted(words.bounds, first, side="right") - 1
                    own = sizes[item] == size
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + item[own])), pa.array(np.full(own.sum(), size, np.int32)),
                         pa.array(least[own].view(np.int64)), pa.array(whole[own].view(np.int64))],
                        names=["item_id", "size", "least", "whole"])

    return run


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _extended_hits(sizes: list[int], table: np.ndarray):
    """Per text: its number of words, and the windows whose fingerprint an item may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                words = Words(data, offsets, lower=True, word_bytes=WORD_BYTES)
                hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
                for size in sizes:
                    first, whole, least = windows(words, size)
                    new = np.ones(len(least), dtype=bool)
                    new[1:] = least[1:] != least[:-1]
                    runs = np.flatnonzero(new)  # windows side by side with one fingerprint need one look
                    met = np.repeat(may_hold(table, least[runs]), np.diff(np.append(runs, len(least))))
                    hits.append((first[met], np.full(met.sum(), size), whole[met]))
                first, size, whole = (np.concatenate(c) for c in zip(*hits))
                order = np.argsort(first, kind="stable")
                first = first[order]
                ends = np.searchsorted(first, words.bounds)
                start = first - np.repeat(words.bounds[:-1], np.diff(ends))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(ends) - 1), pa.array(np.diff(words.bounds)), _lists(ends, pa.array(start)),
                     _lists(ends, pa.array(size[order])), _lists(ends, pa.array(whole[order].view(np.int64)))],
                    names=["doc_id", "n_words", "start", "size", "whole"])

    return run


def _joined(whole: np.ndarray, item: np.ndarray):
    """Add the hit words and items that a block of item windows, ascending by hash, brings to every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, own = (batch.column(c).flatten().to_numpy() for c in ("start", "size", "whole"))
            low, high = np.searchsorted(whole, own, side="left"), np.searchsorted(whole, own, side="right")
            ends = np.append(0, np.cumsum(batch.column("start").value_lengths().to_numpy()))
            met = np.flatnonzero(high > low)
            cuts = np.searchsorted(met, ends)
            hit_words, items = batch.column("hit_words").to_pylist(), batch.column("items").to_pylist()
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                at = met[cuts[i]:cuts[i + 1]]
                covered = gather(np.arange(start[at].max() + size[at].max()), start[at], size[at])
                hit_words[i] = np.union1d(hit_words[i], covered).astype(np.int64)
                named = gather(item, low[at], high[at] - low[at])
                items[i] = np.union1d(items[i], named[named != _NO_ID]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(hit_words, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.int64()))],
                names=batch.schema.names)

    return run


def find_overlaps(docs: DataFrame, items: DataFrame, length: int = 10, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_words``, ``hit_words`` and ``items`` of every row of ``docs``.

    ``hit_words`` are the positions of words inside any run of ``length`` words that an item has too, and
    ``items`` the ids of those items, both ascending. An item with fewer words counts as a whole.
    Null texts have no words; items without an id mark words but are not listed; repeated
    rows are judged each for itself. Without rows in ``items`` nothing is hit.
    """
    found = written(items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _item_windows(length), "item_id long, size int, least long, whole long").distinct())
    total, sizes = found.agg(F.count("*"), F.collect_set("size")).first()
    state = docs.select("doc_id", "text").mapInArrow(
        _extended_hits(sorted(sizes), bit_table(found, "least")),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, start array<long>, size array<long>, whole array<long>")
    none = F.array().cast("array<long>")
    state = state.withColumns({"hit_words": none, "items": none})
    blocks = -(-total // block)
    for b in range(blocks):
        part = found.where(F.pmod(F.xxhash64("item_id", "whole"), F.lit(blocks)) == b).select("item_id", "whole").toArrow()
        whole, item = part["whole"].to_numpy(), part["item_id"].fill_null(_NO_ID).to_numpy()
        order = np.argsort(whole)
        state = (written(state) if b else state).mapInArrow(_joined(whole[order], item[order]), state.schema)
    return state.select("doc_id", "n_words", "hit_words", "items")
