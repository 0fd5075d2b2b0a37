"""Quality rules for text: counts of repeated and odd material, then bands of compression ratios.

Repetitive text compresses too well and noise (encoded data, random bytes)
hardly at all. Every text is compressed whole and in fixed chunks with
zstandard, and its ratios (compressed / raw bytes) must lie in the band for its
length: short texts carry the format's overhead and compress less.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shoplake.llm.words import NOT_SPACE, Words, byte_set, text_blocks


class Band(NamedTuple):
    """Ratios allowed for texts of at least ``from_bytes`` bytes."""

    from_bytes: int
    lowest: float
    highest: float


#: Texts under 128 bytes say too little: any ratio passes. From 960 bytes on, the upper
#: limits lie between the densest prose (Chinese) and base64; shorter texts of both overlap.
WHOLE_BANDS = (Band(0, 0.0, float("inf")), Band(128, 0.33, 1.05), Band(512, 0.36, 0.89), Band(720, 0.36, 0.86),
               Band(960, 0.36, 0.786), Band(1280, 0.36, 0.765), Band(2048, 0.32, 0.74), Band(16384, 0.25, 0.72))
CHUNK_BYTES = 2048
CHUNK_BAND = Band(CHUNK_BYTES, 0.25, 0.73)
#: A text goes when more than this share of its chunks is outside ``CHUNK_BAND``.
MAX_ODD_CHUNKS = 0.3
LEVEL = 3

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
_SYMBOLS = byte_set(b"#*$%&|<>")
_SPACE_BYTES = b" \t\n\v\f\r"


def in_bands(text: bytes, compressor: zstandard.ZstdCompressor, whole=WHOLE_BANDS, chunk: Band = CHUNK_BAND,
             max_odd_chunks: float = MAX_ODD_CHUNKS) -> tuple[bool, float]:
    """Whether a text's ratios lie in their bands, and the ratio of the whole text (1.0 if empty)."""
    if not text:
        return True, 1.0
    ratio = len(compressor.compress(text)) / len(text)
    band = max(b for b in whole if b.from_bytes <= len(text))
    if not band.lowest <= ratio <= band.highest:
        return False, ratio
    size = chunk.from_bytes
    starts = list(range(0, len(text) - size + 1, size))
    if starts and len(text) % size:
        starts.append(len(text) - size)  # what is left at the end, as a full chunk
    odd = sum(not chunk.lowest <= len(compressor.compress(text[s:s + size])) / size <= chunk.highest for s in starts)
    return odd <= max_odd_chunks * len(starts), ratio


def repeated_words(windows: np.ndarray, size: int = WINDOW) -> int:
    """Words covered by windows of ``size`` words that occur twice or more in a text."""
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(windows) + size, dtype=np.int64)
    again = np.flatnonzero(counts[which] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE_BYTES)]
    return len(lines) - len(set(lines))


_COLUMNS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
            "base_failed": "boolean", "kept": "boolean", "ratio": "double"}


def measure(column: pa.Array, bands=WHOLE_BANDS) -> Iterator[tuple]:
    """The values of ``_COLUMNS`` for every text of a string column."""
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for _, data, offsets in text_blocks(column):
        words = Words(data, offsets)
        windows = words.shingles(WINDOW)
        chars = np.concatenate([[0], np.cumsum(NOT_SPACE[data] & ((data & 0xC0) != 0x80))])[offsets]
        symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])[offsets]
        whole = data.tobytes()
        for i in range(len(offsets) - 1):
            first, last = int(words.bounds[i]), int(words.bounds[i + 1])
            n = last - first
            own = whole[offsets[i]:offsets[i + 1]]
            repeats = repeated_words(windows[first:last - WINDOW + 1]) if n > WINDOW else 0
            failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
            fits, ratio = in_bands(own, compressor, bands)
            yield (n, int(chars[i + 1] - chars[i]), int(symbols[i + 1] - symbols[i]), repeated_lines(own), repeats,
                   failed, fits and not failed, ratio)


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", bands=WHOLE_BANDS) -> DataFrame:
    """One row per input row: ``key``, the counts, ``base_failed``, ``kept`` and ``ratio`` (whole-text compression).

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    8-word windows. ``kept`` is false for those and for texts outside the
    compression bands. A null text counts as empty: no words, so not kept. Rows
    with equal or null keys are judged one by one. Other columns play no part.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(measure(batch.column(1), bands))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=[key, *_COLUMNS])

    return docs.select(key, text).mapInArrow(judge, f"`{key}` {key_type}, " + ", ".join(map(" ".join, _COLUMNS.items())))


def keep_good(docs: DataFrame, text: str = "text", bands=WHOLE_BANDS) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    at, kept = docs.columns.index(text), list(_COLUMNS).index("kept")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([row[kept] for row in measure(batch.column(at), bands)], pa.bool_()))

    return docs.mapInArrow(select, docs.schema)
