"""Word arrays of whole text batches: spans, 64-bit hashes and k-word shingles, in numpy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
so texts are read as UTF-8 bytes and never decoded. All documents of a block
are hashed together; a word or shingle never crosses a document's end.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {}


def byte_set(values) -> np.ndarray:
    """Which of the 256 byte values are in ``values``."""
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


NOT_SPACE = ~byte_set(SPACES)
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def text_blocks(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts: (first row, bytes, len+1 offsets).

    A block holds at most ``max_bytes`` unless one text alone is longer. Null texts count as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of ``word_bytes`` that stays within one text."""
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[heads] = inside[heads]
    tails = heads[1:] - 1
    closes[tails] = inside[tails]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of the bytes of every span, ASCII letters lower-cased if asked."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.take(_BYTE_VALUE, _LOWER[data] if lower else data, out=sums[1:], mode="clip")  # in place: texts are long
    sums[1:] *= powers(_BASE, len(data))
    np.cumsum(sums, out=sums)
    raw = (sums[end] - sums[start]) * powers(_BASE_INVERSE, len(data) + 1)[start]
    return mix(raw + (end - start).astype(np.uint64))


class Words:
    """The words of a block of texts: ``start``, ``end`` (byte positions), ``hash`` and ``bounds``.

    Text i holds the words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False,
                 word_bytes: np.ndarray = NOT_SPACE):
        self.start, self.end = word_spans(data, offsets, word_bytes)
        self.bounds = np.searchsorted(self.start, offsets)
        self.hash = span_hashes(data, self.start, self.end, lower)

    def shingles(self, k: int) -> np.ndarray:
        """Hash of the k words from each word on; those crossing a text's end mean nothing."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        total = np.zeros(n, dtype=np.uint64)
        for j in range(k):
            total = total * np.uint64(_BASE) + self.hash[j:j + n]
        return mix(total)

    def shingle_sets(self, k: int) -> Iterator[np.ndarray]:
        """Per text: its distinct k-word shingles, ascending; with fewer words, the whole sequence as one."""
        every = self.shingles(k)
        for first, last in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            n = last - first
            if n >= k:
                yield np.unique(every[first:last - k + 1])
            elif n:
                total = np.uint64(n)
                with np.errstate(over="ignore"):
                    for h in self.hash[first:last]:
                        total = total * np.uint64(_BASE) + h
                    yield mix(np.array([total], dtype=np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
            else:
                yield np.zeros(0, dtype=np.uint64)


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + size]``, one after another."""
    ends = np.cumsum(size)
    at = np.ones(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
    filled = size > 0
    start, size = start[filled], size[filled]
    if not len(start):
        return values[:0]
    at[0] = start[0]
    at[np.cumsum(size)[:-1]] = start[1:] - (start[:-1] + size[:-1] - 1)
    return values[np.cumsum(at)]
