"""Quartile bucket digests: fixed-size document fingerprints that stay close when texts are close.

Every three bytes in a row are hashed into a bucket. A bucket's code (0 to 3)
says in which quartile of the bucket counts it lies, so the digest keeps the
profile of a text and not its size; the length is stored beside it on a
logarithmic scale. Two digests are compared by the distance of their codes
plus the distance of their lengths, bounded above.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKETS = 1024
#: Mean code distance from which two digests count as unrelated.
UNRELATED = 1.25
#: Weight of one doubling of the length, in units of code distance.
LENGTH_WEIGHT = 0.05


def digest(text: bytes) -> bytes:
    """Length byte (eighths of a doubling), then four bucket codes in a byte. Under three bytes all codes are 0."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    length = min(255, int(round(8 * np.log2(len(data) + 1))))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    if len(data) >= 3:
        h = data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77) ^ data[2:] * np.uint32(0xC2B2AE3D)
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        h ^= h >> np.uint32(13)
        counts = np.bincount(h % BUCKETS, minlength=BUCKETS)
    quartiles = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])
    codes = sum((counts > quartiles[i * BUCKETS // 4]).astype(np.uint8) for i in (1, 2, 3)).reshape(-1, 4)
    return bytes([length]) + (codes @ np.array([64, 16, 4, 1], dtype=np.uint8)).tobytes()


def _codes(fingerprint: bytes) -> np.ndarray:
    packed = np.frombuffer(fingerprint, dtype=np.uint8, offset=1)
    return (packed[:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8) & 3).astype(np.int8)


def likeness(a: bytes, b: bytes) -> float:
    """1.0 for equal digests, down to 0.0 from the bound on."""
    if a == b:
        return 1.0
    apart = np.abs(_codes(a) - _codes(b)).mean() + LENGTH_WEIGHT * abs(a[0] - b[0]) / 8
    return max(0.0, 1.0 - float(apart) / UNRELATED)


def fingerprint_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (lower-case hex) of every row; a null text counts as empty."""
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [digest((t or "").encode()).hex() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=[key, "fingerprint"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {key_type}, fingerprint string")
