"""How well fingerprints tell an edited copy from an unrelated text, over a whole corpus."""

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.digests import digest, likeness
from shoplake.llm.neighbours import map_with_next

_COLUMNS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
            "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


def _compare(triples: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    known = ("", digest(b""))  # the next text's digest serves again as the following row's own

    def row(key, own, following):
        nonlocal known
        mine = known[1] if own == known[0] else digest(own.encode())
        cut = len(own) // 4
        edited = (own[:len(own) - cut] + following[:cut]).encode()
        changed, theirs = digest(edited), digest(following.encode())
        known = (following, theirs)
        return (key, len(own), hashlib.sha256(edited).hexdigest(), mine.hex(), changed.hex(),
                likeness(mine, changed), likeness(mine, theirs))

    while rows := [row(*t) for t in islice(triples, 1000)]:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _COLUMNS.values())],
                                         names=list(_COLUMNS))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edit of it whose last quarter comes from the start of the next text.

    Returns the ids, the edited text's SHA-256, both fingerprints and the
    likeness of a text to its edit and to the next text. Null texts count as
    empty: their fingerprints are those of empty text. Order and ties are those of ``map_with_next``.
    """
    return map_with_next(docs.select("doc_id", "text"), _compare,
                         "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double")
