"""URL rules held in a sorted array of 64-bit digests that executors memory-map.

A rule names a host and a path prefix and covers the host's subdomains. All
rule strings are hashed with xxhash, sorted and written to one file, which
Spark ships to every executor; tasks map it into memory, so workers of one
machine share its pages. A URL can only match the few strings made of a suffix
of its host and a prefix of its path: those are hashed and probed with one
vectorised binary search per batch, and a hit counts only if the stored string is equal.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


class SortedDigestArray:
    """A file of sorted digests with their full strings: counts, digests, string ends, strings."""

    def __init__(self, path: str):
        raw = np.memmap(path, dtype=np.uint8, mode="r")
        n = int(raw[:8].view(np.uint64)[0])
        self.digests = raw[8:8 + 8 * n].view(np.uint64)
        self.ends = raw[8 + 8 * n:8 + 16 * n].view(np.int64)
        self.heap = raw[8 + 16 * n:]

    @staticmethod
    def write(strings: Iterable[str], path: str, digest=xxhash.xxh64_intdigest) -> None:
        rows = sorted({(digest(b), b) for b in (s.encode() for s in strings)})
        with open(path, "wb") as out:
            out.write(np.array([len(rows)], dtype=np.uint64).tobytes())
            out.write(np.array([d for d, _ in rows], dtype=np.uint64).tobytes())
            out.write(np.cumsum([len(b) for _, b in rows], dtype=np.int64).tobytes())
            out.write(b"".join(b for _, b in rows))

    def string(self, i: int) -> bytes:
        return self.heap[self.ends[i - 1] if i else 0:self.ends[i]].tobytes()

    def contains(self, strings: list[bytes], digest=xxhash.xxh64_intdigest) -> np.ndarray:
        """Which of the strings are stored; strings that only share a digest are not."""
        keys = np.fromiter(map(digest, strings), dtype=np.uint64, count=len(strings))
        at = np.searchsorted(self.digests, keys)
        found = np.zeros(len(strings), dtype=bool)
        known = np.flatnonzero(at < len(self.digests))
        for i in known[self.digests[at[known]] == keys[known]].tolist():
            j = int(at[i])
            while j < len(self.digests) and self.digests[j] == keys[i] and not found[i]:
                found[i] = self.string(j) == strings[i]
                j += 1
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, pattern, 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(url, pattern, 2))


def candidates(host: str, path: str, path_lengths: list[int]) -> list[str]:
    """The rule strings that would fit, longest first."""
    labels = host.split(".") if host else []
    fits = [".".join(labels[i:]) + path[:n] for i in range(len(labels)) for n in path_lengths if n <= len(path)]
    return sorted(fits, key=lambda s: (-len(s), s))


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url",
               otherwise: str = "allow", max_rules: int = 10_000_000) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    The longest fitting rule decides; without one ``rule`` is null and the
    verdict is ``otherwise``: the URL is not in the list. Null and malformed
    URLs have an empty host and fit no rule. The list is configuration held by
    one process at a time, so more than ``max_rules`` entries are refused.
    """
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules; at most {max_rules} fit one file")
    # the verdict is stored with the rule's string, so one probe finds both
    entries = [f"{r.text}\n{r.verdict}" for r in rules]
    name = f"url-rules-{uuid.uuid4().hex}"  # a session ships each file name once
    local = Path(tempfile.mkdtemp(prefix="rules-")) / name
    SortedDigestArray.write(entries, str(local))
    pages.sparkSession.sparkContext.addFile(str(local))
    path_lengths = sorted({len(r.path) for r in rules})
    verdicts = sorted({r.verdict for r in rules})
    key_type = pages.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = SortedDigestArray(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            probes, owners = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                for text in candidates(host, path, path_lengths):
                    probes.extend((text, v) for v in verdicts)
                    owners.extend([i] * len(verdicts))
            hits = listed.contains([f"{text}\n{v}".encode() for text, v in probes])
            rule, verdict = [None] * len(hosts), [otherwise] * len(hosts)
            for j in np.flatnonzero(hits)[::-1].tolist():  # the longest comes first, so it is written last
                rule[owners[j]], verdict[owners[j]] = probes[j]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             names=[key, "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col(url))
    parts = pages.select(key, host.alias("host"), path.alias("path"))
    return parts.mapInArrow(judge, f"`{key}` {key_type}, host string, path string, rule string, verdict string")
