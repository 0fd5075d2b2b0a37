"""Phrases whose words stand together more often than chance explains.

Counts of phrases of every length come from one kind of row. Every word opens a
window with the words that follow it, up to the longest phrase, padded where a
piece of text ends. Only these longest windows are counted; Spark's ROLLUP then
sums them over ever shorter prefixes, which gives the count of each shorter phrase.

Most windows are unique, so they are cut short first wherever two or three words in
a row stand together too rarely for any phrase to hold them. Such runs are known
from tables of bits, in which a rare run may pass for a frequent one: that costs
a few rows and changes no count of a frequent phrase.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.bits import bit_table, may_hold
from shoplake.llm.storage import written
from shoplake.llm.words import Words, byte_set, gather, mix, text_blocks

#: Bytes that end a piece of text; no phrase crosses them.
PIECE_ENDS = byte_set(b".,;:!?\x0A\x0B\x0C\x0D")
_WORD_BYTES = ~(PIECE_ENDS | byte_set(b" \t"))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TOGETHER = 8  # blocks whose runs are counted at once


class _Runs:
    """The words of a block of texts, and which runs of two and three words a frequent phrase may hold."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        self.data = np.frombuffer(data.tobytes().lower(), dtype=np.uint8)  # changes ASCII letters alone
        self.words = Words(self.data, offsets, word_bytes=_WORD_BYTES)
        self.hash, start = self.words.hash, self.words.start
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.words.bounds))
        piece = np.searchsorted(np.flatnonzero(PIECE_ENDS[self.data]), start)
        self.joined = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.seed = seeds[self.text]

    def of_size(self, size: int, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the run from each word on, and whether one piece holds it and no table of shorter runs rules it out."""
        runs, good = self.hash ^ self.seed, np.ones(len(self.hash), dtype=bool)
        for k in range(2, size + 1):
            runs, good = mix(runs[:-1] * _BASE + self.hash[k - 1:]), good[:-1] & good[1:] & self.joined[k - 2:]
            if k <= len(tables) + 1:
                good[good] = may_hold(tables[k - 2], runs[good])
        return runs, good


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, _Runs]]:
    for batch in batches:
        seeds = batch.column("seed").to_numpy().view(np.uint64)
        for row, data, offsets in text_blocks(batch.column("text")):
            n = len(offsets) - 1
            yield batch.column("lang").slice(row, n), _Runs(data, offsets, seeds[row:row + n])


def _counted(size: int, tables: list[np.ndarray]):
    """Runs of ``size`` words whose shorter runs may be frequent, with how often several blocks hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block.of_size(size, tables) for _, block in _blocks(batches))
        while found := [runs[good] for runs, good in itertools.islice(blocks, _TOGETHER)]:
            runs, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n)], names=["run", "n"])

    return run


def _strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(size)).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(gather(data, start, size))))


def _windows(order: int, tables: list[np.ndarray]):
    """Count the distinct windows of every block of texts; words past a window's end are empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, block in _blocks(batches):
            n = len(block.hash)
            if not n:
                continue
            linked = np.zeros((len(tables), n + order), dtype=bool)  # by the first word of two, of three
            for k in range(len(tables)):
                good = block.of_size(k + 2, tables)[1]
                linked[k, :len(good)] = good
            size, within, key = np.ones(n, np.int64), np.ones(n, dtype=bool), mix(block.hash ^ block.seed)
            for j in range(1, order):
                for k in range(min(j, len(tables))):  # the runs that end with this word
                    within &= linked[k, j - 1 - k:j - 1 - k + n]
                size += within
                key *= _BASE
                key[:n - j][within[:n - j]] += block.hash[j:][within[:n - j]]
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            start = np.append(block.words.start, np.zeros(order, np.int64))
            length = np.append(block.words.end, np.zeros(order, np.int64)) - start
            columns = [_strings(block.data, start[first + j], np.where(size[first] > j, length[first + j], 0)) for j in range(order)]
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(block.text[first])), *columns, pa.array(count)],
                                             names=["lang", *(f"w{j}" for j in range(order)), "n"])

    return run


def count_phrases(docs: DataFrame, order: int, least: int) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of every phrase of up to ``order`` words that occurs ``least`` times in its language.

    The row of size 0 of a language counts all its words.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    tables = []
    for size in range(2, min(order, 3) + 1):
        # the tasks have added up what they could, so the rows go to their groups without another try
        runs = texts.mapInArrow(_counted(size, tables), "run long, n long").repartition("run").groupBy("run").agg(F.sum("n").alias("n"))
        tables = [*tables, bit_table(runs.where(F.col("n") >= least), "run")]
    names = [f"w{j}" for j in range(order)]
    windows = texts.mapInArrow(_windows(order, tables),
                               f"lang string, {', '.join(f'{w} string' for w in names)}, n long")
    # a bit of the grouping id is set for every column that a row sums over
    size = (F.lit(order) - F.bit_count(F.grouping_id())).cast("int")
    sums = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), size.alias("size"))
    last = F.element_at(F.array(F.lit("-"), *names), F.col("size") + 1)  # empty where padding ends the prefix
    # the first condition concerns groups, not sums, so Spark applies it before the shuffle
    return sums.where((F.col("size") >= 0) & (last != "")).where((F.col("size") == 0) | (F.col("n") >= least)).select(
        "lang", "size", F.concat_ws(" ", *names).alias("phrase"), "n")


def mine_collocations(docs: DataFrame, order: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language by how much oftener they occur than their parts would meet by chance.

    A phrase of 2 to ``order`` words that occurs at least ``least`` times is cut in two at every word; the
    cut with the lowest score 1000 * a * n / (l * r) counts (a, l, r: occurrences of the phrase and
    its parts, n: words of the language). Phrases that only ever occur inside one longer phrase are left
    out. Documents without a language form the language ``und``; null texts have no words;
    repeated rows count as often as they stand; an empty table gives no rows.
    """
    counts = written(count_phrases(docs, order, least))
    phrases = counts.where("size >= 2").withColumnRenamed("n", "a")
    part = lambda name: counts.where("size >= 1").select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = (phrases.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumns({"l_part": F.expr("substring_index(phrase, ' ', k)"), "r_part": F.expr("substring_index(phrase, ' ', k - size)")})
            .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
            .join(counts.where("size = 0").select("lang", "n"), "lang"))
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "anlr"}  # products may pass 64 bits
    score = F.expr(f"cast((1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']}) as long)")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # a phrase as frequent as one that holds it is as frequent as one with a single word more
    inside = phrases.where("size >= 3").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.join(inside, ["lang", "phrase", "a"], "left_anti").withColumn("rank", F.row_number().over(ranked).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
