"""Toxicity scores from confirmed toxic examples and unlabelled text.

Confirmed examples show what toxic text looks like, but nothing proves other
text clean. The classifier therefore learns from positives and unlabelled rows
with the non-negative risk estimator: the unlabelled risk minus the positives'
share of it, by class prior, stands in for the risk on clean text and is never let below zero.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import Words, byte_set, text_blocks

#: Letters, digits and all bytes of other scripts; punctuation separates terms.
_TERM_BYTES = byte_set([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
BITS = 20
_RANGES = 256


def term_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text the distinct terms, ASCII letters lower-cased, hashed to ``BITS`` bits."""
    for _, data, offsets in text_blocks(column):
        terms = Words(data, offsets, lower=True, word_bytes=_TERM_BYTES)
        slots = (terms.hash >> np.uint64(64 - BITS)).astype(np.int32)
        for first, last in zip(terms.bounds[:-1].tolist(), terms.bounds[1:].tolist()):
            yield np.unique(slots[first:last])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the task each term is, and in how many confirmed ones, by ranges of terms."""
    counts = np.zeros((2, 1 << BITS), dtype=np.int64)
    for batch in batches:
        for positive, terms in zip(batch.column(0).to_pylist(), term_sets(batch.column(1))):
            counts[0, terms] += 1
            if positive:
                counts[1, terms] += 1
    if counts.any():
        yield pa.RecordBatch.from_arrays([pa.array(range(_RANGES), pa.int32()), *(
            pa.array([part.tobytes() for part in np.split(c, _RANGES)]) for c in counts)], names=["range", "every", "found"])


def _telling_terms(texts: int, confirmed: int, least_rows: int, least_z: float):
    """Add up the counts of each range of terms and keep the terms that tell confirmed texts from others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, *counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + np.array([np.frombuffer(c, dtype=np.int64) for c in counts])
        for part, (every, found) in sums.items():
            share = (every - found + 1) / (texts - confirmed + 2)
            z = (found / confirmed - share) / np.sqrt(share * (1 - share) / confirmed)
            kept = np.flatnonzero((every >= least_rows) & (np.abs(z) >= least_z))
            yield pa.RecordBatch.from_arrays([pa.array((kept + part * len(every)).astype(np.int32))], names=["term"])

    return run


def _term_rows(kept: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.flatnonzero(np.isin(kept, t, assume_unique=True)).astype(np.int32).tobytes() for t in term_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.binary())], names=["positive", "terms"])

    return run


def risk_gradient(scores: np.ndarray, positive: np.ndarray, prior: float) -> np.ndarray:
    """Gradient of the non-negative risk by each row's score, under logistic loss."""
    p, u = positive, ~positive
    chance = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    as_clean = np.logaddexp(0, scores)
    grad = np.zeros_like(scores)
    clean_risk = as_clean[u].mean() - prior * as_clean[p].mean()
    if clean_risk >= 0:
        grad[p] = prior * (chance[p] - 1 - chance[p]) / p.sum()
        grad[u] = chance[u] / u.sum()
    else:  # overfitted: climb back until the clean risk is not negative
        grad[p] = prior * chance[p] / p.sum()
        grad[u] = -chance[u] / u.sum()
    return grad


def fit(terms: list[np.ndarray], positive: np.ndarray, size: int, prior: float, steps: int = 300, rate: float = 0.05,
        decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights of ``size`` terms, and the intercept, of a linear classifier (full-batch Adam)."""
    rows, column = np.repeat(np.arange(len(terms)), [len(t) for t in terms]), np.concatenate(terms)
    w = np.zeros(size + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights=w[column], minlength=len(terms)) + w[-1]
        by_row = risk_gradient(scores, positive, prior)
        grad = np.append(np.bincount(column, weights=by_row[rows], minlength=size) + decay * w[:-1], by_row.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad * grad
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1].astype(np.float32), float(w[-1])


def _by_hash(ids: DataFrame, share: float) -> DataFrame:
    """The rows whose id hashes into the first ``share`` of all hash values."""
    return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(share, 1.0) * (1 << 30))


def learn(docs: DataFrame, labels: DataFrame, usable: Column, max_positive: int = 10_000, max_unlabelled: int = 20_000,
          least_rows: int = 3, least_z: float = 5.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Terms, their weights, and the intercept of a classifier of toxic texts.

    ``usable`` says which ids may teach. Labels with a null id or value are left out; an id labelled twice
    counts as toxic if any of its labels says so. The class prior is the toxic share of the usable labels.

    All usable texts decide which terms get a weight: those in at least ``least_rows`` texts whose share among
    confirmed ones is ``least_z`` standard errors from their share in the others. The rest is noise that a few
    positives would fit. The weights are fitted on about ``max_positive`` confirmed and ``max_unlabelled``
    other texts, chosen by hash of their ids. Without confirmed texts every text gets the prior.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & usable)
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    labelled, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(max(toxic / max(labelled, 1), 1e-4), 0.9999)
    # the hash bounds both sides of the sample, so every task can hold their ids
    confirmed = _by_hash(known.where("toxic = 1").select("doc_id"), max_positive / max(toxic, 1)).withColumn("positive", F.lit(True))
    texts = docs.where(F.col("doc_id").isNotNull() & usable).select("doc_id", "text")
    marked = texts.join(F.broadcast(confirmed), "doc_id", "left").select("positive", "text", "doc_id")
    n, positives = marked.agg(F.count("*"), F.count("positive")).first()
    if not 0 < positives < n:
        return np.zeros(0, np.int32), np.zeros(0, np.float32), float(np.log(prior / (1 - prior)))
    chosen = (marked.select("positive", "text").mapInArrow(_count_terms, "range int, every binary, found binary").repartition("range")
              .mapInArrow(_telling_terms(n, positives, least_rows, least_z), "term int"))
    terms = np.sort(np.array([r.term for r in chosen.collect()], dtype=np.int32))
    others = _by_hash(marked, max_unlabelled / n).withColumn("positive", F.lit(False))
    sample = (marked.where("positive").unionByName(others).select("positive", "text")
              .mapInArrow(_term_rows(terms), "positive boolean, terms binary").collect())
    return terms, *fit([np.frombuffer(r.terms, dtype=np.int32) for r in sample], np.array([r.positive for r in sample], dtype=bool),
                       len(terms), prior)


def _scorer(model: tuple[np.ndarray, np.ndarray, float]):
    used, values, intercept = model

    def scores(column: pa.Array) -> np.ndarray:
        dense = np.zeros(1 << BITS, dtype=np.float32)
        dense[used] = values
        sums = np.array([dense[t].sum(dtype=np.float64) for t in term_sets(column)]) + intercept
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))

    return scores


def score_texts(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row.

    Only the text counts. Null and empty texts get the score of a text without terms.
    """
    scores, key_type = _scorer(model), docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1)), pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key_type}, score double")


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], toxic_from: float) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``toxic_from``, with all their columns."""
    scores, at = _scorer(model), docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(at)) < toxic_from))

    return docs.mapInArrow(select, docs.schema)
