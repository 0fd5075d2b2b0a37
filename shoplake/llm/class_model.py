"""Class-based bigram language model with Brown classes found by exchange clustering.

A text's probability is the product, over its tokens, of the transition between
the classes of two neighbours and the emission of the word by its class.
Clustering starts from a table of fixed size, where frequent words stand for
themselves and all others for their last letters. Then every word of the corpus
is exchanged on its own: texts are read in chunks, each chunk sends how often its
words stand beside each class, and the sums over all chunks decide a word's class,
which comes back to the chunks with its count. Only the table of class pairs is held in one place.

Words never seen in training are one more class. How often it follows another
is learned from words seen once, which count half as known and half as unknown.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import written
from shoplake.llm.words import Words, text_blocks

#: Items that clustering starts from: frequent words, endings (by hash), and the end of a text.
HEAD, ENDINGS = 512, 511
ITEMS = HEAD + ENDINGS + 1
END = ITEMS - 1
CLASSES = 32
#: How often every word may change its class after the start.
SWEEPS = 2
_CHUNK = "chunk binary, shard int, learn binary, keys binary, sizes binary, packed binary"
_CHUNK_BYTES = 1 << 21


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 3)


def _unpack(packed: bytes, dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype=dtype)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.binary(), pa.int32(), *[pa.binary()] * 4)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["chunk", "shard", "learn", "keys", "sizes", "packed"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(content hash, keys, learn flags, bytes, offsets) of every chunk; rows are (key, learn, text)."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(2), _CHUNK_BYTES):
            n = len(offsets) - 1
            learn = batch.column(1).slice(first, n).to_numpy(zero_copy_only=False).astype(bool)
            content = xxhash.xxh3_128(data.tobytes())
            content.update(offsets.tobytes() + learn.tobytes())
            yield content.digest(), batch.column(0).slice(first, n), learn, data, offsets


def _distinct(words: Words, shards: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Distinct hashes by shard, the place of every word among them, and each shard's bounds."""
    hashes, which = np.unique(words.hash, return_inverse=True)
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return hashes[order], place[which], np.searchsorted(shard[order], np.arange(shards + 1)).tolist()


def items_of(words: Words, data: np.ndarray, head: np.ndarray) -> np.ndarray:
    """The clustered item of every word: itself if it is in ``head`` (ascending hashes), else its last two bytes."""
    last = data[words.end - 1].astype(np.int64) * 257 + np.where(words.end - words.start > 1, data[words.end - 2], 0)
    items = HEAD + last * 7919 % ENDINGS
    if len(head):
        at = np.minimum(np.searchsorted(head, words.hash), len(head) - 1)
        items = np.where(head[at] == words.hash, at, items)
    return items


def with_ends(values: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """A value for every token, an ``end`` after each text, and the new bounds."""
    return np.insert(values, bounds[1:], end), bounds + np.arange(len(bounds))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """Class of every item: each moves to the class that raises the likelihood most, until none does.

    ``pairs[a, b]`` counts how often b follows a. Items start in classes by
    frequency. The part of the log-likelihood that depends on classes is
    sum n log n over class pairs, less sum n log n over the classes on either side.
    """
    pairs = pairs.astype(np.float64)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    label = np.empty(len(pairs), dtype=np.int64)
    label[order] = np.arange(len(pairs)) % classes

    def f(x):
        return x * np.log(np.maximum(x, 1e-300))

    member = np.eye(classes)[label]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for item in order:
            after = np.bincount(label, weights=pairs[item], minlength=classes)
            before = np.bincount(label, weights=pairs[:, item], minlength=classes)
            own, both = label[item], pairs[item, item]
            after[own] -= both
            before[own] -= both
            if after.sum() + before.sum() + both == 0:
                continue
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= both
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            # gain of joining each class, with the item's own pairs on the diagonal
            gain = (f(table + after) - f(table)).sum(axis=1) + (f(table + before[:, None]) - f(table)).sum(axis=0)
            corner = np.diag(table)
            gain += f(corner + after + before + both) - f(corner + after) - f(corner + before) + f(corner)
            gain -= f(rows + after.sum() + both) - f(rows) + f(columns + before.sum() + both) - f(columns)
            best = int(np.argmax(gain)) if gain.max() > gain[own] + 1e-9 else own
            moved += best != own
            label[item] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += both
        if not moved:
            break
    return label


def neighbours(place: np.ndarray, bounds: np.ndarray, label: np.ndarray, teaches: np.ndarray,
               end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each word of a chunk stands before and after each class, and the counts of class pairs.

    The first two arrays are sparse: ``word * 2 * CLASSES + class`` for the class
    that follows, plus ``CLASSES`` for the class before, ascending, and the counts.
    """
    classes, ends = with_ends(label[place].astype(np.int64), bounds, end)
    before, after = np.concatenate([[end], classes[:-1]]), np.concatenate([classes[1:], [end]])
    learned = np.repeat(teaches, np.diff(ends))
    table = np.bincount((before * CLASSES + classes)[learned], minlength=CLASSES * CLASSES)
    learned[ends[1:] - 1] = False
    own = place[np.repeat(teaches, np.diff(bounds))] * 2 * CLASSES
    codes, counts = np.unique(np.concatenate([own + after[learned], own + CLASSES + before[learned]]), return_counts=True)
    return codes, counts, table


def reassigned(codes: np.ndarray, counts: np.ndarray, label: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that suits every word best while all others stay; ``codes`` and ``counts`` as in ``neighbours``."""
    def gain(x, n):
        return (x + n) * np.log(np.maximum(x + n, 1)) - x * np.log(np.maximum(x, 1))

    label, table = label.copy(), table.astype(np.float64)
    sides = np.concatenate([table.T, table])  # row: a neighbour's code, column: the word's class
    word, side = np.divmod(codes, 2 * CLASSES)
    for first in range(0, len(label), 4096):
        a, b = np.searchsorted(word, [first, first + 4096])
        if a == b:
            continue
        words, starts = np.unique(word[a:b], return_index=True)
        n, own = counts[a:b, None].astype(np.float64), label[word[a:b], None].astype(np.int64)
        cells = sides[side[a:b]]
        np.put_along_axis(cells, own, np.maximum(np.take_along_axis(cells, own, 1) - n, 0), 1)
        gains = np.add.reduceat(gain(cells, n), starts, axis=0)
        total = np.add.reduceat(np.where(side[a:b, None] < CLASSES, n, 0), starts, axis=0)
        own = label[words, None].astype(np.int64)
        for sums in (table.sum(axis=0), table.sum(axis=1)):
            rest = np.repeat(sums[None], len(words), axis=0)
            np.put_along_axis(rest, own, np.maximum(np.take_along_axis(rest, own, 1) - total, 0), 1)
            gains -= gain(rest, total)
        better = gains.max(axis=1) > np.take_along_axis(gains, own, 1)[:, 0] + 1e-9
        label[words[better]] = gains.argmax(axis=1)[better]
    return label


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of count arrays of ``size`` that tasks send as (slice, packed) rows."""
    def add(group: pa.Table) -> pa.Table:
        total = sum(_unpack(packed, np.int64) for packed in group.column("packed").to_pylist())
        return pa.table({"slice": group.column("slice")[:1], "packed": pa.array([_pack(total)], pa.binary())})

    found = {r.slice: _unpack(bytes(r.packed), np.int64) for r in
             parts.groupBy("slice").applyInArrow(add, "slice int, packed binary").collect()}
    return np.concatenate([found[i] for i in sorted(found)]) if found else np.zeros(size, dtype=np.int64)


def _slices(total: np.ndarray, slices: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()),
                                       pa.array([_pack(p) for p in np.array_split(total, slices)], pa.binary())],
                                      names=["slice", "packed"])


def _log_transitions(counts: np.ndarray, weight: float = 50.0) -> np.ndarray:
    """log10 of class transitions, each row smoothed with the overall class shares."""
    share = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * len(counts))
    return np.log10((counts + weight * share) / (counts.sum(axis=1, keepdims=True) + weight))


def score_texts(docs: DataFrame, learn: str = "learn", key: str = "doc_id") -> DataFrame:
    """Log10 probability of every text under the model, beside a smoothed unigram's.

    ``docs`` has ``key``, ``text`` and the boolean ``learn``: whether a row's
    text teaches the model. Returns ``key``, ``learn``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``. Null and empty
    texts consist of their end alone. ``docs`` must be a stored table: it is read several times.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(learn, F.lit(True)).alias("learn"), "text")

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, teaches, data, offsets in _blocks(batches):
            words = Words(data, offsets, lower=True)
            hashes, place, cuts = _distinct(words, shards)
            counts = np.bincount(place, weights=np.repeat(teaches, np.diff(words.bounds)), minlength=len(hashes)).astype(np.uint32)
            sent = [(name, s, None, None, _pack(counts[a:b]), hashes[a:b].tobytes())
                    for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            if sent:
                yield _rows(sent)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The most frequent words and how many there are."""
        asked = [row for b in batches for row in zip(*(b.column(n).to_pylist() for n in ("chunk", "shard", "sizes", "packed")))]
        if not asked:
            return
        hashes = [np.frombuffer(p, dtype=np.uint64) for *_, p in asked]
        known, which = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.bincount(which, weights=np.concatenate([_unpack(s, np.uint32) for _, _, s, _ in asked])).astype(np.int64)
        top = np.argsort(-counts, kind="stable")[:HEAD]
        yield _rows([(None, int((counts > 0).sum()), None, None, counts[top].tobytes(), known[top].tobytes())])

    # one row of bounded size from each partition
    tops = rows.mapInArrow(send_words, _CHUNK).repartition(shards, "shard").mapInArrow(count_words, _CHUNK).collect()
    types = sum(r.shard for r in tops) + 1
    pool = sorted(((c, h) for r in tops for c, h in zip(np.frombuffer(bytes(r.sizes), np.int64).tolist(),
                                                        np.frombuffer(bytes(r.packed), np.uint64).tolist()) if c > 0), reverse=True)
    head = np.sort(np.array([h for _, h in pool[:HEAD]], dtype=np.uint64))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ITEMS * ITEMS, dtype=np.int64)
        for _, _, teaches, data, offsets in _blocks(batches):
            words = Words(data, offsets, lower=True)
            items, bounds = with_ends(items_of(words, data, head), words.bounds, END)
            before = np.concatenate([[END], items[:-1]])  # a text follows the end of another
            total += np.bincount((before * ITEMS + items)[np.repeat(teaches, np.diff(bounds))], minlength=len(total))
        yield _slices(total, 8)

    pairs = _summed(rows.mapInArrow(count_pairs, "slice int, packed binary"), ITEMS * ITEMS).reshape(ITEMS, ITEMS)
    start = exchange(pairs)
    tokens, texts_learned, end_class = int(pairs.sum()), int(pairs[:, END].sum()), int(start[END])

    def send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, keys, teaches, data, offsets in _blocks(batches):
            own = np.concatenate([keys.is_null().to_numpy(zero_copy_only=False), keys.fill_null(0).to_numpy()])
            yield _rows([(name, shards, teaches.tobytes(), _pack(own.astype(np.int64)), _pack(offsets), _pack(data))])

    def first_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, _, teaches, data, offsets in _blocks(batches):
            words = Words(data, offsets, lower=True)
            hashes, place, cuts = _distinct(words, shards)
            label = np.zeros(len(hashes), dtype=np.uint8)
            label[place] = start[items_of(words, data, head)]
            yield name, None, teaches, words.bounds, hashes, place, cuts, label, None

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Chunks with the classes and counts that came back for their words."""
        name, answers = None, {}
        for batch in batches:
            for own, shard, teaches, keys, sizes, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if own != name:
                    name, answers = own, {}
                if shard < shards:
                    answers[shard] = _unpack(packed, np.uint8), _unpack(sizes, np.uint32)
                    continue
                words = Words(_unpack(packed, np.uint8), _unpack(sizes, np.int64), lower=True)
                hashes, place, cuts = _distinct(words, shards)
                if any(len(answers.get(s, ((),))[0]) != b - a for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b):
                    raise RuntimeError("the texts changed between two reads; store them as a table first")
                label, counts = (np.concatenate([np.zeros(0, t), *(answers[s][i] for s in sorted(answers))])
                                 for i, t in enumerate((np.uint8, np.uint32)))
                yield name, keys, np.frombuffer(teaches, dtype=bool), words.bounds, hashes, place, cuts, label, counts

    def send_neighbours(chunks):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(CLASSES * CLASSES, dtype=np.int64)
            for name, _, teaches, bounds, hashes, place, cuts, label, _ in chunks(batches):
                codes, counts, table = neighbours(place, bounds, label, teaches, end_class)
                total += table
                at = np.searchsorted(codes, np.array(cuts) * 2 * CLASSES).tolist()
                sent = [(name, s, _pack(label[a:b]), _pack((codes[i:j] - a * 2 * CLASSES).astype(np.uint32)),
                         _pack(counts[i:j].astype(np.uint32)), hashes[a:b].tobytes())
                        for s, (a, b, i, j) in enumerate(zip(cuts, cuts[1:], at, at[1:])) if a < b]
                if sent:
                    yield _rows(sent)
            yield _rows([(None, 0, None, None, None, _pack(total))])
        return send

    def exchange_words(table: np.ndarray):
        def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Return to each chunk the new classes and the corpus counts of its words; then the tokens of each class."""
            asked = [row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))]
            if not asked:
                return
            hashes = [np.frombuffer(row[5], dtype=np.uint64) for row in asked]
            known = np.unique(np.concatenate(hashes))
            places = [np.searchsorted(known, own) for own in hashes]
            label = np.zeros(len(known), dtype=np.uint8)
            codes = []
            for row, place in zip(asked, places):
                label[place] = _unpack(row[2], np.uint8)
                own, side = np.divmod(_unpack(row[3], np.uint32).astype(np.int64), 2 * CLASSES)
                codes.append(place[own] * 2 * CLASSES + side)
            codes, which = np.unique(np.concatenate(codes), return_inverse=True)
            sums = np.bincount(which, weights=np.concatenate([_unpack(row[4], np.uint32) for row in asked]), minlength=len(codes))
            follows = codes % (2 * CLASSES) < CLASSES
            counts = np.bincount(codes[follows] // (2 * CLASSES), weights=sums[follows], minlength=len(known)).astype(np.uint32)
            label = reassigned(codes, sums, label, table)
            for row, place in zip(asked, places):
                yield _rows([(row[0], row[1], None, None, _pack(counts[place]), _pack(label[place]))])
            yield _rows([(None, 0, None, None, None, _pack(np.bincount(label, weights=counts, minlength=CLASSES).astype(np.int64)))])
        return decide

    def total_of(table: DataFrame, size: int) -> np.ndarray:
        """Sum of the short rows, one from each partition, that belong to no chunk."""
        return sum((_unpack(bytes(r.packed), np.int64) for r in table.where("chunk IS NULL").select("packed").collect()),
                   np.zeros(size, dtype=np.int64))

    def with_answers(answers: DataFrame) -> DataFrame:
        together = answers.where("chunk IS NOT NULL").unionByName(rows.mapInArrow(send_texts, _CHUNK))
        return together.repartition(shards, "chunk").sortWithinPartitions("chunk", "shard")

    answers, member = None, np.eye(CLASSES, dtype=np.int64)[start]
    for _ in range(SWEEPS):
        if answers is None:  # the pairs of classes follow from the items, so the chunks' words can go straight to their shards
            sent, table = rows.mapInArrow(send_neighbours(first_labels), _CHUNK), member.T @ pairs @ member
        else:
            sent = written(with_answers(answers).mapInArrow(send_neighbours(answered), _CHUNK))
            table = total_of(sent, CLASSES * CLASSES).reshape(CLASSES, CLASSES)
        answers = written(sent.where("chunk IS NOT NULL").repartition(shards, "shard").mapInArrow(exchange_words(table), _CHUNK))
    class_tokens = total_of(answers, CLASSES)
    class_tokens[end_class] += texts_learned

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: counts, unigram and emission scores, and the classes of its tokens (+128: seen once)."""
        for _, keys, teaches, word_bounds, _, place, _, label, counts in answered(batches):
            c, bounds = with_ends(counts[place].astype(np.int64), word_bounds, texts_learned)
            own, _ = with_ends(label[place].astype(np.int64), word_bounds, end_class)
            classes = np.where(c > 0, own, CLASSES)
            base = np.log10((c + 0.5) / (tokens + 0.5 * (types + 1)))
            emission = np.where(c > 0, np.log10(np.maximum(c, 1) / np.maximum(class_tokens[own], 1)), 0.0)
            sums = [np.add.reduceat(v, bounds[:-1]) if len(bounds) > 1 else v for v in (c > 0, base, emission)]
            raw = (classes + 128 * (c == 1)).astype(np.uint8).tobytes()
            nulls, values = _unpack(keys, np.int64).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, pa.int64(), mask=nulls > 0), pa.array(teaches),
                 pa.array(np.diff(bounds)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                 pa.array([raw[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary())],
                names=["key", "learn", "n_tokens", "n_known", "base_score", "emission", "classes"])

    read = written(with_answers(answers).mapInArrow(
        read_tokens, "key long, learn boolean, n_tokens long, n_known long, base_score double, emission double, classes binary"))
    width = CLASSES + 1

    def steps(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        before = np.concatenate([[end_class], classes[:-1]])
        before[starts] = end_class
        return before * width + classes

    def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = column.to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        return np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int64), ends - [len(t) for t in texts]

    def count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                raw, starts = flat(batch.column(0))
                for classes in (raw & 127, np.where(raw >= 128, CLASSES, raw)):
                    total += np.bincount(steps(classes, starts), minlength=len(total))
        yield _slices(total, 1)

    counted = _summed(read.where("learn").select("classes").mapInArrow(count_steps, "slice int, packed binary"), width * width)
    follow = _log_transitions(counted.reshape(width, width) / 2).ravel()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw, starts = flat(batch.column(6))
                sums = np.add.reduceat(follow[steps(raw & 127, starts)], starts) + batch.column(5).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:4], pa.array(np.full(batch.num_rows, tokens)), batch.column(4), pa.array(sums)],
                    names=[key, learn, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return read.mapInArrow(score, f"`{key}` long, `{learn}` boolean, n_tokens long, n_known long, train_tokens long, "
                                  "base_score double, score double")
