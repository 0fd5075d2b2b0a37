"""Find and cut passages of at least a given length that stand more than once in a corpus.

A suffix array would order every position of the corpus by the text that
follows, and prefix doubling ranks positions by longer and longer prefixes
until a rank is unique or longer than the threshold. Most of that work is
spent on neighbouring positions that share one fate, so positions are ranked
in groups here:

* Every window of ``length`` bytes has one anchor, the smallest of its hashed
  8-byte grams. Equal windows have the same anchor at the same distance, so
  windows fall into groups by (anchor, distance band) that can be compared as a whole.
* A group is ranked by the text all of its windows share. A unique rank ends
  it: none of its windows is repeated.
* If a group shares its rank and all text its windows cover stands elsewhere
  too, all of them are repeated.
* Only groups on the edge of a repeated passage are left. They are cut into
  narrower bands, whose windows share more text, and ranked again by the pair
  of the old rank and the new, until a band is a single window: the whole length.

Ranks are fingerprints compared by Spark's shuffles, so groups of any size are
counted map-side first, and no row count grows with the square of a group.

Passages can be measured in words as well, as 50 short words fill far less than
400 bytes. The smallest five-word hash of every window of words is its
fingerprint: equal windows share it, so only windows whose fingerprint occurs
again are compared.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType)

from shoplake.llm.benchmark_overlap import windows as word_windows
from shoplake.llm.bits import bit_table, may_hold
from shoplake.llm.hot_keys import join_spread
from shoplake.llm.storage import written
from shoplake.llm.words import Words, mix, span_hashes, text_blocks

LENGTH = 400
GRAM = 8
#: Widths of the distance bands that are ranked before single windows.
BANDS = (128, 16)


def _text_key(text: bytes) -> bytes:
    return hashlib.blake2b(text, digest_size=16).digest()


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def windows(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and anchor of every window of ``length`` bytes that lies in one text."""
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(text)) + np.repeat(offsets[:-1] - (np.cumsum(sizes) - sizes), sizes)
    if not len(starts):
        return text, starts, starts
    grams = np.ndarray(len(data) - GRAM + 1, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    # hash above, position below: the smallest value is the leftmost smallest gram
    keys = mix(grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32) << np.uint64(32)
    keys |= np.arange(len(keys), dtype=np.uint64)
    return text, starts, (_smallest(keys, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)[starts]


def rank_groups(data: np.ndarray, text: np.ndarray, starts: np.ndarray, anchors: np.ndarray, width: int,
                length: int = LENGTH) -> dict[str, np.ndarray]:
    """Group neighbouring windows with one anchor and distance band of ``width``.

    Gives each group's text, first and last start and anchor, and the ranks of
    the text its windows share (``core``) and of all they hold (``cover``).
    """
    band = (anchors - starts) // width
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (band[1:] != band[:-1])
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(starts))[:len(opens)] - 1
    first, last, anchor = starts[opens], starts[closes], anchors[opens]
    latest = anchor - band[opens] * width
    core = span_hashes(data, latest, latest - width + 1 + length) + mix(band[opens].astype(np.uint64))
    cover = span_hashes(data, first, last + length) + mix((anchor - first).astype(np.uint64))
    return {"text": text[opens], "first": first, "last": last, "anchor": anchor,
            "core": core.view(np.int64), "cover": cover.view(np.int64)}


_GROUPS = "key binary, home int, parent long, first int, last int, anchor int, core long, cover long"


def _group_rows(keys: pa.Array, home: np.ndarray, parent: np.ndarray, base: np.ndarray, found: dict) -> pa.RecordBatch:
    """Groups with positions counted from the start of their text."""
    own = found["text"]
    positions = [pa.array((found[n] - base[own]).astype(np.int32)) for n in ("first", "last", "anchor")]
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(own)), pa.array(home[own].astype(np.int32)), pa.array(parent[own]), *positions,
         pa.array(found["core"]), pa.array(found["cover"])],
        names=["key", "home", "parent", "first", "last", "anchor", "core", "cover"])


def _group_texts(length: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0), 1 << 20):
                raw, n = data.tobytes(), len(offsets) - 1
                keys = pa.array([_text_key(raw[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())], pa.binary())
                none = np.zeros(n, dtype=np.int64)
                yield _group_rows(keys, none, none, offsets[:-1], rank_groups(data, *windows(data, offsets, length), width, length))
    return run


def _group_again(length: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut groups, given with the text they cover, into narrower bands."""
        for batch in batches:
            keys, home, parent, first, last, anchor, start = (batch.column(i) for i in range(7))
            home, parent, first, last, anchor, start = (c.to_numpy() for c in (home, parent, first, last, anchor, start))
            covers = batch.column(7).cast(pa.large_binary())
            _, at, data = covers.buffers()
            at = np.frombuffer(at, dtype=np.int64)[covers.offset:covers.offset + len(covers) + 1]
            data, at = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at[:-1] - at[0]
            base = at - start
            sizes = (last - first + 1).astype(np.int64)
            text = np.repeat(np.arange(len(sizes)), sizes)
            starts = np.arange(len(text)) + np.repeat(base + first - (np.cumsum(sizes) - sizes), sizes)
            yield _group_rows(keys, home, parent, base, rank_groups(data, text, starts, (base + anchor)[text], width, length))
    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts under their content keys."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).fill_null(b"").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([_text_key(t) for t in texts], pa.binary()),
             pa.array([packer.compress(t) for t in texts], pa.binary())], names=["row", "key", "packed"])


def _covered(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text that each group of a text covers."""
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for key, packed, groups in zip(*(c.to_pylist() for c in batch.columns)):
                text = unpacker.decompress(packed)
                columns = [[g[n] for g in groups] for n in ("parent", "first", "last", "anchor")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(groups), pa.binary()), pa.array(columns[0], pa.int64()),
                     *(pa.array(c, pa.int32()) for c in columns[1:]),
                     pa.array([text[a:b + length] for a, b in zip(columns[1], columns[2])], pa.binary())],
                    names=["key", "parent", "first", "last", "anchor", "cover"])
    return run


def _repeated(groups: DataFrame) -> DataFrame:
    """Ranks that more than one group has, and how many have them."""
    return written(groups.groupBy("parent", "core").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def _decide(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ranked groups into those repeated as a whole and those to rank again; the others are unique."""
    rank = ["parent", "core"]
    left = written(join_spread(groups, _repeated(groups), rank))
    covers = written(left.groupBy(*rank, "cover").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "home", "first", "last", "anchor")).alias("one")))
    twice = covers.where("n > 1").select(*rank, "cover", "n")
    whole = join_spread(left, twice, [*rank, "cover"]).select("key", "first", "last")
    # where some group has a cover of its own, one group stands for each cover
    edges = written(covers.groupBy(*rank).agg(F.count(F.lit(1)).alias("n"), F.min("n").alias("fewest"))
                    .where("fewest = 1").select(*rank, "n"))
    again = join_spread(covers.drop("n"), edges, rank).select(F.col("core").alias("parent"), "one.*")
    return whole.distinct(), again


def _one_copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first copy of every text in a partition."""
    seen = set()
    for batch in batches:
        new = [key not in seen and not seen.add(key) for key in batch.column(0).to_pylist()]
        yield batch.filter(pa.array(new, pa.bool_()))


def repeated_starts(texts: DataFrame, packed: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, first, last): ranges of starts of repeated windows, under the content key of their text.

    ``texts`` has the column ``text``; ``packed`` the same texts in compressed form, with their keys.
    """
    widest, middle = (max(1, length // 3 if w > length // 3 else w) for w in BANDS)
    whole, again = _decide(texts.mapInArrow(_group_texts(length, widest), _GROUPS))
    by_text = again.groupBy("key").agg(F.collect_set(F.struct("parent", "first", "last", "anchor")).alias("groups"))
    # equal texts have equal keys: any one of them will do
    copies = packed.select("key", "packed").mapInArrow(_one_copy, "key binary, packed binary")
    homes = written(copies.join(by_text, "key").dropDuplicates(["key"]).mapInArrow(
        _covered(length), "key binary, parent long, first int, last int, anchor int, cover binary"))
    narrow = homes.select("key", F.col("first").alias("home"), "parent", "first", "last", "anchor",
                          F.col("first").alias("start"), "cover")
    wholes, again = _decide(narrow.mapInArrow(_group_again(length, middle), _GROUPS))
    single = again.join(homes.select("key", F.col("first").alias("home"), F.col("first").alias("start"), "cover")
                        .dropDuplicates(["key", "home"]), ["key", "home"])
    ranked = written(single.select("key", "home", "parent", "first", "last", "anchor", "start", "cover")
                     .mapInArrow(_group_again(length, 1), _GROUPS))
    edge = join_spread(ranked, _repeated(ranked), ["parent", "core"]).select("key", "first", "last")
    return whole.unionByName(wholes).unionByName(edge)


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprint of every run of windows that share it; 2 in ``n`` if one of these windows occurs again nearby."""
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                first, whole, least = word_windows(Words(data, offsets), words)
                if not len(first):
                    continue
                new = np.ones(len(first), dtype=bool)
                new[1:] = (least[1:] != least[:-1]) | (first[1:] != first[:-1] + 1)
                runs = np.flatnonzero(new)
                _, at, n = np.unique(whole, return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(least[runs].view(np.int64)), pa.array(np.maximum.reduceat(np.minimum(n[at], 2), runs))],
                                                 names=["least", "n"])
    return run


def _met_windows(words: int, length: int, table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows whose fingerprint may occur again, as starts of ``length`` bytes that reach to the window's end."""
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                found = Words(data, offsets)
                first, whole, least = word_windows(found, words)
                met = may_hold(table, least)
                first, whole = first[met], whole[met]
                own, at = np.unique(np.searchsorted(found.bounds, first, side="right") - 1, return_inverse=True)
                keys = pa.array([_text_key(data[offsets[i]:offsets[i + 1]].tobytes()) for i in own.tolist()], pa.binary())
                start, end = found.start[first] - offsets[own][at], found.end[first + words - 1] - offsets[own][at]
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(at)), pa.array(start.astype(np.int32)), pa.array((end - length).astype(np.int32)),
                     pa.array(whole.view(np.int64))], names=["key", "first", "last", "whole"])
    return run


def repeated_words(texts: DataFrame, words: int, length: int = LENGTH) -> DataFrame:
    """(key, first, last), as :func:`repeated_starts` gives them, for passages of ``words`` words that stand more than once.

    White space between the words may differ.
    """
    again = texts.mapInArrow(_fingerprints(words), "least long, n long").groupBy("least").agg(F.sum("n").alias("n")).where("n > 1")
    met = written(texts.mapInArrow(_met_windows(words, length, bit_table(again, "least")), "key binary, first int, last int, whole long"))
    repeated = written(met.groupBy("whole").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    return join_spread(met, repeated, ["whole"]).select("key", "first", "last").distinct()


def cut_repeats(docs: DataFrame, length: int = LENGTH, columns: tuple[str, ...] = ("doc_id",),
                as_text: bool = False, words: int = None) -> DataFrame:
    """``columns``, ``kept`` (the bytes left), ``n_bytes`` of the input and ``spans`` removed, for every row.

    With ``as_text``, ``kept`` is a string: characters that were cut in two are left out.

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else goes, the first copy included. Null and short texts have nothing to
    remove. Equal texts, with equal ids or not, are copies of one another. With
    ``words``, so does every run of that many words that stands anywhere else too, however short.
    """
    rows = docs.select(F.struct(*columns).alias("row"), "text")
    row_type = rows.schema["row"].dataType
    packed = written(rows.mapInArrow(_packed, StructType([StructField("row", row_type), StructField("key", BinaryType()),
                                                          StructField("packed", BinaryType())])))
    starts = repeated_starts(docs.select("text"), packed, length)
    if words:
        starts = starts.unionByName(repeated_words(docs.select("text"), words, length))
    starts = starts.groupBy("key").agg(
        F.collect_list(F.struct("first", "last")).alias("starts"))
    starts = written(starts.join(packed.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed_text, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text, removed = unpacker.decompress(packed_text), []
                for first, last in sorted((s["first"], s["last"]) for s in starts or ()):
                    if removed and first <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], last + length)
                    else:
                        removed.append([first, last + length])
                edges = [0, *(x for span in removed for x in span), len(text)]
                rows.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(text),
                             [{"start": a, "end": b} for a, b in removed]))
            kept, sizes, spans = zip(*rows) if rows else ((), (), ())
            if as_text:
                kept = [k.decode(errors="ignore") for k in kept]
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string() if as_text else pa.binary()),
                                              pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span))],
                                             names=["row", "kept", "n_bytes", "spans"])

    span_type = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
    schema = StructType([StructField("row", row_type), StructField("kept", StringType() if as_text else BinaryType()),
                         StructField("n_bytes", LongType()), StructField("spans", span_type)])
    return join_spread(packed, starts, ["key"], "left").select("row", "packed", "starts").mapInArrow(cut, schema).select(
        "row.*", "kept", "n_bytes", "spans")
