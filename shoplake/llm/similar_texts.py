"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Two sets can only reach the threshold if they share a token among the first few
of every global token order (the prefix filter). Candidates pass it under
several orders before they are compared:

* Rare first, within a range of token hashes. Most texts hold more tokens that
  nobody shares than a similar text could lack, so they have no partner and
  leave after one count of that range. Frequent tokens, as in passages that
  many texts quote, come last and bring no candidates.
* Two orders by hash alone, tested on the candidates' own tokens.

Texts with equal sets are one node. Large groups of near copies are not
compared pair by pair: each text is first compared with the partners it shares
most with. Texts that are still apart from others they share prefix tokens with
then meet all of those, in blocks of bounded size. Many of them are unrelated and
only quote the same few lines, so their whole sets are ordered first: tokens of one
component alone come before those of several, and only texts that may still be
linked across components stay together. Every such text is ordered once, however
many others it shares a line with.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.llm.components import connected
from shoplake.llm.hot_keys import join_spread
from shoplake.llm.storage import written
from shoplake.llm.words import Words, gather, mix, text_blocks

SHINGLE = 5
PERCENT = 75
#: Token hashes fall into three ranges, ordered one after the other; the first two hold 3/8 of the tokens each.
_RANGE = 3 * 2**61
_LOWEST = -(2**63)
#: Texts that are held at once when groups are compared.
BLOCK = 2048
#: So few texts, in all, may meet each other without a second look at their tokens.
CROWD = 256


def _set_id(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63


def may_lack(n: int, percent: int = PERCENT) -> int:
    """How many of its tokens a set of ``n`` may not share with a similar one."""
    return n - -(-percent * n // 100)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), _set_id(s)) for _, data, offsets in text_blocks(batch.column(1))
                for s in Words(data, offsets, lower=True).shingle_sets(SHINGLE)]
        sizes, ids = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                                         names=["doc_id", "n_shingles", "set_id"])


def _first_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(token, set) of the first range of hashes."""
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            sets = [s for s in Words(data, offsets, lower=True).shingle_sets(SHINGLE)]
            first = [s[:np.searchsorted(s, np.uint64(_RANGE))] for s in sets]
            sizes = np.array([len(f) for f in first])
            ids = np.array([_set_id(s) for s in sets], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(first).view(np.int64)), pa.array(np.repeat(ids, sizes))],
                                             names=["token", "set_id"])


def _prefix_ranges(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(set, size, range, token) of as many ranges as a set's prefix may reach into."""
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for set_id, packed in zip(*(c.to_pylist() for c in batch.columns)):
                s = _tokens(packed, unpacker)
                ranges = (s // np.uint64(_RANGE)).astype(np.int32)
                last = ranges[min(may_lack(len(s), percent), len(s) - 1)]
                taken = int(np.searchsorted(ranges, last, side="right"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(taken, set_id)), pa.array(np.full(taken, len(s))), pa.array(ranges[:taken]),
                     pa.array(s[:taken].view(np.int64))], names=["set_id", "n", "range", "token"])
    return run


def _all_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set, component, size, token) of whole sets."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for set_id, component, packed in zip(*(c.to_pylist() for c in batch.columns)):
            s = _tokens(packed, unpacker)
            yield pa.RecordBatch.from_arrays([*(pa.array(np.full(len(s), v)) for v in (set_id, component, len(s))), pa.array(s.view(np.int64))],
                                             names=["set_id", "component", "n", "token"])


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two token sets (ascending) are at least ``percent`` similar; other orders are tried first."""
    for salt in (0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7):
        x, y = (np.sort(mix(s ^ np.uint64(salt)))[:may_lack(len(s), percent) + 1] for s in (a, b))
        if not len(np.intersect1d(x, y, assume_unique=True)):
            return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _tokens(packed: bytes, unpacker) -> np.ndarray:
    data = np.frombuffer(unpacker.decompress(packed), dtype=np.uint8)
    return next(Words(data, np.array([0, len(data)]), lower=True).shingle_sets(SHINGLE))


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links among candidate pairs, which come ordered by ``a``."""
        unpacker, last, own = zstandard.ZstdDecompressor(), None, None
        for batch in batches:
            found = []
            for a, b, text_a, text_b in zip(*(c.to_pylist() for c in batch.columns)):
                if a != last:
                    last, own = a, _tokens(text_a, unpacker)
                if similar(own, _tokens(text_b, unpacker), percent):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])
    return run


def _compare_blocks(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links from texts to a block of others, one for each component they reach.

        Rows come ordered: a block's own texts first, then those to compare with it.
        """
        unpacker, here, sets, index = zstandard.ZstdDecompressor(), None, [], None
        for batch in batches:
            found = []
            for cluster, block, part, asks, set_id, component, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if (cluster, block, part) != here:
                    here, sets, index = (cluster, block, part), [], None
                tokens = _tokens(packed, unpacker)
                if not asks:
                    sets.append((set_id, component, tokens))
                    continue
                if index is None:
                    sizes = np.array([len(t) for _, _, t in sets])
                    every = np.concatenate([t for _, _, t in sets])
                    order = np.argsort(every, kind="stable")
                    index = every[order], np.repeat(np.arange(len(sets)), sizes)[order], sizes
                known, owner, sizes = index
                first, last = (np.searchsorted(known, tokens, side=side) for side in ("left", "right"))
                both = np.bincount(gather(owner, first, last - first), minlength=len(sets))
                reached = {sets[i][1]: sets[i][0] for i in np.flatnonzero(
                    100 * both >= percent * (sizes + len(tokens) - both)).tolist()}
                found.extend((set_id, other) for c, other in reached.items() if c != component)
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])
    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text in compressed form, with the id of its set."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(0)):
            ids = [_set_id(s) for s in Words(data, offsets, lower=True).shingle_sets(SHINGLE)]
            texts = batch.column(0).slice(first, len(ids)).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()),
                                              pa.array([packer.compress(t.encode()) for t in texts], pa.binary())],
                                             names=["set_id", "packed"])


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    left = texts.select(F.col("set_id").alias("a"), F.col("packed").alias("text_a"))
    right = texts.select(F.col("set_id").alias("b"), F.col("packed").alias("text_b"))
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
            .sortWithinPartitions("a").mapInArrow(_compare(percent), "a long, b long"))


def _prefix(tokens: DataFrame, counts: DataFrame, order: list[str], percent: int) -> DataFrame:
    """The first tokens of every set in the given order; similar sets share one of them."""
    return (tokens.join(counts, "token").withColumn("place", F.row_number().over(Window.partitionBy("set_id").orderBy(*order)))
            .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1))


def _shares(placed: DataFrame) -> DataFrame:
    """Texts that share a prefix token with another component, each with a text of the largest one under that token."""
    shares = placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size"), F.min("set_id").alias("one"))
    largest = (shares.groupBy("token").agg(F.max(F.struct("size", "component", "one")).alias("l"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").select("token", F.col("l.component").alias("largest"), F.col("l.one").alias("pivot")))
    # the largest component under a token needs no look within itself: only the others ask
    return written(placed.join(largest, "token").groupBy("set_id", "component", "pivot")
                   .agg(F.max(F.col("component") != F.col("largest")).alias("asks")))


def _thinned(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``members`` that still share a prefix token with another component in an order of all their tokens; few stay as they are."""
    still_open = written(members.select("set_id", "component").distinct())
    if still_open.count() <= CROWD:
        return members
    tokens = written(still_open.join(texts.select("set_id", "packed"), "set_id")
                     .mapInArrow(_all_tokens, "set_id long, component long, n long, token long"))
    several = (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("token", "texts"))
    # counted from the end of the order, so tokens of one component alone, which come first, need no place
    from_end = Window.partitionBy("set_id").orderBy(F.desc("texts"), F.desc("token"))
    placed = (tokens.join(several, "token").withColumn("place", F.row_number().over(from_end))
              .where(F.col("place") >= F.ceil(F.col("n") * percent / 100)))
    return _shares(written(placed.select("token", "set_id", "component")))


def _clusters(shares: DataFrame) -> DataFrame:
    """Every text of ``shares`` once, with the cluster that shared tokens connect."""
    clusters = connected(shares.select(F.col("set_id").alias("a"), F.col("pivot").alias("b")))
    return written(shares.groupBy("set_id", "component").agg(F.max("asks").alias("asks"))
                   .join(clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")), "set_id"))


def _open_links(placed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a prefix token and are in different components so far."""
    members = _clusters(_thinned(_shares(placed), texts, percent))
    # every block meets every part of the texts that ask, each pair in a task of its own
    blocks = written(members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
        F.greatest(F.ceil(F.count_if("asks") / BLOCK), F.lit(1)).cast("int").alias("parts")))
    held = join_spread(members, blocks, ["cluster"]).join(texts.select("set_id", "packed"), "set_id")

    def one_of(n: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")

    def all_of(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    place = ["cluster", "block", "part"]
    columns = [*place, "asks", "set_id", "component", "packed"]
    own = held.withColumn("block", one_of("blocks")).withColumn("part", all_of("parts")).withColumn("asks", F.lit(False))
    asking = held.where("asks").withColumn("part", one_of("parts")).withColumn("block", all_of("blocks"))
    return written(own.select(*columns).unionByName(asking.select(*columns)).repartition(*place)
                   .sortWithinPartitions(*place, "asks").mapInArrow(_compare_blocks(percent), "a long, b long"))


def _labelled(docs: DataFrame, percent: int, partners: int) -> DataFrame:
    """Every row's id, set size, set and component (of sets)."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sets = written(rows.mapInArrow(_sets, "doc_id long, n_shingles long, set_id long"))

    # a set with more tokens of its own than a similar one may lack has no partner
    lone = (rows.select("text").mapInArrow(_first_range, "token long, set_id long").groupBy("token")
            .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"), F.count(F.lit(1)).alias("n"))
            .where("n = 1").groupBy("set_id").agg(F.count(F.lit(1)).alias("lone")))
    most = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    left = (sets.where("n_shingles > 0").join(lone, "set_id", "left").where(F.coalesce("lone", F.lit(0)) <= most)
            .select(F.coalesce("doc_id", F.lit(_LOWEST)).alias("id")).distinct())
    texts = written(rows.withColumn("id", F.coalesce("doc_id", F.lit(_LOWEST))).join(left, "id", "left_semi").select("text")
                    .mapInArrow(_packed, "set_id long, packed binary").dropDuplicates(["set_id"]))

    tokens = written(texts.select("set_id", "packed").mapInArrow(_prefix_ranges(percent), "set_id long, n long, range int, token long"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts"))
    prefix = written(_prefix(tokens, counts, ["range", "texts", "token"], percent).where("texts > 1").select("token", "set_id", "n"))

    near_size = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    # each token offers a partner of its own, so one odd text cannot keep a group apart
    chance = F.xxhash64("token", "set_id").alias("chance")
    pivots = prefix.groupBy("token").agg(F.min(F.struct(chance, "set_id", "n")).alias("p")).select(
        "token", F.col("p.set_id").alias("b"), F.col("p.n").alias("m"))
    best = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
    pairs = (prefix.withColumnRenamed("set_id", "a").join(pivots, "token").where((F.col("a") != F.col("b")) & near_size)
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= partners))
    links = written(_links(pairs, texts, percent))

    groups = connected(links)
    placed = written(prefix.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                     .withColumn("component", F.coalesce("component", "set_id")))
    links = links.unionByName(_open_links(placed, texts, percent))
    groups = connected(links)

    return written(sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                   .withColumn("component", F.coalesce("component", "set_id")))


def group_similar(docs: DataFrame, percent: int = PERCENT, partners: int = 3) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    A component is what links of at least ``percent`` similarity reach; its id
    is its smallest ``doc_id``. Null texts and texts without words have an empty
    set and stand alone, with their own id. Repeated rows are copies of one
    another. Rows with a null id take part; a component of such rows alone has a null id.
    """
    labelled = _labelled(docs, percent, partners)
    smallest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, percent: int = PERCENT, partners: int = 3) -> DataFrame:
    """``docs`` with one row of every component, that of the smallest id, and all rows without words."""
    chosen = (_labelled(docs, percent, partners).where("n_shingles > 0")
              .groupBy("component").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(_LOWEST)).alias("id"), "set_id")).alias("one"))
              .select("one.*"))
    # the row stays in one column, so its names cannot clash with others
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST)).alias("id"))
    at = docs.columns.index("text")

    def add_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_set_id(s) if len(s) else None for _, data, offsets in text_blocks(batch.column(0).field(at))
                   for s in Words(data, offsets, lower=True).shingle_sets(SHINGLE)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.int64())], names=["row", "id", "set_id"])

    rows = rows.mapInArrow(add_set, StructType([*rows.schema, StructField("set_id", LongType())]))
    kept = rows.join(chosen, ["id", "set_id"]).dropDuplicates(["id", "set_id"])
    return kept.select("row.*").unionByName(rows.where("set_id IS NULL").select("row.*"))
