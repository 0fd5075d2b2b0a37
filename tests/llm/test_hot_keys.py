import collections

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplake.llm import similar_texts
from shoplake.llm.components import connected
from shoplake.llm.hot_keys import join_spread
from shoplake.llm.storage import written


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_spread_join_equals_a_plain_one(spark, how):
    # one key holds a third of the rows; others are rare, null or unknown
    rows = written(spark.range(3000, numPartitions=7).select(
        "id", F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 50 + 1).alias("k")))
    keys = written(rows.where("k < 40").groupBy("k").agg(F.count(F.lit(1)).alias("n")).withColumn("name", F.concat(F.lit("k"), "k")))
    got = join_spread(rows, keys, ["k"], how, least=10).select("id", "k", "name")
    want = rows.join(keys, "k", how).select("id", "k", "name")
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, want.collect()))


def test_a_frequent_key_is_read_by_several_tasks(spark):
    rows = written(spark.range(4000, numPartitions=8).select("id", F.lit(1).alias("k")))
    keys = written(rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")))
    joined = join_spread(rows, keys.hint("merge"), ["k"], least=100)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # small partitions would be read together
    try:
        sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(merging)
    assert sum(r[1] for r in sizes) == 4000 and max(r[1] for r in sizes) < 4000


def test_texts_meet_in_blocks_of_any_size(spark, monkeypatch):
    # made up: a long shared part and tails of their own, each text near its neighbours alone
    base = [f"w{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join(base[i:i + 100])) for i in range(90)], "doc_id long, text string")
    whole = sorted(map(tuple, similar_texts.group_similar(docs, partners=1).collect()))
    monkeypatch.setattr(similar_texts, "BLOCK", 7)
    assert sorted(map(tuple, similar_texts.group_similar(docs, partners=1).collect())) == whole
    assert {r[2] for r in whole} == {0}


def test_a_crowd_that_quotes_one_line_is_taken_apart(spark, monkeypatch):
    # made up: all texts quote one line, and only the last two are near copies
    line = " ".join(f"line{i}" for i in range(12))
    own = [" ".join(f"t{i}w{j}" for j in range(40)) for i in range(9)]
    rows = [f"{line} {t}" for t in [*own, own[-1] + " more"]]
    texts = written(spark.createDataFrame([(t,) for t in rows], "text string").mapInArrow(similar_texts._packed, "set_id long, packed binary"))
    members = written(texts.select("set_id", F.col("set_id").alias("component"), F.lit(True).alias("asks"), F.lit(0).cast("long").alias("cluster")))
    assert similar_texts._thinned(members, texts, 75).count() == 10
    monkeypatch.setattr(similar_texts, "CROWD", 5)
    assert similar_texts._thinned(members, texts, 75).count() == 2


def test_crowds_keep_every_link(spark, monkeypatch):
    # made up: texts that are each near their neighbours alone, in two chains that quote one another
    chains = [[f"{c}{i}" for i in range(160)] for c in "ab"]
    rows = [" ".join(chains[i % 2][i // 2:i // 2 + 100] + chains[1 - i % 2][:10]) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    monkeypatch.setattr(similar_texts, "CROWD", 5)
    assert {(r.doc_id, r.component_id) for r in similar_texts.group_similar(docs, partners=1).collect()} == {(i, i % 2) for i in range(80)}


def test_small_groups_that_quote_a_line_are_taken_apart_too(spark, monkeypatch):
    # made up: six texts quote each of four lines, and only the last two of all are near copies
    own = [" ".join(f"t{i}w{j}" for j in range(40)) for i in range(23)]
    rows = [" ".join(f"line{i // 6}n{j}" for j in range(12)) + " " + t for i, t in enumerate([*own, own[-1] + " more"])]
    packed = next(similar_texts._packed(iter([pa.record_batch({"text": rows})]))).to_pylist()
    texts = written(spark.createDataFrame([(p["set_id"], p["packed"]) for p in packed], "set_id long, packed binary"))
    members = written(spark.createDataFrame([(p["set_id"], p["set_id"], True, i // 6) for i, p in enumerate(packed)],
                                            "set_id long, component long, asks boolean, cluster long"))
    monkeypatch.setattr(similar_texts, "CROWD", 8)
    assert similar_texts._thinned(members, texts, 75).select("set_id").distinct().count() == 2


def test_components_reach_the_ends_of_long_paths(spark):
    links = [(i, i + 1) for i in range(0, 60) if i != 30] + [(70, 65), (65, 70), (80, 80)]
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [*((i, 0) for i in range(31)), *((i, 31) for i in range(31, 61)), (65, 65), (70, 65)]
