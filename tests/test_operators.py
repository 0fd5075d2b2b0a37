"""Operators checked against brute-force versions and the load rules."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators.conform import conform, conformance_violations
from shoplake.operators.dense_ids import dense_ids
from shoplake.operators.incremental import above_mark, high_water_mark, new_keys
from shoplake.operators.integrity import key_violations, orphans


def _rows(seed, n):
    rnd = random.Random(seed)
    vals = [None, "a", "b", "A", "é", ""]
    return [(rnd.choice(vals), rnd.choice([None, 1, 2, -3]), rnd.choice([None, 0.5, -0.0, 2.25])) for _ in range(n)]


def test_dense_ids_match_global_row_number(spark):
    df = spark.createDataFrame(_rows(1, 400), "s string, i int, d double").distinct()
    keys = ["s", "i", "d"]
    expected = df.select(F.row_number().over(Window.orderBy(*[F.col(k).asc_nulls_last() for k in keys])).alias("id"), *keys)
    for parts in (None, 1, 3, 8):
        got = dense_ids(df.repartition(parts or 5), keys, "id", num_partitions=parts)
        assert sorted(got.collect(), key=lambda r: r.id) == sorted(expected.collect(), key=lambda r: r.id)
        ids = [r.id for r in got.collect()]
        assert sorted(ids) == list(range(1, df.count() + 1))


def test_integer_high_water_mark(spark):
    stored = spark.createDataFrame([(1,), (2,), (5,)], "id int")
    incoming = spark.createDataFrame([(3,), (5,), (6,), (None,)], "id int")
    assert high_water_mark(stored, "id").first().mark == 5
    assert [r.id for r in above_mark(incoming, stored, "id").collect()] == [6]
    empty = spark.createDataFrame([], "id int")
    assert [r.id for r in above_mark(spark.createDataFrame([(0,), (1,)], "id int"), empty, "id").collect()] == [1]


def test_uuid_high_water_mark(spark):
    stored = spark.createDataFrame([("8aaaaaaa-0000-0000-0000-000000000000",), (None,)], "booking_id string")
    incoming = spark.createDataFrame([("1bbbbbbb-0000-0000-0000-000000000000",), ("fccccccc-0000-0000-0000-000000000000",)],
                                     "booking_id string")
    got = [r.booking_id[0] for r in above_mark(incoming, stored, "booking_id").collect()]
    assert got == ["f"]
    assert sorted(r.booking_id[0] for r in new_keys(incoming, stored, "booking_id").collect()) == ["1", "f"]
    empty = spark.createDataFrame([], "booking_id string")
    assert high_water_mark(empty, "booking_id").first().mark == "00000000-0000-0000-0000-000000000000"


def test_new_keys_rerun_appends_nothing(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    incoming = spark.createDataFrame([("b", 2), ("c", 1), ("c", 2), (None, 3)], "k string, v int")
    first = new_keys(incoming, stored, "k")
    assert sorted(first.collect()) == [("c", 1), ("c", 2)]
    assert new_keys(incoming, stored.unionByName(first), "k").count() == 0


def test_key_violations_and_orphans(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (2, "z"), (3, "w"), (None, "q")], "id int, v string")
    got = sorted(((r.key_value, r.rows, r.distinct_rows) for r in key_violations(df, "id", "t").collect()), key=str)
    assert got == sorted([(None, 1, 1), (1, 2, 1), (2, 2, 2)], key=str)
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    child = spark.createDataFrame([(1, "a"), (9, "b"), (None, "c")], "id int, n string")
    assert [r.n for r in orphans(child, parent, "id", "id").collect()] == ["b"]


def test_conformance(spark):
    raw = spark.createDataFrame([("k1", "12", "2024-01-01 10:00:00", "x"), ("k2", "1.5", "bad", None),
                                 ("k3", None, None, "y")], "key string, n string, t string, s string")
    schema = spark.createDataFrame([], "key string, n int, t timestamp_ntz, s string").schema
    assert conform(raw, schema).where("key = 'k1'").first().n == 12
    bad = sorted((r.row_key, r.column_name) for r in conformance_violations(raw, schema, "key").collect())
    assert bad == [("k2", "n"), ("k2", "t")]
