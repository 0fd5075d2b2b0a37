"""Warehouse versions, staging round trip and streaming ingest restarts."""

from pyspark.sql import functions as F

from shoplake.plans import ingest, marts, refresh
from shoplake.sources import feeds
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming import ingest as stream_ingest
from shoplake.streaming import stateful


def test_replace_and_append(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.replace(spark.createDataFrame([(1,)], "id int"), "bronze", "t")
    first = wh.location("bronze", "t")
    wh.replace(wh.read("bronze", "t").withColumn("id", F.col("id") + 1), "bronze", "t")
    assert wh.location("bronze", "t") != first
    assert [r.id for r in wh.read("bronze", "t").collect()] == [2]
    wh.append(spark.createDataFrame([(5,)], "id int"), "bronze", "t")
    assert sorted(r.id for r in spark.table("bronze.t").collect()) == [2, 5]


def test_staging_round_trip(spark, small, scratch_dir):
    lines = ingest.booking_lines(feeds.booking_feed(spark, small))
    path = refresh.stage(lines, scratch_dir, "transaction", "2024-01-01T00:00:00", "2024-01-02T00:00:00", "full")
    back = refresh.read_stage(spark, path)
    assert back.schema == lines.schema
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    refresh.stage(lines.limit(3), scratch_dir, "transaction", "2024-01-01T00:00:00", "2024-01-02T00:00:00", "full")
    assert refresh.read_stage(spark, path).count() == 3


def test_staged_append_rejects_bad_batch(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    good = spark.createDataFrame([("b1", "1")], "booking_id string, quantity string")
    bad = spark.createDataFrame([("b2", "x")], "booking_id string, quantity string")
    ddl = "booking_id string, quantity int"
    wh.replace(spark.createDataFrame([("b0", 1)], ddl), "bronze", "transaction")
    for i, batch in enumerate((good, bad)):
        # a staged batch is a committed version folder under its staging path
        batch.write.option("header", "true").csv(f"{scratch_dir}/stage{i}/v=0")
    table = refresh.append_staged(wh, f"{scratch_dir}/stage0", ddl=ddl)
    assert sorted(r.booking_id for r in table.collect()) == ["b0", "b1"]
    table = refresh.append_staged(wh, f"{scratch_dir}/stage1", ddl=ddl)
    assert sorted(r.booking_id for r in table.collect()) == ["b0", "b1"]


def _batch_decode(spark, topic):
    from shoplake.functions.clicks import decode_clicks
    return decode_clicks(spark.read.parquet(topic))


def test_stream_ingest_resume_and_replay(spark, small, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    msgs = feeds.click_messages(spark, small)
    topic = f"{scratch_dir}/topic"
    ordered = msgs.orderBy("timestamp")
    n = msgs.count()
    first = ordered.limit(n // 2)
    first.write.parquet(f"{topic}/publish=000000")
    stream_ingest.ingest_clicks(spark, topic, wh, mode="resume")
    msgs.exceptAll(first).write.parquet(f"{topic}/publish=000001")
    version = stream_ingest.ingest_clicks(spark, topic, wh, mode="resume")
    resumed = stream_ingest.click_table(spark, version)
    expected = _batch_decode(spark, topic)
    assert resumed.exceptAll(expected).count() == 0 and expected.exceptAll(resumed).count() == 0
    # a third run without new messages adds nothing
    again = stream_ingest.click_table(spark, stream_ingest.ingest_clicks(spark, topic, wh, mode="resume"))
    assert again.count() == resumed.count()
    replayed = stream_ingest.click_table(spark, stream_ingest.ingest_clicks(spark, topic, wh, mode="replay"))
    assert replayed.exceptAll(expected).count() == 0 and expected.exceptAll(replayed).count() == 0
    quarantined = stream_ingest.quarantine(spark, version)
    from shoplake.functions.clicks import malformed
    assert quarantined.count() == malformed(spark.read.parquet(topic)).count()


def test_stream_session_activity_equals_batch(spark, small):
    streamed = stateful.click_stream_session_activity(spark, small)
    from shoplake.functions.clicks import decode_clicks
    decoded = decode_clicks(feeds.click_messages(spark, small)).where("event_id is not null").dropDuplicates(["event_id"])
    batch = marts.session_summary_from(decoded)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    dedup = stateful.click_stream_dedup(spark, small)
    assert dedup.count() == decoded.count()


def _message(partition, offset, published, event_id, name):
    import datetime
    # a made-up click message for the test
    value = ('{"session_id": "s1", "event_name": "%s", "event_time": "2024-11-01 07:08:16.225163+0700", '
             '"event_id": "%s", "traffic_source": "WEB"}' % (name, event_id))
    return ("shop-clicks", partition, offset, datetime.datetime(2024, 11, 1, 0, 0, published), 0, None,
            bytearray(value.encode()))


def test_stream_dedup_keeps_earliest_copy_across_batches(spark, scratch_dir):
    from shoplake.schemas import TOPIC_MESSAGES
    topic = f"{scratch_dir}/topic"
    # first file: copy published at second 30; second file (a later micro-batch): copy published at second 10
    spark.createDataFrame([_message(0, 0, 30, "e1", "LATE_COPY"), _message(0, 1, 31, "e2", "CLICK")],
                          TOPIC_MESSAGES).coalesce(1).write.parquet(f"{topic}/publish=000000")
    spark.createDataFrame([_message(1, 0, 10, "e1", "EARLY_COPY")],
                          TOPIC_MESSAGES).coalesce(1).write.parquet(f"{topic}/publish=000001")
    path = stateful.dedup_clicks(spark, topic, max_files_per_trigger=1)
    rows = {r.event_id: r.event_name for r in stateful.dedup_table(spark, path).collect()}
    assert rows == {"e1": "EARLY_COPY", "e2": "CLICK"}


def test_stream_hourly_counts_equal_batch(spark, small):
    from shoplake.functions.clicks import decode_clicks
    from shoplake.functions.times import hour_start
    streamed = stateful.click_stream_hourly_counts(spark, small)
    d = decode_clicks(feeds.click_messages(spark, small)).where("event_time is not null and event_name is not null")
    batch = d.groupBy(hour_start(F.col("event_time")).alias("hour"), "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("session_id").alias("sessions"))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_staging_keeps_odd_text(spark, scratch_dir):
    # made-up rows for the test: empty text, null, quotes, a newline, edge whitespace
    rows = [("a", ""), ("b", None), ("c", ' x "q", y '), ("d", "line\nbreak"), ("e", "\ttab\t")]
    df = spark.createDataFrame(rows, "k string, v string")
    path = refresh.stage(df, scratch_dir, "t", "2024-01-01T00:00:00", "2024-01-02T00:00:00", "incremental")
    back = refresh.read_stage(spark, path, "k string, v string")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_silver_switches_as_one(spark, small, scratch_dir, monkeypatch):
    from shoplake.plans import star
    from shoplake.sources import warehouse
    wh = Warehouse(spark, scratch_dir)
    refresh.refresh(spark, small, warehouse=wh)
    before = wh.snapshot("silver")
    assert sorted(before) == ["dim_customer", "dim_payment", "dim_product", "dim_promotion", "dim_shipment", "fact_transaction"]
    seen, write = [], warehouse.Release.write

    def reading(release, df, table):
        stored = write(release, df, table)
        seen.append({t: wh.location("silver", t) for t in before})  # another reader, while the rebuild runs
        return stored

    monkeypatch.setattr(warehouse.Release, "write", reading)
    star.build_star(wh)
    after = wh.snapshot("silver")
    assert len(seen) == 6 and all(s == before for s in seen)
    assert {t: wh.location("silver", t) for t in before} == after and not set(after.values()) & set(before.values())
    assert spark.table("silver.fact_transaction").inputFiles()[0].startswith("file:") and after["fact_transaction"] in spark.table(
        "silver.fact_transaction").inputFiles()[0]


def test_stream_tables_are_read_like_others(spark, small, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    version = stream_ingest.ingest_clicks(spark, f"{small}/click_messages.parquet", wh)
    assert wh.read("stream", "click_activity").count() == stream_ingest.click_table(spark, version).count() > 0


def test_text_after_an_object_is_malformed(spark):
    from shoplake.functions.clicks import is_json_object
    # made up for the test: broken and whole messages
    bad = ['{"a":1}],[{"b":2}', '{"a":1},0],[{"b":2}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1', "[1]", "1", "", '{"a":1}]', None]
    good = ['{"a":1}', ' {"a":"x],[y"} ', '{"a":[1,2]}', "{}"]
    rows = spark.createDataFrame([(t, t in good) for t in bad + good], "t string, want boolean")
    assert rows.where(is_json_object(F.col("t")) != F.col("want")).collect() == []


def test_first_row_of_a_key_has_nulls_last(spark):
    from shoplake.operators.integrity import one_per_key
    rows = [(1, None, "a"), (1, "b", "z"), (1, "b", None), (2, None, None), (None, "a", "a"), (2, None, "é"), (2, None, "z")]
    assert sorted(map(tuple, one_per_key(spark.createDataFrame(rows, "k int, a string, b string"), "k").collect())) == [(1, "b", "z"), (2, None, "z")]


def _topic_folder(spark, small, folder):
    """A topic exported as a folder of several files, beside links to the other exports."""
    import os
    for name in ("product_feed", "shopper_feed", "booking_feed"):
        os.symlink(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    feeds.click_messages(spark, small).repartition(3).write.parquet(f"{folder}/click_messages.parquet")
    return folder


def test_dedup_reads_a_topic_of_several_files(spark, small, scratch_dir):
    one, several = (stateful.click_stream_dedup(spark, d) for d in (small, _topic_folder(spark, small, scratch_dir)))
    assert sorted(several.collect(), key=repr) == sorted(one.collect(), key=repr) != []


def test_session_activity_reads_a_topic_of_several_files(spark, small, scratch_dir):
    one, several = (stateful.click_stream_session_activity(spark, d) for d in (small, _topic_folder(spark, small, scratch_dir)))
    assert sorted(several.collect(), key=repr) == sorted(one.collect(), key=repr) != []


def test_analyst_sql_sees_a_topic_of_several_files(spark, small, scratch_dir):
    one, several = (refresh.warehouse_sql(spark, d).collect() for d in (small, _topic_folder(spark, small, scratch_dir)))
    assert sorted(several, key=repr) == sorted(one, key=repr) and any(r.sessions for r in several)
