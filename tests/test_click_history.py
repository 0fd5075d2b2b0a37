"""The click table from log and topic, and folded stream results (all rows are made up for the test)."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from shoplake.schemas import TOPIC_MESSAGES
from shoplake.sources.csv import CSV_OPTIONS
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming import history, stateful

LOG = [(f"s{i % 3}", "SEARCH", f"2024-10-01T00:00:{i:02d}.000005Z", f"e{i}", "NA" if i == 2 else "WEB",
        f"{{'search_keywords': 'red \"{i}\" shoe, None', 'quantity': 2.0}}") for i in range(9)]


def message(partition, offset, second, event, name="CLICK"):
    value = {"session_id": "s9", "event_name": name, "event_time": "2024-11-01 07:08:16.225163+0700", "event_id": event, "quantity": 3.0}
    text = json.dumps(value) if event != "broken" else '{"event_id": "x1"}],[{"b": 2}'
    return ("clicks", partition, offset, datetime.datetime(2024, 11, 1, 0, 0, second), 0, None, bytearray(text.encode()))


MESSAGES = [message(0, 0, 30, "m1", "LATER"), message(0, 1, 31, "m2"), message(1, 0, 10, "m1", "FIRST"), message(1, 1, 40, "e3", "TOPIC"),
            message(1, 2, 41, "broken"), message(2, 0, 10, "m1", "SAME_TIME"), message(2, 1, 5, None)]


@pytest.fixture(scope="module")
def sources(spark):
    root = f"{spark.conf.get('spark.sql.warehouse.dir')}/history-test"
    log = spark.createDataFrame(LOG + LOG[:2], "session_id string, event_name string, event_time string, event_id string, "
                                               "traffic_source string, event_metadata string")
    log.repartition(4).write.options(**{**CSV_OPTIONS, "quoteAll": "true", "nullValue": ""}).csv(f"{root}/log")
    spark.createDataFrame(MESSAGES, TOPIC_MESSAGES).repartition(3).write.parquet(f"{root}/topic")
    return f"{root}/log", f"{root}/topic"


def test_pieces_and_order_do_not_matter(spark, sources, scratch_dir):
    want = None
    for i, (pieces, order) in enumerate([(1, ("topic", "log")), (100, ("log", "topic"))]):
        wh = Warehouse(spark, f"{scratch_dir}/{i}")
        rows = sorted(history.update_history(spark, *sources, wh, pieces, sources=order).collect(), key=lambda r: r.event_id)
        assert want is None or rows == want
        want = rows
        assert [r.offset for r in spark.read.parquet(f"{history.history_table(spark, wh).path}/quarantine").collect()] == [2]
    assert sorted(history.update_history(spark, *sources, wh, 1).collect(), key=lambda r: r.event_id) == want
    by_id = {r.event_id: r for r in want}
    assert sorted(by_id) == sorted([f"e{i}" for i in range(9)] + ["m1", "m2"]) and len(want) == 11
    assert by_id["m1"].event_name == "FIRST" and by_id["e3"].event_name == "SEARCH"
    assert by_id["e4"].search_keywords == 'red "4" shoe, None' and by_id["e4"].quantity == 2 and by_id["e2"].traffic_source is None
    assert str(by_id["e4"].event_time) == "2024-10-01 07:00:04.000005" and str(by_id["m2"].event_time) == "2024-11-01 07:08:16.225163"


def test_hours_are_folded_batch_by_batch(spark, sources, scratch_dir):
    path = stateful.hourly_counts_stream(spark, sources[1], max_files_per_trigger=1)
    first = stateful.hourly_counts_table(spark, path)
    rows = {r.event_name: (r.events, r.distinct_events, r.sessions) for r in first.collect()}
    assert rows == {"LATER": (1, 1, 1), "FIRST": (1, 1, 1), "SAME_TIME": (1, 1, 1), "TOPIC": (1, 1, 1), "CLICK": (2, 1, 1)}
    folded = stateful.FoldedStream(spark, path).state()
    # a later batch repeats known events, and runs twice
    batch = spark.createDataFrame([("m2", "s9", "CLICK"), ("m7", "s9", "CLICK"), ("m7", "s9", "CLICK")], "event_id string, session_id string, event_name string")
    batch = batch.withColumn("event_time", F.lit("2024-11-01 07:30:00").cast("timestamp_ntz"))
    stateful._hourly_batch(batch, 50, path)
    stateful._hourly_batch(batch, 50, path)
    rows = {r.event_name: (r.events, r.distinct_events, r.sessions) for r in stateful.hourly_counts_table(spark, path).collect()}
    assert rows["CLICK"] == (5, 2, 1) and rows["TOPIC"] == (1, 1, 1)
    again = stateful.FoldedStream(spark, path).state()
    assert again != folded
    stateful._hourly_batch(batch, 50, path)  # once more after the fold
    assert stateful.hourly_counts_table(spark, path).count() == 5 and stateful.FoldedStream(spark, path).state() == again
