"""Click ingestion with Structured Streaming: topic -> decode -> typed click table.

Two streaming queries over the topic feed two exactly-once file sinks: the
click table (well-formed messages, decoded by column name) and a quarantine
of messages that are not a single JSON object, with their partition and
offset. Each sink's commit log makes its output exactly-once, which a single
query writing two outputs could not give without deleting a failed attempt.
Progress lives only in the checkpoints, so the sinks and their checkpoints
are always reset together:

* ``replay`` starts a new table version with new checkpoints and reads the
  topic again from its earliest offset; the previous version stays readable
  until the new one is committed.
* ``resume`` continues the newest version from its saved progress, so a
  restart neither loses nor repeats a message.

``availableNow`` drains what the topic holds at start and stops; beside a live
publisher use ``trigger="processing"`` and stop after an idle period.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.clicks import decode_clicks, malformed
from shoplake.schemas import CLICK_ACTIVITY
from shoplake.sources.topic import read_topic
from shoplake.sources.warehouse import Warehouse, latest_version, new_version_name

TABLE = "click_activity"


def _version(warehouse: Warehouse, name: str, mode: str) -> str:
    base = warehouse.base("stream", name)
    if mode == "resume":
        current = latest_version(warehouse.spark, base, markers=("_checkpoints",))
        if current is not None:
            return current
    elif mode != "replay":
        raise ValueError(f"mode must be 'replay' or 'resume', not {mode!r}")
    return f"{base}/{new_version_name()}"


def start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str = "availableNow"):
    """Start appending a stream to a folder of Parquet files, each row exactly once."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="5 seconds")
    return writer.start()


def wait_until_drained(queries, trigger: str, idle_seconds: float = 10.0, poll_seconds: float = 1.0) -> None:
    """Block until every query has processed its input.

    ``availableNow`` queries stop by themselves. Processing-time queries are
    stopped once no new input arrived for ``idle_seconds``; a batch that is still
    running is never idle time, however long it takes.
    """
    if trigger == "availableNow":
        for q in queries:
            q.awaitTermination()
        return
    idle_since = time.monotonic()
    while time.monotonic() - idle_since < idle_seconds:
        time.sleep(poll_seconds)
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
            progress = q.lastProgress
            if q.status["isTriggerActive"] or progress is None or progress["numInputRows"] > 0:
                idle_since = time.monotonic()
    for q in queries:
        q.stop()


def ingest_clicks(spark: SparkSession, topic_location: str, warehouse: Warehouse = None, mode: str = "replay",
                  bootstrap: str = None, trigger: str = "availableNow", max_files_per_trigger: int = None) -> str:
    """Stream the topic into stream.click_activity and its quarantine; return the table version folder."""
    wh = warehouse or Warehouse(spark)
    version = _version(wh, TABLE, mode)
    msgs = read_topic(spark, topic_location, bootstrap, streaming=True, max_files_per_trigger=max_files_per_trigger)
    clicks = decode_clicks(msgs)
    bad = malformed(msgs)
    queries = [
        start_file_sink(clicks, f"{version}/data", f"{version}/_checkpoints/data", trigger),
        start_file_sink(bad, f"{version}/quarantine", f"{version}/_checkpoints/quarantine", trigger),
    ]
    wait_until_drained(queries, trigger)
    wh.ensure_layers()
    spark.sql(f"DROP TABLE IF EXISTS stream.{TABLE}")
    spark.catalog.createTable(f"stream.{TABLE}", path=f"{version}/data", source="parquet",
                              schema=spark.createDataFrame([], CLICK_ACTIVITY).schema)
    return version


def click_table(spark: SparkSession, version: str) -> DataFrame:
    """The committed rows of a click table version (the sink's commit log decides what is visible)."""
    return spark.read.schema(CLICK_ACTIVITY).parquet(f"{version}/data")


def quarantine(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.parquet(f"{version}/quarantine")


def _topic(raw_dir: str) -> str:
    return f"{raw_dir.rstrip('/')}/click_messages.parquet"


def click_stream_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Empty the click table, stream the whole topic into it, and return the table."""
    return click_table(spark, ingest_clicks(spark, _topic(raw_dir), mode="replay"))


def click_stream_replay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest the topic, then restart from scratch in replay mode; the table equals one ingest."""
    ingest_clicks(spark, _topic(raw_dir), mode="replay")
    return click_table(spark, ingest_clicks(spark, _topic(raw_dir), mode="replay"))


def latest_event_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest event time stored in the click table (null when it holds none)."""
    table = click_stream_ingest(spark, raw_dir)
    return table.agg(F.max("event_time").alias("latest_event_time"))
