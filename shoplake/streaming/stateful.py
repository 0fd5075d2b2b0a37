"""Stateful click streams: deduplicated events, hourly activity counts, per-session activity.

Each stream reads the topic, decodes messages like the ingest and writes
every micro-batch's result under ``batch=<id>``. A micro-batch that is
re-run after a failure rewrites the same rows, and each table's reader
reduces by key, so the results are exactly-once without deleting anything:

* dedup: per micro-batch the earliest copy of each event_id by (publish
  timestamp, partition, offset); the reader keeps the earliest copy overall,
  so a repeat that arrives any time later, even days later, never creates a
  second row and never depends on a time limit.
* hourly counts: per micro-batch how often each event occurs per (local hour,
  event name); finished batches are folded into one small table of counts and
  the ids they have seen, so reading it does not recount the history.
* session activity: a streaming deduplication on event_id followed by a
  streaming aggregation per session (update mode); each micro-batch writes
  the sessions it changed and the reader keeps each session's newest row.
  Partial aggregation combines a crawler session's events before the shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.clicks import decode_clicks
from shoplake.functions.times import hour_start
from shoplake.schemas import CLICK_COLUMNS
from shoplake.sources.topic import read_topic
from shoplake.sources.warehouse import Warehouse, new_version_name
from shoplake.streaming.folded import FoldedStream
from shoplake.streaming.ingest import _topic, wait_until_drained

_POS = ["timestamp", "partition", "offset"]


def _decoded_stream(spark: SparkSession, topic_location: str, bootstrap: str = None,
                    max_files_per_trigger: int = None) -> DataFrame:
    msgs = read_topic(spark, topic_location, bootstrap, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return decode_clicks(msgs, keep=_POS)


def _run_batches(df: DataFrame, path: str, handler, output_mode: str = "append", trigger: str = "availableNow"):
    def write(batch: DataFrame, batch_id: int):
        handler(batch, batch_id, path)

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", f"{path}/_checkpoint") \
        .outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime="5 seconds")
    q = writer.start()
    wait_until_drained([q], trigger)
    return path


def _stream_root(spark: SparkSession, name: str) -> str:
    return f"{Warehouse(spark).base('stream', name)}/{new_version_name()}"


# -- dedup -------------------------------------------------------------------

def _earliest(df: DataFrame, key: str = "event_id") -> DataFrame:
    best = F.min_by(F.struct(*df.columns), F.struct(*_POS))
    return df.groupBy(key).agg(best.alias("r")).select("r.*")


def _dedup_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    rows = _earliest(batch.where(F.col("event_id").isNotNull()))
    rows.write.mode("append").parquet(f"{path}/batch={batch_id}")


def dedup_clicks(spark: SparkSession, topic_location: str, bootstrap: str = None, trigger: str = "availableNow",
                 max_files_per_trigger: int = None) -> str:
    """Stream the topic into a click table that holds each event_id once; return its folder."""
    path = _stream_root(spark, "click_activity_dedup")
    stream = _decoded_stream(spark, topic_location, bootstrap, max_files_per_trigger)
    return _run_batches(stream, path, _dedup_batch, trigger=trigger)


def dedup_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per event_id: its earliest copy by (timestamp, partition, offset)."""
    stored = spark.read.parquet(path).drop("batch")
    return _earliest(stored).select(*CLICK_COLUMNS)


def click_stream_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dedup_table(spark, dedup_clicks(spark, _topic(raw_dir)))


# -- hourly counts -----------------------------------------------------------

_HOUR = ["hour", "event_name"]


def _hourly_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """How often each event of a session occurs in the batch, by hour; the batch's number tells reruns from new rows."""
    rows = batch.where(F.col("event_time").isNotNull() & F.col("event_name").isNotNull()).groupBy(
        hour_start(F.col("event_time")).alias("hour"), "event_name", "event_id", "session_id").agg(F.count(F.lit(1)).alias("events"))
    FoldedStream(batch.sparkSession, path).add(rows.withColumn("_batch", F.lit(batch_id)), str(batch_id))


def _merge_hours(old, new: DataFrame) -> dict:
    """Add a batch to the counts; ids that an hour has seen before do not count again."""
    new = new.distinct()
    ids = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("id")) for k in ("event_id", "session_id")])).alias("x")
    seen = new.select(*_HOUR, ids).select(*_HOUR, "x.*").where(F.col("id").isNotNull()).distinct()
    before = old("seen")
    fresh = seen.join(before, [*_HOUR, "kind", "id"], "left_anti") if before else seen
    of_kind = lambda k: F.when(F.col("kind") == k, 1).otherwise(0).cast("bigint")
    none = F.lit(0).cast("bigint")
    parts = [new.select(*_HOUR, "events", none.alias("distinct_events"), none.alias("sessions")),
             fresh.select(*_HOUR, none.alias("events"), of_kind("event_id").alias("distinct_events"), of_kind("session_id").alias("sessions"))]
    counts = reduce(DataFrame.unionByName, parts + ([old("counts")] if before else [])).groupBy(*_HOUR).agg(
        *[F.sum(c).alias(c) for c in ("events", "distinct_events", "sessions")])
    return {"seen": fresh.unionByName(before) if before else fresh, "counts": counts}


def hourly_counts_stream(spark: SparkSession, topic_location: str, bootstrap: str = None,
                         trigger: str = "availableNow", max_files_per_trigger: int = None) -> str:
    path = _stream_root(spark, "click_hourly_counts")
    return _run_batches(_decoded_stream(spark, topic_location, bootstrap, max_files_per_trigger), path, _hourly_batch, trigger=trigger)


def hourly_counts_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per (local hour, event name): events, distinct event ids, distinct sessions."""
    state = FoldedStream(spark, path).fold(_merge_hours)
    columns = "hour timestamp_ntz, event_name string, events bigint, distinct_events bigint, sessions bigint"
    return spark.read.schema(columns).parquet(f"{state}/counts") if state else spark.createDataFrame([], columns)


def click_stream_hourly_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hourly_counts_table(spark, hourly_counts_stream(spark, _topic(raw_dir)))


# -- session activity --------------------------------------------------------

def _session_aggregate(decoded: DataFrame) -> DataFrame:
    name = F.col("event_name")
    return decoded.dropDuplicates(["event_id"]).groupBy("session_id").agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(name == "SEARCH", 1)).alias("searches"),
        F.count(F.when(name == "ADD_TO_CART", 1)).alias("cart_adds"),
        F.max(F.coalesce(name == "BOOKING", F.lit(False))).alias("booked"),
        F.min("traffic_source").alias("traffic_source"),
    )


def _session_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(f"{path}/batch={batch_id}")


def session_activity_stream(spark: SparkSession, topic_location: str, bootstrap: str = None,
                            trigger: str = "availableNow") -> str:
    path = _stream_root(spark, "click_session_activity")
    decoded = _decoded_stream(spark, topic_location, bootstrap).where(F.col("event_id").isNotNull())
    return _run_batches(_session_aggregate(decoded), path, _session_batch, output_mode="update", trigger=trigger)


def session_activity_table(spark: SparkSession, path: str) -> DataFrame:
    """Each session's newest aggregate row, with its duration in whole seconds."""
    rows = spark.read.parquet(path).drop("batch")
    latest = rows.groupBy("session_id").agg(F.max_by(F.struct(*rows.columns), "_batch").alias("r")).select("r.*")
    micros = F.timestamp_diff("MICROSECOND", F.col("first_event"), F.col("last_event"))
    return latest.select(
        "session_id", "first_event", "last_event", F.col("events").cast("bigint"),
        F.col("searches").cast("bigint"), F.col("cart_adds").cast("bigint"), "booked", "traffic_source",
        F.floor(micros / 1_000_000).cast("bigint").alias("duration_seconds"))


def click_stream_session_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_activity_table(spark, session_activity_stream(spark, _topic(raw_dir)))
