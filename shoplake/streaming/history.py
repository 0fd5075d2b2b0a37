"""One complete click table from the historical click log and the live topic.

Both sources are streams: the log's CSV files are read a few at a time, the topic
from its first message on. They feed one table that keeps the first row of every
event, with the log before the topic and messages by their publish position. That
choice does not depend on when a row arrives, so neither the order of the
sources nor the size of the pieces matters, and a second run only reads what is new.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.clicks import decode_clicks, flatten_clicks, malformed
from shoplake.schemas import CLICK_ACTIVITY, CLICK_COLUMNS, CLICK_LOG
from shoplake.sources.csv import read_csv_export
from shoplake.sources.topic import read_topic
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming.folded import FirstRows, first_rows
from shoplake.streaming.ingest import start_file_sink, wait_until_drained

TABLE = "click_history"
_RANK = ["source", "timestamp", "partition", "offset"]


def _log_stream(spark: SparkSession, csv_folder: str, files_at_once: int) -> DataFrame:
    """Events of the CSV log; a line with surplus fields keeps its event."""
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in CLICK_LOG.fields])
    return _log_events(read_csv_export(spark, csv_folder, text, multi_line=True, files_at_once=files_at_once))


def _log_events(lines: DataFrame) -> DataFrame:
    place = [F.lit(None).cast(t).alias(c) for c, t in zip(_RANK[1:], ("timestamp", "int", "long"))]
    return flatten_clicks(lines).select(F.lit(0).alias("source"), *place, *CLICK_COLUMNS)


def _topic_events(messages: DataFrame) -> DataFrame:
    return decode_clicks(messages, keep=_RANK[1:]).select(F.lit(1).alias("source"), *_RANK[1:], *CLICK_COLUMNS)


def merged_clicks(log: DataFrame, messages: DataFrame) -> DataFrame:
    """The same table computed at once from both sources, for reports that don't keep it up to date."""
    return first_rows(_log_events(log).unionByName(_topic_events(messages)), "event_id", _RANK).select(*CLICK_COLUMNS)


def history_table(spark: SparkSession, warehouse: Warehouse = None) -> FirstRows:
    return FirstRows(spark, (warehouse or Warehouse(spark)).base("stream", TABLE), "event_id", _RANK)


def update_history(spark: SparkSession, csv_folder: str, topic_location: str, warehouse: Warehouse = None, files_at_once: int = 8,
                   bootstrap: str = None, sources: tuple = ("log", "topic")) -> DataFrame:
    """Add what is new in both sources, one after the other, and return the whole click table.

    Messages that are not one JSON object go to ``quarantine`` beside the table.
    """
    table = history_table(spark, warehouse)
    for source in sources:
        if source == "log":
            events = _log_stream(spark, csv_folder, files_at_once)
        else:
            messages = read_topic(spark, topic_location, bootstrap, streaming=True, max_files_per_trigger=files_at_once)
            events = _topic_events(messages)
        queries = [events.writeStream.foreachBatch(lambda rows, batch, s=source: table.add(rows, f"{s}-{batch}"))
                   .option("checkpointLocation", f"{table.path}/_checkpoints/{source}").trigger(availableNow=True).start()]
        if source == "topic":
            queries.append(start_file_sink(malformed(messages), f"{table.path}/quarantine", f"{table.path}/_checkpoints/quarantine"))
        wait_until_drained(queries, "availableNow")
    rows = table.table()
    return rows.select(*CLICK_COLUMNS) if rows else spark.createDataFrame([], CLICK_ACTIVITY)
