"""The click topic: publish and subscribe with the Kafka message layout.

A topic is read and written through Spark's Kafka source and sink when the
Kafka connector is on the classpath (``bootstrap`` given). Without a broker
the same layout lives in a folder of Parquet files, one file set per
publish, which the file source can also read as a stream; offsets then
count up per partition in the order of the published rows.

An offline topic is emptied by starting a new generation of it, a folder of its own
under the topic's root. Nothing is deleted, so whoever still reads the old one
can finish; whoever asks for the current generation finds the new messages alone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.config import CLICK_TOPIC
from shoplake.schemas import TOPIC_MESSAGES
from shoplake.sources.warehouse import is_file, latest_version, list_dirs, new_version_name

_FIRST = "publish=000000"


def read_topic(spark: SparkSession, location: str, bootstrap: str = None, topic: str = CLICK_TOPIC,
               streaming: bool = False, max_files_per_trigger: int = None) -> DataFrame:
    """Messages of a topic (Kafka layout) as a batch or streaming frame, from the earliest offset."""
    if bootstrap:
        reader = spark.readStream if streaming else spark.read
        return (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
                .option("subscribe", topic).option("startingOffsets", "earliest").load())
    if streaming:
        reader = spark.readStream.schema(TOPIC_MESSAGES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        folder, name = location.rstrip("/").rsplit("/", 1)
        if is_file(spark, location):
            # a single exported file: watch its folder for that file name
            return reader.option("pathGlobFilter", name).parquet(folder)
        return reader.parquet(location)
    return spark.read.schema(TOPIC_MESSAGES).parquet(location)


def publish(values: DataFrame, location: str, bootstrap: str = None, topic: str = CLICK_TOPIC,
            partitions: int = None) -> None:
    """Publish one unkeyed message per row of ``values`` (a string ``value`` column).

    With a broker the Kafka sink writes the messages. Offline, the messages go
    to a new file set in ``location``: like one producer per partition, each
    Spark task writes one topic partition, and a message's offset is its
    position in the task after the partition's current end. No sort and no
    window is needed, so a partition's messages never meet in one place.
    """
    if bootstrap:
        (values.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save())
        return
    spark = values.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    batch = len([d for d in list_dirs(spark, location) if d.startswith("publish=")])
    start = _end_offsets(spark, location)
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    spread = values.select(F.col("value").cast("binary").alias("value")).repartition(n)
    staged = spread.select("value", part.alias("partition"), position.alias("position"))
    # one row per topic partition: a bounded broadcast side
    out = staged.join(F.broadcast(start), "partition", "left").select(
        F.lit(topic).alias("topic"), "partition",
        (F.coalesce("next_offset", F.lit(0).cast("bigint")) + F.col("position")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"), "value")
    out.write.mode("errorifexists").parquet(f"{location.rstrip('/')}/publish={batch:06d}")


def empty_topic(spark: SparkSession, root: str) -> str:
    """Start an empty generation of the offline topic at ``root``; return its location."""
    location = f"{root.rstrip('/')}/{new_version_name()}"
    spark.createDataFrame([], TOPIC_MESSAGES).write.mode("errorifexists").parquet(f"{location}/{_FIRST}")
    return location


def current_topic(spark: SparkSession, root: str) -> str:
    """Location of the newest generation of the offline topic at ``root``, None if there is none."""
    return latest_version(spark, root.rstrip("/"), markers=(f"{_FIRST}/_SUCCESS",))


def _end_offsets(spark: SparkSession, location: str) -> DataFrame:
    """Next offset per partition of an offline topic (empty when the topic is new)."""
    if not list_dirs(spark, location):
        return spark.createDataFrame([], "partition int, next_offset bigint")
    return spark.read.schema(TOPIC_MESSAGES).parquet(location).groupBy("partition").agg(
        (F.max("offset") + 1).alias("next_offset"))
