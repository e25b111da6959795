"""Reading and decoding the cleansed rides topic."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.functions.codec import decode_ride_json
from ridestream.settings import RIDE_FIELDS
from ridestream.sinks.topic import Topic

EARLIEST = -2  # Kafka's number for a partition's earliest offset
MESSAGE_COLUMNS = ("msg_partition", "msg_offset", "msg_time", "topic", "msg_key", "value")


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("msg_time"), "topic", F.col("key").alias("msg_key"), "value")


def read_topic(spark: SparkSession, topic: Topic, offsets: dict[int, int] | None = None) -> DataFrame:
    """The records of the topic as a batch, from the earliest offset.

    Kafka reads the partitions in ``offsets`` from there on; a folder has no such
    start, so its reader filters by offset.
    """
    if topic.bootstrap_servers:
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
        start = json.dumps({topic.name: {str(p): offsets.get(p, EARLIEST) for p in range(topic.partitions)}}) if offsets else "earliest"
        return _from_kafka(reader.option("subscribe", topic.name).option("startingOffsets", start).load())
    return spark.read.option("recursiveFileLookup", "true").parquet(topic.folder).select(*MESSAGE_COLUMNS)


def read_topic_stream(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of the topic as a stream; without a checkpoint it starts at the earliest offset."""
    if topic.bootstrap_servers:
        return _from_kafka(spark.readStream.format("kafka")
                           .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                           .option("subscribe", topic.name).option("startingOffsets", "earliest").load())
    schema = "msg_partition int, msg_offset bigint, msg_time timestamp, topic string, msg_key binary, value binary"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic.folder)


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add ``_ride``: the decoded ride and an ``ok`` flag, per message."""
    return decode_ride_json(messages, "value")


def decoded_rides(messages: DataFrame) -> DataFrame:
    """Decodable messages as typed rides with partition, offset and broker time."""
    d = with_decoded(messages)
    return (d.filter(F.col("_ride.ok"))
            .select("msg_partition", "msg_offset", "msg_time", *[F.col(f"_ride.{c}").alias(c) for c in RIDE_FIELDS]))


def undecodable(messages: DataFrame) -> DataFrame:
    """Messages that are not a decodable ride, as stored."""
    d = with_decoded(messages)
    return d.filter(~F.col("_ride.ok")).select("msg_partition", "msg_offset", "msg_time", "value")


def first_copies(messages: DataFrame) -> DataFrame:
    """Drop producer retries: one message per distinct value, the earliest by time, partition, offset.

    Messages with a null value are dropped. The min of a struct is taken per
    value with a partial aggregate, so repeated payloads collapse map side.
    """
    first = F.min(F.struct("msg_time", "msg_partition", "msg_offset")).alias("first")
    return (messages.filter(F.col("value").isNotNull()).groupBy("value").agg(first)
            .select("first.msg_partition", "first.msg_offset", "first.msg_time", "value"))
