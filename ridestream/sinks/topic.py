"""Publishing rides to the cleansed rides topic.

A ``Topic`` names either a Kafka topic (``bootstrap_servers`` set; needs the
Kafka connector on the class path) or a folder that holds the topic's records
in Kafka's record shape, for environments without a broker. Messages carry
no key and a UTF-8 JSON value of the nine ride fields.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.codec import encode_ride_json
from ridestream.settings import CLEANSED_RIDES_TOPIC
from ridestream.sinks.tables import append_once


@dataclass(frozen=True)
class Topic:
    """A Kafka topic or a folder of records; ``partitions`` is Kafka's number of them, needed to go on from stored offsets."""

    name: str = CLEANSED_RIDES_TOPIC
    bootstrap_servers: str | None = None
    folder: str | None = None
    partitions: int = 1

    def __post_init__(self):
        if not (self.bootstrap_servers or self.folder):
            raise ValueError("a topic needs bootstrap_servers or a folder")


def ride_messages(rides: DataFrame) -> DataFrame:
    """One keyless message per ride row: ``key`` null and ``value`` the JSON bytes."""
    return rides.select(F.lit(None).cast("binary").alias("key"),
                        encode_ride_json().cast("binary").alias("value"))


def _as_records(messages: DataFrame, topic: Topic, batch: int | None) -> DataFrame:
    # Folder topics keep Kafka's record columns; the partition is the writing
    # task and the offset is unique within the partition for this batch.
    seq = F.lit(0 if batch is None else batch).cast("bigint")
    return messages.select(
        F.spark_partition_id().alias("msg_partition"),
        (seq * F.lit(1 << 40) + F.monotonically_increasing_id()).alias("msg_offset"),
        F.current_timestamp().alias("msg_time"),
        F.lit(topic.name).alias("topic"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def publish(messages: DataFrame, topic: Topic, batch: int | None = None) -> None:
    """Send messages (columns ``key``, ``value``) to the topic.

    Kafka delivery is at least once: producer retries may repeat a message.
    A folder topic adds each batch id once and never changes it, so neither a
    replayed micro-batch nor a stream that reads the topic sees a message twice.
    """
    if topic.bootstrap_servers:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", topic.bootstrap_servers)
         .option("topic", topic.name).save())
        return
    append_once(_as_records(messages, topic, batch), topic.folder, "batch", uuid.uuid4().hex if batch is None else batch)
