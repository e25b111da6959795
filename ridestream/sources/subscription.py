"""Reading a topic as a consumer group that stores its offsets.

Each delivery takes up every partition where the group left it, or at its earliest
offset, decodes the messages once and writes them to the group's tables: rides,
undecodable messages and a report. The new offsets are stored last, by a rename, so an
interrupted delivery is done again in full and replaces what it had written.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.settings import RIDE_FIELDS
from ridestream.sinks.tables import append_once, partition_values, read_appended
from ridestream.sinks.topic import Topic
from ridestream.sources.topic import read_topic, with_decoded

RUN = "run"
RIDE_COLUMNS = ("ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
                "end_lon float, end_lat float, passenger_cnt smallint")
MESSAGE_SCHEMA = f"msg_partition int, msg_offset bigint, msg_time timestamp, value binary, {RIDE_COLUMNS}"
REPORT_SCHEMA = "msg_partition int, first_offset bigint, last_offset bigint, messages bigint, rides bigint, undecodable bigint"
OFFSET_SCHEMA = "msg_partition int, next_offset bigint"
DECODED, UNDECODABLE = "decoded=true", "decoded=false"


@dataclass(frozen=True)
class ConsumerGroup:
    """A group's name and the shared folder that holds its offsets and what was delivered to it."""

    name: str
    folder: str

    def table(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{self.name}/{name}"

    def runs(self, spark: SparkSession) -> list[int]:
        """Numbers of the completed deliveries."""
        return partition_values(spark, self.table("offsets"), RUN)

    def offsets(self, spark: SparkSession) -> dict[int, int]:
        """The next offset of each partition that the group has read from."""
        runs = self.runs(spark)
        if not runs:
            return {}
        return {r.msg_partition: r.next_offset for r in spark.read.schema(OFFSET_SCHEMA).parquet(f"{self.table('offsets')}/{RUN}={runs[-1]}").collect()}

    def _messages(self, spark: SparkSession, outcome: str) -> DataFrame:
        """Delivered messages of completed deliveries."""
        paths = [f"{self.table('messages')}/{RUN}={run}/{outcome}" for run in self.runs(spark)]
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        there = [p for p in paths if (h := hadoop.Path(p)).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(h)]
        return spark.read.schema(MESSAGE_SCHEMA).parquet(*there) if there else spark.createDataFrame([], MESSAGE_SCHEMA)

    def rides(self, spark: SparkSession) -> DataFrame:
        """All rides delivered so far, with partition, offset and broker time."""
        return self._messages(spark, DECODED).select("msg_partition", "msg_offset", "msg_time", *RIDE_FIELDS)

    def undecodable(self, spark: SparkSession) -> DataFrame:
        """All delivered messages that are no rides, as they came."""
        return self._messages(spark, UNDECODABLE).select("msg_partition", "msg_offset", "msg_time", "value")

    def reports(self, spark: SparkSession) -> DataFrame:
        """What each completed delivery brought from each partition."""
        found = read_appended(spark, self.table("reports"), f"{REPORT_SCHEMA}, {RUN} int", partition="")
        return found.where(F.col(RUN).isin(self.runs(spark))).select(RUN, *(c.split()[0] for c in REPORT_SCHEMA.split(", ")))


def _per_partition(bounds: dict[int, int], compare) -> Column:
    """``compare(offset, bound)`` for the partitions in ``bounds``, true for all others; it reaches the scan as a filter."""
    partition, offset = F.col("msg_partition"), F.col("msg_offset")
    return reduce(or_, ((partition == p) & compare(offset, at) for p, at in bounds.items()), ~partition.isin(list(bounds)))


def deliver(spark: SparkSession, topic: Topic, group: ConsumerGroup, until: datetime | None = None) -> int | None:
    """Deliver to ``group`` what it has not had yet; return the number of this delivery, or None if there was nothing.

    With ``until``, a partition is read up to its first message of that time or later.
    """
    stored = group.offsets(spark)
    run = max(group.runs(spark), default=0) + 1
    messages = read_topic(spark, topic, stored).where(_per_partition(stored, lambda offset, at: offset >= at))
    if until is not None:
        stop = messages.where(F.col("msg_time") >= F.lit(until)).groupBy("msg_partition").agg(F.min("msg_offset").alias("at")).collect()
        messages = messages.where(_per_partition({r.msg_partition: r.at for r in stop}, lambda offset, at: offset < at))

    ok = F.col("_ride.ok")
    target = f"{group.table('messages')}/{RUN}={run}"
    (with_decoded(messages).select("msg_partition", "msg_offset", "msg_time", F.when(~ok, F.col("value")).alias("value"),
                                   *(F.col(f"_ride.{c}").alias(c) for c in RIDE_FIELDS), ok.alias("decoded"))
     .write.mode("overwrite").partitionBy("decoded").parquet(target))
    delivered = spark.read.schema(f"{MESSAGE_SCHEMA}, decoded boolean").parquet(target)
    report = delivered.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("decoded"), 1)).alias("rides"), F.count(F.when(~F.col("decoded"), 1)).alias("undecodable")).coalesce(1)
    reported = f"{group.table('reports')}/{RUN}={run}"
    report.write.mode("overwrite").parquet(reported)
    reached = {r.msg_partition: r.last_offset + 1 for r in spark.read.schema(REPORT_SCHEMA).parquet(reported).collect()}
    if not reached:
        return None
    append_once(spark.createDataFrame(sorted((stored | reached).items()), OFFSET_SCHEMA).coalesce(1), group.table("offsets"), RUN, run)
    return run
