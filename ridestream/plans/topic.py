"""Batch jobs over the cleansed rides topic (table ``ride_messages``) and publishing to it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.session import prepare, run_dir
from ridestream.sinks.tables import overwrite_table
from ridestream.functions.codec import encode_ride_json
from ridestream.sinks.topic import Topic, publish
from ridestream.sources.tables import read_table, table_path
from ridestream.sources.subscription import ConsumerGroup, deliver
from ridestream.sources.topic import first_copies, read_topic

CONSUMER_GROUP = "myGroup"
PAUSE = datetime(2025, 6, 2, 12, tzinfo=timezone.utc)


def landed_topic(data_dir: str, name: str = "ride_messages") -> Topic:
    """The topic's records as landed in ``data_dir``."""
    return Topic(folder=table_path(data_dir, name))


def ingest(spark: SparkSession, topic: Topic, folder: str) -> ConsumerGroup:
    """Deliver what is new on the topic to the group that keeps its offsets below ``folder``."""
    group = ConsumerGroup(CONSUMER_GROUP, folder)
    deliver(spark, topic, group)
    return group


def ride_topic_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Decoded rides from the topic, read from the earliest offset or, in the same ``folder``, from the stored ones."""
    return ingest(prepare(spark), landed_topic(data_dir), run_dir(spark, "ride_topic_ingest", folder)).rides(spark)


def ride_topic_rejects(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Quarantine of messages that cannot be decoded as rides."""
    return ingest(prepare(spark), landed_topic(data_dir), run_dir(spark, "ride_topic_rejects", folder)).undecodable(spark)


def ride_topic_subscription(spark: SparkSession, data_dir: str, pause: datetime = PAUSE, folder: str | None = None) -> DataFrame:
    """Read the topic up to ``pause``, stop, and go on from the stored offsets; what each of the runs delivered."""
    group = ConsumerGroup(CONSUMER_GROUP, run_dir(prepare(spark), "ride_topic_subscription", folder))
    deliver(spark, landed_topic(data_dir), group, until=pause)
    deliver(spark, landed_topic(data_dir), group)
    return group.reports(spark)


def ride_topic_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages without producer retries: the first copy of each payload."""
    return first_copies(read_topic(prepare(spark), landed_topic(data_dir)))


def ride_topic_publish(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Encode every ride event as a keyless JSON message and publish it.

    Returns ride_id, is_start and the message text of each published message.
    """
    folder = run_dir(prepare(spark), "ride_topic_publish")
    rides = read_table(spark, data_dir, "ride_events")
    out = overwrite_table(rides.select("ride_id", "is_start", encode_ride_json().alias("value")), f"{folder}/messages")
    keyless = out.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    publish(keyless, topic or Topic(folder=f"{folder}/topic"))
    return out


# Reference SQL (DuckDB): a message decodes when it is UTF-8 JSON of one object
# with an integer ride_id and a boolean is_start; optional fields of another
# type read as null.
_TIME = r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|\+00:00)?$'"


def _json_time(field: str) -> str:
    s = f"json_extract_string(doc, '$.{field}')"
    return (f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' AND regexp_matches({s}, {_TIME}) "
            f"THEN TRY_CAST(regexp_replace({s}, {_TIME}, '\\1T\\2Z') AS TIMESTAMPTZ) END")


def _json_float(field: str) -> str:
    t, s = f"json_type(doc, '$.{field}')", f"json_extract_string(doc, '$.{field}')"
    return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST({s} AS FLOAT) "
            f"WHEN {t} = 'VARCHAR' AND {s} = 'NaN' THEN CAST('NaN' AS FLOAT) END")


DECODED_MESSAGES_SQL = f"""
WITH m AS (
  SELECT msg_partition, msg_offset, msg_time, value,
         CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS txt
  FROM ride_messages
), j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CAST(txt AS JSON) END AS doc FROM m
), d AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT'
                     AND json_type(doc, '$.ride_id') IN ('UBIGINT', 'BIGINT')
                     AND json_type(doc, '$.is_start') = 'BOOLEAN', false) AS ok
  FROM j
), r AS (
  SELECT msg_partition, msg_offset, msg_time, value, ok,
    CAST(json_extract_string(doc, '$.ride_id') AS BIGINT) AS ride_id,
    CAST(json_extract_string(doc, '$.is_start') AS BOOLEAN) AS is_start,
    {_json_time('start_time')} AS start_time,
    {_json_time('end_time')} AS end_time,
    {_json_float('start_lon')} AS start_lon,
    {_json_float('start_lat')} AS start_lat,
    {_json_float('end_lon')} AS end_lon,
    {_json_float('end_lat')} AS end_lat,
    CASE WHEN json_type(doc, '$.passenger_cnt') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(doc, '$.passenger_cnt') AS SMALLINT)
         WHEN json_type(doc, '$.passenger_cnt') = 'VARCHAR'
              AND regexp_matches(trim(json_extract_string(doc, '$.passenger_cnt')), '^[+-]?[0-9]+$')
           THEN TRY_CAST(trim(json_extract_string(doc, '$.passenger_cnt')) AS SMALLINT) END AS passenger_cnt
  FROM d
)
"""

RIDE_TOPIC_INGEST_SQL = DECODED_MESSAGES_SQL + """
SELECT msg_partition, msg_offset, msg_time, ride_id, is_start, start_time, end_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt
FROM r WHERE ok"""

RIDE_TOPIC_REJECTS_SQL = DECODED_MESSAGES_SQL + "SELECT msg_partition, msg_offset, msg_time, value FROM r WHERE NOT ok"

RIDE_TOPIC_DEDUP_SQL = """
SELECT msg_partition, msg_offset, msg_time, value FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY msg_time, msg_partition, msg_offset) AS k
  FROM ride_messages WHERE value IS NOT NULL) WHERE k = 1"""

RIDE_TOPIC_SUBSCRIPTION_SQL = DECODED_MESSAGES_SQL + """, stop AS (
  SELECT msg_partition, min(msg_offset) AS stop_at FROM r WHERE msg_time >= TIMESTAMPTZ '2025-06-02 12:00:00+00' GROUP BY msg_partition
)
SELECT CAST(CASE WHEN stop_at IS NULL OR msg_offset < stop_at THEN 1 ELSE 2 END AS INTEGER) AS run, msg_partition, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) AS messages, count(*) FILTER (WHERE ok) AS rides, count(*) FILTER (WHERE NOT ok) AS undecodable
FROM r LEFT JOIN stop USING (msg_partition) GROUP BY 1, msg_partition"""
