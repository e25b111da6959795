"""Spark schemas of the records the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

RIDE = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("passenger_cnt", T.ShortType()),
])

RIDE_EVENT = T.StructType(RIDE.fields + [T.StructField("ingest_time", T.TimestampType())])

FILE_LINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

TOPIC_MESSAGE = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TEXT_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

CELL_COUNT = "cell_id int, window_end_ms bigint, is_start boolean, cnt bigint"
PLACE = "lon float, lat float, window_end_ms bigint, is_start boolean, cnt bigint"
PLACE_DOC = "time string, location string, isStart string, cnt string"
WORD_TOTAL = "word string, cnt bigint"
