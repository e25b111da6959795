"""What the event-time streams emit and drop, computed from the landed rows.

The ride feed arrives in groups: rows sharing the ingest minute (events),
the broker minute (topic) or one landed file (files). For each job the rows
are given the watermark of their group (see ``operators.lateness``); late
windows are dropped, and only windows that end by the final watermark are
emitted. The results equal those of the Structured Streaming jobs in
``ridestream.streaming`` run with one micro-batch per arrival group, but need
only a few shuffles whatever the number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.functions import geo
from ridestream.operators import lateness as L
from ridestream.operators import rides as R
from ridestream.operators import windows as W
from ridestream.plans.files import quarantine, RIDE_FILES
from ridestream.plans.topic import ingest, landed_topic
from ridestream.session import prepare, run_dir
from ridestream.settings import DEFAULT_WINDOWS, POPULAR_THRESHOLD, Windows
from ridestream.sinks.search_index import IndexTarget, place_documents, send_documents, with_doc_ids
from ridestream.sinks.tables import overwrite_table
from ridestream.sources.ride_files import classify_ride_lines, lines_with_status
from ridestream.sources.tables import read_table

# Path prefix length used as the coarse, order-preserving bucket of file groups.
PATH_BUCKET_CHARS = 40


def _minute_groups(rows: DataFrame, arrival: str) -> tuple[DataFrame, str, Column]:
    """Group by the arrival minute; days are the coarse buckets of the prefix maximum."""
    g = rows.withColumn("arrival_minute", F.date_trunc("minute", arrival))
    return g, "arrival_minute", F.date_trunc("day", "arrival_minute")


def _prepared(rows: DataFrame) -> DataFrame:
    """Add event time, epoch ms, the kept flag and the cell of the event point."""
    return (R.with_cell(R.with_event_time(rows)).withColumn("kept", geo.both_in_box()))


def ride_event_arrivals(spark: SparkSession, data_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Ride events with their arrival minute, watermark and count of late windows."""
    rows = _prepared(read_table(prepare(spark), data_dir, "ride_events"))
    grouped, group, coarse = _minute_groups(rows, "ingest_time")
    return L.with_watermark(grouped, group, coarse, windows)


def _ts(ms_col: str) -> Column:
    return F.timestamp_millis(F.col(ms_col))


def watermark_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event with a time: the watermark in force on arrival and how many windows it is late for."""
    rows = ride_event_arrivals(spark, data_dir)
    return (rows.filter(F.col("event_ms").isNotNull())
            .select("ride_id", "is_start", "ingest_time", "event_time",
                    _ts("watermark_ms").alias("watermark"), "late_windows"))


def late_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute: rows, in-box rows late for some window, windows dropped, watermark."""
    rows = ride_event_arrivals(spark, data_dir)
    late = F.col("kept") & F.col("event_ms").isNotNull() & (F.col("late_windows") > 0)
    return (rows.groupBy("arrival_minute")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.coalesce(F.sum(F.when(late, F.col("late_windows"))), F.lit(0)).cast("bigint").alias("dropped"),
                 F.max("watermark_ms").alias("watermark_ms"))
            .select("arrival_minute", "rows", "late_rows", "dropped", _ts("watermark_ms").alias("watermark")))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box events dropped from at least one window, written to a late-data table."""
    rows = ride_event_arrivals(spark, data_dir)
    late = (rows.filter(F.col("kept") & F.col("event_ms").isNotNull() & (F.col("late_windows") > 0))
            .select("ride_id", "is_start", "event_time", "ingest_time", "cell_id",
                    F.col("late_windows").alias("windows_missed")))
    return overwrite_table(late, f"{run_dir(spark, 'late_event_audit')}/late_events")


def _emitted(rows: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    final = L.final_watermark_ms(rows, windows)
    return L.emitted_counts(rows.filter(F.col("kept")), final, windows)


def cell_window_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts per cell and kind that the ride stream emits, each window once."""
    return _emitted(ride_event_arrivals(spark, data_dir))


def _places_and_index(spark: SparkSession, counts: DataFrame, job: str, threshold: int) -> DataFrame:
    folder = run_dir(spark, job)
    places = overwrite_table(W.to_places(W.popular(counts, threshold)), f"{folder}/places")
    send_documents(with_doc_ids(place_documents(places)), IndexTarget(folder=f"{folder}/index"))
    return places


def popular_places_stream(spark: SparkSession, data_dir: str, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Popular places the ride stream emits with a 60 s watermark; each place is indexed."""
    counts = _emitted(ride_event_arrivals(spark, data_dir))
    return _places_and_index(spark, counts, "popular_places_stream", threshold)


def popular_places_from_topic(spark: SparkSession, data_dir: str, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Popular places from the cleansed rides topic, read from the earliest offset and indexed."""
    folder = run_dir(prepare(spark), "popular_places_from_topic")
    rides = ingest(spark, landed_topic(data_dir), folder).rides(spark)
    grouped, group, coarse = _minute_groups(_prepared(rides), "msg_time")
    rows = L.with_watermark(grouped, group, coarse)
    return _places_and_index(spark, _emitted(rows), "popular_places_from_topic", threshold)


def popular_places_stream_from_files(spark: SparkSession, data_dir: str,
                                     threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Popular places from ride files landing one by one in path order, with a 60 s watermark."""
    folder = run_dir(prepare(spark), "popular_places_stream_from_files")
    classified = classify_ride_lines(read_table(spark, data_dir, RIDE_FILES))
    quarantine(classified, folder)
    rows = _prepared(lines_with_status(classified, "valid"))
    coarse = F.substring("path", 1, PATH_BUCKET_CHARS)
    with_wm = L.with_watermark(rows, "path", coarse)
    return _places_and_index(spark, _emitted(with_wm), "popular_places_stream_from_files", threshold)
