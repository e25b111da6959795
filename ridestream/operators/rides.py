"""Row-level ride operators: geofence, event point and time, grid cells, dedup, sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions import geo
from ridestream.functions.timing import epoch_ms, event_time
from ridestream.settings import DEFAULT_BOX, DEFAULT_GRID, Box, Grid

COORDINATES = ("start_lon", "start_lat", "end_lon", "end_lat")


def geofence(df: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Keep events whose start and end points are both in the box, whatever the event kind.

    Rows pass unchanged and repeated rows stay. On a Parquet scan the bounds
    become pushed filters.
    """
    return df.filter(geo.in_box("start_lon", "start_lat", box) & geo.in_box("end_lon", "end_lat", box))


def with_event_point(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat``: the pickup point of a start, the drop-off point of an end."""
    return df.withColumn("lon", geo.event_lon()).withColumn("lat", geo.event_lat())


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` (start time of a start, end time of an end) and ``event_ms``."""
    return df.withColumn("event_time", event_time()).withColumn("event_ms", epoch_ms("event_time"))


def with_cell(df: DataFrame, grid: Grid = DEFAULT_GRID, box: Box = DEFAULT_BOX) -> DataFrame:
    """Add ``cell_id`` of the event point; null when that point is outside the box."""
    return df.withColumn("cell_id", geo.cell_id(geo.event_lon(), geo.event_lat(), grid, box))


def cell_events(rides: DataFrame, box: Box = DEFAULT_BOX, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Geofenced events with their event time and cell: the input of every window count.

    Only the columns the counts need are kept, so the scan reads just those.
    """
    kept = geofence(rides, box)
    return with_cell(with_event_time(kept), grid, box)


def cell_centers(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add ``lon`` and ``lat`` of the centre of ``cell_id``, longitude first."""
    return (cells.withColumn("lon", geo.cell_center_lon("cell_id", grid))
            .withColumn("lat", geo.cell_center_lat("cell_id", grid)))


def validation_status(box: Box = DEFAULT_BOX):
    """Status of a ride event before cleansing, the first that applies.

    ``no_event_time``, then ``bad_point`` (a null or NaN coordinate), then
    ``outside_box`` (start or end point outside), else ``ok``.
    """
    bad_point = F.lit(False)
    for c in COORDINATES:
        bad_point = bad_point | F.col(c).isNull() | F.isnan(F.col(c))
    return (F.when(event_time().isNull(), F.lit("no_event_time"))
            .when(bad_point, F.lit("bad_point"))
            .when(~geo.both_in_box(box), F.lit("outside_box"))
            .otherwise(F.lit("ok")))


def validation_summary(rides: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Rows per validation status and event kind; every row counts."""
    return (rides.select(validation_status(box).alias("status"), "is_start")
            .groupBy("status", "is_start").agg(F.count(F.lit(1)).alias("rows")))


def dedup_events(events: DataFrame, arrival: str = "ingest_time") -> DataFrame:
    """One row per event: rows equal in every column but the arrival time are one event.

    Nulls group together and NaN equals NaN, as in Spark's grouping. The
    earliest arrival is kept. The aggregate combines map side, so exact copies
    collapse before the shuffle.
    """
    keys = [c for c in events.columns if c != arrival]
    return events.groupBy(*keys).agg(F.min(arrival).alias(arrival)).select(*events.columns)


def passengers_per_cell(rides: DataFrame, box: Box = DEFAULT_BOX, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Passengers and events per cell and event kind over geofenced events; times play no part.

    ``passengers`` ignores nulls (null when all are null) and adds negative
    values as they are. Partial aggregation keeps a hot cell from
    concentrating rows in one task.
    """
    cells = with_cell(geofence(rides, box), grid, box)
    return (cells.groupBy("cell_id", "is_start")
            .agg(F.sum("passenger_cnt").cast("bigint").alias("passengers"),
                 F.count(F.lit(1)).alias("events")))


def running_passengers(rides: DataFrame, box: Box = DEFAULT_BOX, grid: Grid = DEFAULT_GRID,
                       bucket: str = "hour") -> DataFrame:
    """Running passenger total per cell, one row per geofenced event.

    Rows are ordered by ingest_time, then ride_id, then is_start; null
    passengers count as 0. The prefix sum runs in two levels so a hot cell is
    never one task: totals per (cell, time bucket) are summed in bucket order,
    then each bucket adds its own running sum to the offset of earlier buckets.
    """
    return running_passengers_of(passenger_rows(rides, box, grid), bucket)


def passenger_rows(rides: DataFrame, box: Box = DEFAULT_BOX, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Geofenced events as (cell_id, ride_id, is_start, ingest_time, p), null passengers as 0."""
    return (with_cell(geofence(rides, box), grid, box)
            .select("cell_id", "ride_id", "is_start", "ingest_time",
                    F.coalesce(F.col("passenger_cnt").cast("bigint"), F.lit(0)).alias("p")))


def running_passengers_of(passengers: DataFrame, bucket: str = "hour") -> DataFrame:
    """Running totals over rows of ``passenger_rows``; see ``running_passengers``."""
    rows = passengers.withColumn("bucket", F.date_trunc(bucket, "ingest_time"))
    per_bucket = rows.groupBy("cell_id", "bucket").agg(F.sum("p").alias("bucket_total"))
    earlier = Window.partitionBy("cell_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("cell_id", "bucket",
                                F.coalesce(F.sum("bucket_total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("cell_id", "bucket").orderBy("ingest_time", "ride_id", "is_start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.withColumn("running", F.sum("p").over(within))
    return (running.join(offsets, ["cell_id", "bucket"])
            .select("cell_id", "ride_id", "is_start", "ingest_time",
                    (F.col("offset") + F.col("running")).cast("bigint").alias("total")))
