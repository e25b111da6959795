"""Trips: the start and end event of each ride in one row, and flows between cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions import geo
from ridestream.settings import DEFAULT_BOX, DEFAULT_GRID, Box, Grid

# Of repeated events of one ride and kind, the first in this order counts.
EVENT_ORDER = ("ingest_time", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt")


def ride_trips(rides: DataFrame, box: Box = DEFAULT_BOX, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row per ride: its pickup from the start event, its drop-off from the end event.

    A ride that lacks an event has nulls for it and the status ``no_end`` or
    ``no_start``. The first event of each kind is a minimum, so repeated events
    collapse before the shuffle.
    """
    event = F.struct(*EVENT_ORDER)
    rides = rides.groupBy("ride_id").agg(F.min(F.when(F.col("is_start"), event)).alias("s"),
                                         F.min(F.when(~F.col("is_start"), event)).alias("e"))
    elapsed = F.unix_micros("e.end_time") - F.unix_micros("s.start_time")
    return rides.select(
        "ride_id",
        F.when(F.col("e").isNull(), "no_end").when(F.col("s").isNull(), "no_start").otherwise("complete").alias("status"),
        F.col("s.start_time").alias("pickup_time"),
        F.col("e.end_time").alias("dropoff_time"),
        F.floor(elapsed / 1_000_000).alias("duration_s"),
        geo.cell_id(F.col("s.start_lon"), F.col("s.start_lat"), grid, box).alias("pickup_cell"),
        geo.cell_id(F.col("e.end_lon"), F.col("e.end_lat"), grid, box).alias("dropoff_cell"),
        F.coalesce("s.passenger_cnt", "e.passenger_cnt").alias("passenger_cnt"))


def trip_flows(trips: DataFrame) -> DataFrame:
    """Trips per pair of pickup and drop-off cell, their share of the pickup cell's trips, and median duration.

    The exact median counts equal durations together before the shuffle, so a
    busy pair sends one entry per distinct second. Shares are taken over the
    pairs of a pickup cell, at most one per cell of the grid.
    """
    flows = (trips.filter(F.col("pickup_cell").isNotNull() & F.col("dropoff_cell").isNotNull())
             .groupBy("pickup_cell", "dropoff_cell")
             .agg(F.count(F.lit(1)).alias("trips"),
                  F.median(F.when(F.col("duration_s") >= 0, F.col("duration_s"))).alias("median_s")))
    of_cell = F.sum("trips").over(Window.partitionBy("pickup_cell"))
    return flows.select("pickup_cell", "dropoff_cell", "trips", (F.col("trips") / of_cell).alias("share"), "median_s")
