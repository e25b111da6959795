"""Batch jobs over the landed ride event feed (table ``ride_events``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.operators import demand as D
from ridestream.operators import rides as R
from ridestream.operators import trips as T
from ridestream.operators import windows as W
from ridestream.session import prepare
from ridestream.settings import POPULAR_THRESHOLD, TUMBLING_WINDOWS
from ridestream.sources.tables import read_table

RIDE_EVENTS = "ride_events"


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, RIDE_EVENTS)


def ride_geofence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events with both endpoints in the box, unchanged."""
    return R.geofence(_rides(spark, data_dir))


def ride_event_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the point where it happens."""
    return R.with_event_point(_rides(spark, data_dir)).select("ride_id", "is_start", "ingest_time", "lon", "lat")


def ride_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its event time and epoch milliseconds."""
    return (R.with_event_time(_rides(spark, data_dir))
            .select("ride_id", "is_start", "ingest_time", "event_time", "event_ms"))


def grid_cell_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geofenced events with the grid cell of their event point."""
    return R.cell_events(_rides(spark, data_dir)).select("ride_id", "is_start", "event_time", "cell_id")


def grid_cell_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre of every cell that holds a geofenced event."""
    cells = R.cell_events(_rides(spark, data_dir)).select("cell_id").distinct()
    return R.cell_centers(cells).select("cell_id", "lon", "lat")


def sliding_window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geofenced events with a known time, one row per window that holds them."""
    events = R.cell_events(_rides(spark, data_dir))
    return W.assign_windows(events).select("ride_id", "is_start", "event_time", "window_start", "window_end")


def cell_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per cell, event kind and sliding window."""
    return W.count_cell_windows(R.cell_events(_rides(spark, data_dir)))


def count_threshold_filter(spark: SparkSession, data_dir: str, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Window counts that reach the popularity threshold."""
    return W.popular(cell_window_count(spark, data_dir), threshold)


def popular_places_of(rides: DataFrame, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Popular places of any DataFrame of rides (the nine ride fields)."""
    return W.to_places(W.popular(W.count_cell_windows(R.cell_events(rides)), threshold))


def popular_places(spark: SparkSession, data_dir: str, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Cells with at least ``threshold`` pickups, or drop-offs, in a 15-minute window sliding by 5."""
    return popular_places_of(_rides(spark, data_dir), threshold)


def popular_places_tumbling(spark: SparkSession, data_dir: str, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Popular places over fixed, non-overlapping 15-minute windows."""
    counts = W.count_cell_windows(R.cell_events(_rides(spark, data_dir)), TUMBLING_WINDOWS)
    return W.to_places(W.popular(counts, threshold))


def popular_places_dedup(spark: SparkSession, data_dir: str, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Popular places counting each ride once per cell, kind and window."""
    counts = W.distinct_rides_per_window(R.cell_events(_rides(spark, data_dir)))
    return W.to_places(W.popular(counts, threshold))


def cell_window_distinct_rides_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct rides per cell, event kind and window, with bounded state."""
    return W.approx_rides_per_window(R.cell_events(_rides(spark, data_dir)))


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and events per cell and event kind."""
    return R.passengers_per_cell(_rides(spark, data_dir))


def ride_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per validation status and kind."""
    return R.validation_summary(_rides(spark, data_dir))


def ride_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct event, at its first arrival."""
    return R.dedup_events(_rides(spark, data_dir))


def running_keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running passengers per cell after every geofenced event, in arrival order."""
    return R.running_passengers(_rides(spark, data_dir))


def ride_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trip per ride, with rides that lack their start or end."""
    return T.ride_trips(_rides(spark, data_dir))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between every pair of pickup and drop-off cells."""
    return T.trip_flows(ride_trips(spark, data_dir))


FORECAST_FROM = dt.datetime(2025, 6, 2, 18, tzinfo=dt.timezone.utc)


def pickup_demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Pickups expected in each cell for every quarter of an hour in the six hours from ``cutoff``."""
    pickups = R.cell_events(_rides(spark, data_dir)).filter("is_start").select("cell_id", "event_ms")
    return D.pickup_forecast(pickups, int(cutoff.timestamp()) * 1000)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# each job returns; the tests compare the jobs with it row for row.
_EVENTS_SQL = """
WITH e AS (
  SELECT *,
    CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
    CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
    CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat,
    coalesce(start_lon >= CAST(-74.3125 AS FLOAT) AND start_lon <= CAST(-73.6875 AS FLOAT)
      AND start_lat >= CAST(40.4375 AS FLOAT) AND start_lat <= CAST(40.9375 AS FLOAT)
      AND end_lon >= CAST(-74.3125 AS FLOAT) AND end_lon <= CAST(-73.6875 AS FLOAT)
      AND end_lat >= CAST(40.4375 AS FLOAT) AND end_lat <= CAST(40.9375 AS FLOAT)
      AND NOT isnan(start_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lon) AND NOT isnan(end_lat), false) AS kept
  FROM ride_events
), k AS (
  SELECT *, epoch_ms(event_time) AS event_ms,
    CAST(least(floor((CAST(lon AS DOUBLE) + 74.3125) * 512), 319)
       + 320 * least(floor((40.9375 - CAST(lat AS DOUBLE)) * 512), 255) AS INTEGER) AS cell_id
  FROM e WHERE kept
), w AS (
  SELECT k.*, (event_ms // 300000 + i) * 300000 AS window_end_ms
  FROM k, (VALUES (1), (2), (3)) AS t(i) WHERE event_ms IS NOT NULL
), counts AS (
  SELECT cell_id, window_end_ms, is_start, count(*) AS cnt FROM w GROUP BY ALL
)
"""

RIDE_GEOFENCE_FILTER_SQL = _EVENTS_SQL + """
SELECT ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, ingest_time
FROM e WHERE kept"""

RIDE_EVENT_LOCATION_SQL = _EVENTS_SQL + "SELECT ride_id, is_start, ingest_time, lon, lat FROM e"

RIDE_EVENT_TIME_SQL = _EVENTS_SQL + """
SELECT ride_id, is_start, ingest_time, event_time, epoch_ms(event_time) AS event_ms FROM e"""

GRID_CELL_ASSIGN_SQL = _EVENTS_SQL + "SELECT ride_id, is_start, event_time, cell_id FROM k"

GRID_CELL_CENTER_SQL = _EVENTS_SQL + """
SELECT DISTINCT cell_id,
  CAST(-74.3125 + (cell_id % 320 + 0.5) / 512 AS FLOAT) AS lon,
  CAST(40.9375 - (cell_id // 320 + 0.5) / 512 AS FLOAT) AS lat
FROM k"""

SLIDING_WINDOW_ASSIGN_SQL = _EVENTS_SQL + """
SELECT ride_id, is_start, event_time,
  make_timestamptz((window_end_ms - 900000) * 1000) AS window_start,
  make_timestamptz(window_end_ms * 1000) AS window_end
FROM w"""

CELL_WINDOW_COUNT_SQL = _EVENTS_SQL + "SELECT * FROM counts"

COUNT_THRESHOLD_FILTER_SQL = _EVENTS_SQL + "SELECT * FROM counts WHERE cnt >= 20"

POPULAR_PLACES_SQL = _EVENTS_SQL + """
SELECT CAST(-74.3125 + (cell_id % 320 + 0.5) / 512 AS FLOAT) AS lon,
       CAST(40.9375 - (cell_id // 320 + 0.5) / 512 AS FLOAT) AS lat,
       window_end_ms, is_start, cnt
FROM counts WHERE cnt >= 20"""

POPULAR_PLACES_TUMBLING_SQL = _EVENTS_SQL + """
SELECT CAST(-74.3125 + (cell_id % 320 + 0.5) / 512 AS FLOAT) AS lon,
       CAST(40.9375 - (cell_id // 320 + 0.5) / 512 AS FLOAT) AS lat,
       (event_ms // 900000 + 1) * 900000 AS window_end_ms, is_start, count(*) AS cnt
FROM k WHERE event_ms IS NOT NULL
GROUP BY cell_id, window_end_ms, is_start HAVING count(*) >= 20"""

POPULAR_PLACES_DEDUP_SQL = _EVENTS_SQL + """
SELECT CAST(-74.3125 + (cell_id % 320 + 0.5) / 512 AS FLOAT) AS lon,
       CAST(40.9375 - (cell_id // 320 + 0.5) / 512 AS FLOAT) AS lat,
       window_end_ms, is_start, count(DISTINCT ride_id) AS cnt
FROM w GROUP BY cell_id, window_end_ms, is_start HAVING count(DISTINCT ride_id) >= 20"""

GROUPED_SUM_SQL = _EVENTS_SQL + """
SELECT cell_id, is_start, CAST(sum(passenger_cnt) AS BIGINT) AS passengers, count(*) AS events
FROM k GROUP BY cell_id, is_start"""

RIDE_VALIDATION_SUMMARY_SQL = _EVENTS_SQL + """
SELECT CASE WHEN event_time IS NULL THEN 'no_event_time'
            WHEN start_lon IS NULL OR start_lat IS NULL OR end_lon IS NULL OR end_lat IS NULL
              OR isnan(start_lon) OR isnan(start_lat) OR isnan(end_lon) OR isnan(end_lat) THEN 'bad_point'
            WHEN NOT kept THEN 'outside_box' ELSE 'ok' END AS status,
       is_start, count(*) AS rows
FROM e GROUP BY ALL"""

RIDE_EVENT_DEDUP_SQL = """
SELECT ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt,
       min(ingest_time) AS ingest_time
FROM ride_events GROUP BY ALL"""

RUNNING_KEYED_SUM_SQL = _EVENTS_SQL + """
SELECT cell_id, ride_id, is_start, ingest_time,
  CAST(sum(coalesce(passenger_cnt, 0)) OVER (PARTITION BY cell_id ORDER BY ingest_time, ride_id, is_start
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM k"""


_TRIPS_SQL = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY ride_id, is_start ORDER BY ingest_time, start_time NULLS FIRST,
      end_time NULLS FIRST, start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST, end_lat NULLS FIRST,
      passenger_cnt NULLS FIRST) AS nth,
    CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon, CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
  FROM ride_events
), k AS (
  SELECT *, CASE WHEN lon BETWEEN -74.3125 AND -73.6875 AND lat BETWEEN 40.4375 AND 40.9375 THEN
      CAST(least(floor((CAST(lon AS DOUBLE) + 74.3125) * 512), 319)
        + 320 * least(floor((40.9375 - CAST(lat AS DOUBLE)) * 512), 255) AS INTEGER) END AS cell_id
  FROM e WHERE nth = 1
), trips AS (
  SELECT ride_id,
    CASE WHEN x.ride_id IS NULL THEN 'no_end' WHEN s.ride_id IS NULL THEN 'no_start' ELSE 'complete' END AS status,
    s.start_time AS pickup_time, x.end_time AS dropoff_time,
    CAST(floor((epoch_us(x.end_time) - epoch_us(s.start_time)) / 1000000) AS BIGINT) AS duration_s,
    s.cell_id AS pickup_cell, x.cell_id AS dropoff_cell, coalesce(s.passenger_cnt, x.passenger_cnt) AS passenger_cnt
  FROM (SELECT * FROM k WHERE is_start) s FULL JOIN (SELECT * FROM k WHERE NOT is_start) x USING (ride_id)
)
"""

RIDE_TRIPS_SQL = _TRIPS_SQL + "SELECT * FROM trips"

TRIP_FLOWS_SQL = _TRIPS_SQL + """
SELECT pickup_cell, dropoff_cell, count(*) AS trips,
  count(*) / sum(count(*)) OVER (PARTITION BY pickup_cell) AS share,
  CAST(median(duration_s) FILTER (duration_s >= 0) AS DOUBLE) AS median_s
FROM trips WHERE pickup_cell IS NOT NULL AND dropoff_cell IS NOT NULL GROUP BY pickup_cell, dropoff_cell"""
