"""Batch jobs over landed ride file lines (table ``ride_files``) and the cleansing job.

A job writes its results alone: rejected lines to the quarantine table, kept rides
to the tables and topics that it fills. Each of these reads and parses the lines
anew, which costs less than a parsed copy of all input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.functions import geo
from ridestream.operators import rides as R
from ridestream.operators import windows as W
from ridestream.session import prepare, run_dir
from ridestream.settings import POPULAR_THRESHOLD, RIDE_FIELDS
from ridestream.sinks.tables import overwrite_table
from ridestream.sinks.topic import Topic, publish, ride_messages
from ridestream.sources.ride_files import classify_ride_lines, lines_with_status, percent_decoded, read_ride_file_lines
from ridestream.sources.tables import read_table

RIDE_FILES = "ride_files"


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_ride_lines(read_table(prepare(spark), data_dir, RIDE_FILES))


def _valid(classified: DataFrame) -> DataFrame:
    return lines_with_status(classified, "valid").select("path", "line_no", *RIDE_FIELDS)


def quarantine(classified: DataFrame, folder: str) -> DataFrame:
    """Write invalid lines, as stored, to the quarantine table below ``folder``."""
    rejects = lines_with_status(classified, "invalid").select("path", "line_no", "value", "reason")
    return overwrite_table(rejects, f"{folder}/quarantine")


def ride_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of the ride files as typed rides; invalid lines go to quarantine."""
    classified, folder = _classified(spark, data_dir), run_dir(spark, "ride_file_scan")
    quarantine(classified, folder)
    return _valid(classified)


def ride_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of invalid ride file lines with their location, text and first failed check."""
    classified, folder = _classified(spark, data_dir), run_dir(spark, "ride_file_rejects")
    return quarantine(classified, folder)


def ride_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ride file: lines, skipped, valid, invalid and kept (valid and in the box)."""
    classified = _classified(spark, data_dir)
    status = F.col("status")
    kept = (status == "valid") & geo.both_in_box()
    return classified.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(status == "skipped", 1)).alias("skipped"),
        F.count(F.when(status == "valid", 1)).alias("valid"),
        F.count(F.when(status == "invalid", 1)).alias("invalid"),
        F.count(F.when(kept, 1)).alias("kept"),
    )


def cleanse(classified: DataFrame) -> DataFrame:
    """Valid rides with both endpoints in the box, with path and line number."""
    return R.geofence(_valid(classified))


def publish_cleansed(lines: DataFrame, folder: str, topic: Topic | None = None) -> DataFrame:
    """Cleanse ``lines`` (path, line_no, value) and publish the kept rides, each as one keyless JSON message.

    The kept rides are also a table below ``folder``, which is returned. A rerun
    replaces the tables below ``folder`` and publishes the rides again.
    """
    classified = classify_ride_lines(lines)
    quarantine(classified, folder)
    kept = overwrite_table(cleanse(classified), f"{folder}/kept")
    publish(ride_messages(kept), topic or Topic(folder=f"{folder}/topic"))
    return kept


def ride_cleansing(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Cleanse the landed ride file lines and publish the kept rides to the cleansed rides topic; returns the kept rows."""
    return publish_cleansed(read_table(prepare(spark), data_dir, RIDE_FILES), run_dir(spark, "ride_cleansing"), topic)


def ride_file_gzip_scan(spark: SparkSession, folder: str, glob: str = "*.gz") -> DataFrame:
    """Valid rides from real headerless CSV files (gzip or plain) below ``folder``.

    Files written by Spark with one folder per original path (``path=<path>``)
    are reported under that original path; other files under their path below
    ``folder``. Invalid lines go to a quarantine table below the work root.
    """
    out = run_dir(prepare(spark), "ride_file_gzip_scan")
    lines = read_ride_file_lines(spark, folder, glob)
    original = F.regexp_extract("path", r"(?:^|/)path=([^/]+)/", 1)
    lines = lines.withColumn("path", F.when(original != "", percent_decoded(original)).otherwise(F.col("path")))
    classified = classify_ride_lines(lines)
    quarantine(classified, out)
    return _valid(classified)


def ride_cleansing_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Cleanse ride file lines into a rides table; a rerun replaces the table's content."""
    classified, folder = _classified(spark, data_dir), run_dir(spark, "ride_cleansing_table")
    quarantine(classified, folder)
    target = table or f"{folder}/rides"
    return overwrite_table(cleanse(classified).select(*RIDE_FIELDS), target)


def popular_places_from_files(spark: SparkSession, data_dir: str, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Cleanse ride files, hand the kept rides over the topic, and find popular places in them."""
    from ridestream.plans.topic import ingest
    classified, folder = _classified(spark, data_dir), run_dir(spark, "popular_places_from_files")
    quarantine(classified, folder)
    topic = Topic(folder=f"{folder}/topic")
    publish(ride_messages(cleanse(classified)), topic)
    rides = ingest(spark, topic, f"{folder}/places_job").rides(spark)
    counts = W.count_cell_windows(R.cell_events(rides))
    return W.to_places(W.popular(counts, threshold))


# Reference SQL (DuckDB): every line classified, with the first failed check
# of an invalid line, as the jobs above do.
_TRIM = r"'^[ \t\r]+|[ \t\r]+$'"
_TIME = r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|\+00:00)?$'"


def _time_sql(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_TIME}) "
            f"THEN TRY_CAST(regexp_replace({x}, {_TIME}, '\\1T\\2Z') AS TIMESTAMPTZ) END")


def _coord_sql(x: str) -> str:
    return (f"CASE WHEN {x} = 'NaN' THEN CAST('NaN' AS FLOAT) "
            rf"WHEN regexp_matches({x}, '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST({x} AS FLOAT) END")


CLASSIFIED_LINES_SQL = f"""
WITH l AS (
  SELECT path, line_no, value, regexp_replace(value, {_TRIM}, '', 'g') AS t FROM ride_files
), f AS (
  SELECT *, len(string_split(t, ',')) AS n,
         list_transform(string_split(t, ','), lambda x: regexp_replace(x, {_TRIM}, '', 'g')) AS fs
  FROM l
), v AS (
  SELECT path, line_no, value, t, n, fs,
    CASE WHEN regexp_matches(fs[1], '^[+-]?[0-9]+$') THEN TRY_CAST(fs[1] AS BIGINT) END AS ride_id,
    CASE lower(fs[2]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_start,
    {_time_sql('fs[3]')} AS start_time,
    {_time_sql('fs[4]')} AS end_time,
    {_coord_sql('fs[5]')} AS start_lon,
    {_coord_sql('fs[6]')} AS start_lat,
    {_coord_sql('fs[7]')} AS end_lon,
    {_coord_sql('fs[8]')} AS end_lat,
    CASE WHEN regexp_matches(fs[9], '^[+-]?[0-9]+$') THEN TRY_CAST(fs[9] AS SMALLINT) END AS passenger_cnt
  FROM f
), r AS (
  SELECT *,
    CASE WHEN n <> 9 THEN 'field_count'
         WHEN ride_id IS NULL THEN 'ride_id'
         WHEN is_start IS NULL THEN 'is_start'
         WHEN fs[3] <> '' AND start_time IS NULL THEN 'start_time'
         WHEN fs[4] <> '' AND end_time IS NULL THEN 'end_time'
         WHEN fs[5] <> '' AND start_lon IS NULL THEN 'start_lon'
         WHEN fs[6] <> '' AND start_lat IS NULL THEN 'start_lat'
         WHEN fs[7] <> '' AND end_lon IS NULL THEN 'end_lon'
         WHEN fs[8] <> '' AND end_lat IS NULL THEN 'end_lat'
         WHEN fs[9] <> '' AND passenger_cnt IS NULL THEN 'passenger_cnt' END AS reason
  FROM v
), c AS (
  SELECT *, CASE WHEN t = '' OR fs[1] = 'ride_id' THEN 'skipped'
                 WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS status,
    coalesce(start_lon >= CAST(-74.3125 AS FLOAT) AND start_lon <= CAST(-73.6875 AS FLOAT)
      AND start_lat >= CAST(40.4375 AS FLOAT) AND start_lat <= CAST(40.9375 AS FLOAT)
      AND end_lon >= CAST(-74.3125 AS FLOAT) AND end_lon <= CAST(-73.6875 AS FLOAT)
      AND end_lat >= CAST(40.4375 AS FLOAT) AND end_lat <= CAST(40.9375 AS FLOAT)
      AND NOT isnan(start_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lon) AND NOT isnan(end_lat), false) AS in_box
  FROM r
)
"""

_RIDE_COLUMNS = "ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt"

RIDE_FILE_SCAN_SQL = CLASSIFIED_LINES_SQL + f"SELECT path, line_no, {_RIDE_COLUMNS} FROM c WHERE status = 'valid'"

RIDE_FILE_REJECTS_SQL = CLASSIFIED_LINES_SQL + "SELECT path, line_no, value, reason FROM c WHERE status = 'invalid'"

RIDE_FILE_QUALITY_SQL = CLASSIFIED_LINES_SQL + """
SELECT path, count(*) AS lines, count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'valid') AS valid, count(*) FILTER (WHERE status = 'invalid') AS invalid,
       count(*) FILTER (WHERE status = 'valid' AND in_box) AS kept
FROM c GROUP BY path"""

RIDE_CLEANSING_SQL = CLASSIFIED_LINES_SQL + f"""
SELECT path, line_no, {_RIDE_COLUMNS} FROM c WHERE status = 'valid' AND in_box"""

RIDE_CLEANSING_TABLE_SQL = CLASSIFIED_LINES_SQL + f"SELECT {_RIDE_COLUMNS} FROM c WHERE status = 'valid' AND in_box"
