"""Structured Streaming jobs: equality with batch results, restarts and the watermark."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ridestream.plans import rides as PR
from ridestream.plans import text as PT
from ridestream.schemas import RIDE
from ridestream.sinks.tables import read_appended, read_latest
from ridestream.streaming import rides as SR
from ridestream.streaming import words as SW
from ridestream.streaming.runner import run_to_end

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cleansing_stream_equals_geofence(spark, small):
    assert rows_of(SR.ride_cleansing_stream(spark, small)) == rows_of(PR.ride_geofence_filter(spark, small))


def test_running_word_count_equals_word_count(spark, small):
    assert rows_of(SW.running_word_count(spark, small)) == rows_of(PT.word_totals(spark, small))


def test_running_keyed_sum_stream_equals_batch(spark, small):
    assert rows_of(SR.running_keyed_sum(spark, small)) == rows_of(PR.running_keyed_sum(spark, small))


def test_topic_archive_holds_each_message_once(spark, small):
    from ridestream.plans.topic import ride_topic_ingest
    assert rows_of(SR.ride_topic_archive(spark, small)) == rows_of(ride_topic_ingest(spark, small))


def land(spark, folder, batches, schema):
    """Write each batch as its own Parquet file, in order of modification time."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:04d}")
        time.sleep(1.1)


def test_per_record_counts_across_batches_and_restart(spark, tmp_path):
    src, run_folder = str(tmp_path / "in"), str(tmp_path / "run")
    out = f"{run_folder}/occurrences"
    schema = "line_id bigint, value string"

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        SW.word_sums_stream(stream, run_folder).awaitTermination()
        SW.per_occurrence_stream(spark, run_folder).awaitTermination()

    land(spark, src, [[(1, "to be to")]], schema)
    run()
    first = sorted(map(tuple, read_appended(spark, out, SW.TOTALS_SCHEMA).collect()))
    assert first == [("be", 1), ("to", 1), ("to", 2)]
    spark.createDataFrame([(2, "To")], schema).coalesce(1).write.parquet(f"{src}/part=0001")
    run()
    run()
    got = sorted(map(tuple, read_appended(spark, out, SW.TOTALS_SCHEMA).collect()))
    assert got == [("be", 1), ("to", 1), ("to", 2), ("to", 3)]


def test_update_mode_totals_survive_restart(spark, tmp_path):
    src, totals = str(tmp_path / "in"), str(tmp_path / "totals")
    schema = "line_id bigint, value string"

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        SW.running_totals_stream(stream, totals, str(tmp_path / "ckpt")).awaitTermination()

    land(spark, src, [[(1, "to be to")]], schema)
    run()
    spark.createDataFrame([(2, "to")], schema).coalesce(1).write.parquet(f"{src}/part=0001")
    run()
    run()
    assert sorted(map(tuple, read_latest(spark, totals, ["word"], SW.TOTALS_SCHEMA).collect())) == [("be", 1), ("to", 3)]


def _ride(cell_lon, minute, second=0.0, ride_id=1, inside=True):
    t = T0 + dt.timedelta(minutes=minute, seconds=second)
    lon = cell_lon if inside else -72.0
    return (ride_id, True, t, t, lon, 40.75, lon, 40.75, 1)


A_LON, Z_LON = -74.0, -73.9


def _watermark_stream(spark, tmp_path, batches):
    src = str(tmp_path / "in")
    land(spark, src, batches, RIDE)
    stream = spark.readStream.schema(RIDE).option("maxFilesPerTrigger", "1").parquet(src)
    counts = SR.watermarked_cell_counts(stream)
    out = str(tmp_path / "counts")
    from ridestream.sinks.tables import append_partition
    run_to_end(counts, lambda df, bid: append_partition(df, out, "batch_id", bid), str(tmp_path / "ckpt"))
    return read_appended(spark, out, "cell_id int, window_end_ms bigint, is_start boolean, cnt bigint")


@pytest.mark.parametrize("batches,expected", [
    ([[_ride(A_LON, 1)]], {}),
    ([[_ride(A_LON, 1)], [_ride(Z_LON, 6)]], {5: 1}),
    ([[_ride(A_LON, 1)], [_ride(Z_LON, 17)], [_ride(Z_LON, 17, 1)], [_ride(A_LON, 2)], [_ride(Z_LON, 120)]],
     {5: 1, 10: 1, 15: 1}),
    ([[_ride(A_LON, 1), _ride(A_LON, 120, inside=False)]], {5: 1, 10: 1, 15: 1}),
], ids=["no_flush", "watermark_on_window_end", "fully_late", "rejected_ride_moves_watermark"])
def test_spark_watermark_stream(spark, tmp_path, batches, expected):
    from ridestream.functions import geo
    got = _watermark_stream(spark, tmp_path, batches)
    a_cell = spark.createDataFrame([(A_LON, 40.75)], "lon float, lat float").select(
        geo.cell_id("lon", "lat").alias("c")).first().c
    base = int(T0.timestamp() * 1000)
    counts = {(r.window_end_ms - base) // 60000: r.cnt for r in got.filter(F.col("cell_id") == a_cell).collect()}
    assert counts == expected


def test_archive_stores_each_message_once_across_batches(spark, tmp_path):
    src, archive = str(tmp_path / "in"), str(tmp_path / "archive")
    schema = "msg_partition int, msg_offset bigint, msg_time timestamp, topic string, msg_key binary, value binary"
    t = dt.datetime(2025, 6, 2, tzinfo=UTC)

    def msg(offset, ride_id):
        return (0, offset, t, "cleansedRides", None, bytearray(f'{{"ride_id":{ride_id},"is_start":true}}'.encode()))

    # the second file repeats offset 2, as a re-delivered message would
    land(spark, src, [[msg(1, 10), msg(2, 20)], [msg(2, 20), msg(3, 30)]], schema)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        SR.archive_topic(stream, archive, str(tmp_path / "quarantine"), str(tmp_path / "ckpt")).awaitTermination()

    run()
    run()
    got = sorted((r.msg_offset, r.ride_id) for r in read_appended(spark, archive, SR.ARCHIVE_SCHEMA).collect())
    assert got == [(1, 10), (2, 20), (3, 30)]
