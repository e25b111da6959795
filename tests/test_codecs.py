"""Ride CSV lines and topic messages: validation, typing and round trips."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ridestream.functions.codec import encode_ride_json
from ridestream.sources.ride_files import classify_ride_lines
from ridestream.sources.topic import decoded_rides, undecodable

UTC = dt.timezone.utc

GOOD = "12,true,2025-06-02T00:38:23Z,2025-06-02T00:45:00Z,-73.989549,40.701001,-73.799853,40.602841,1"


def classify(spark, values):
    lines = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "path string, line_no bigint, value string")
    return {r.line_no: r for r in classify_ride_lines(lines).collect()}


def test_line_classes(spark):
    # Made-up file lines for the test, several deliberately malformed.
    lines = [
        GOOD,
        "ride_id,is_start,start_time,end_time,start_lon,start_lat,end_lon,end_lat,passenger_cnt",
        "", "   \r", " " + GOOD + " \r",
        "12,START,2025-06-02T00:38:23Z,,-73.9,40.7,-73.8,40.6,1",
        "12,true,2025-06-02T00:38:23Z,,-73.9,40.7,-73.8,40.6",
        "12,true,2025-06-02T00:38:23Z,,-73.9,40.7,-73.8,40.6,1,9",
        "12,true,2025-06-02T00:38:23Z,,abc,40.7,-73.8,40.6,1",
        "12,TRUE,2025-06-02 00:38:23.5+00:00,,NaN,,-73.8,40.6,",
        "12,false,2025-06-02T25:38:23Z,,-73.9,40.7,-73.8,40.6,1",
        ",true,2025-06-02T00:38:23Z,,-73.9,40.7,-73.8,40.6,1",
        "12,true,2025-06-02T00:38:23Z,,-73.9,40.7,-73.8,40.6,40000",
    ]
    got = classify(spark, lines)
    status = [got[i + 1].status for i in range(len(lines))]
    assert status == ["valid", "skipped", "skipped", "skipped", "valid", "invalid", "invalid", "invalid",
                      "invalid", "valid", "invalid", "invalid", "invalid"]
    assert [got[i].reason for i in (6, 7, 8, 9, 11, 12, 13)] == [
        "is_start", "field_count", "field_count", "start_lon", "start_time", "ride_id", "passenger_cnt"]
    odd = got[10]
    assert odd.is_start is True and odd.end_time is None and math.isnan(odd.start_lon)
    assert odd.start_lat is None and odd.passenger_cnt is None
    assert odd.start_time == dt.datetime(2025, 6, 2, 0, 38, 23, 500000, tzinfo=UTC).replace(tzinfo=None) or \
        odd.start_time.replace(tzinfo=UTC) == dt.datetime(2025, 6, 2, 0, 38, 23, 500000, tzinfo=UTC)


def messages(spark, texts):
    rows = [(0, i, dt.datetime(2025, 6, 2, tzinfo=UTC), "cleansedRides", None, None if t is None else bytearray(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_time timestamp, topic string, "
                                       "msg_key binary, value binary")


def test_message_decoding(spark):
    # Made-up topic payloads for the test, several deliberately truncated or corrupted.
    texts = [
        b'{"ride_id":1,"is_start":true,"start_time":"2025-06-02T00:00:01.5Z","end_time":null,'
        b'"start_lon":-73.96343,"start_lat":40.805673,"end_lon":-73.95,"end_lat":40.71,"passenger_cnt":"2"}',
        b'{"ride_id":2,"is_start":false,"start_time":"2025-06-02 00:00:01+00:00","end_time":"1970-01-01T00:00:00Z",'
        b'"start_lon":-73.9,"start_lat":40.8,"end_lon":-73.95,"end_lat":40.71,"producer":"x"}',
        b'{"ride_id":3,"is_start":"START","start_time":"2025-06-02T00:00:01Z"}',
        b'{"ride_id":"4","is_start":true}',
        b'{"ride_id":5,"is_start":true,"start_time":"2025-06-02T00:0',
        b'\xff\xfe\x00junk',
        None,
        b'[1,2]',
    ]
    msgs = messages(spark, texts)
    good = {r.ride_id: r for r in decoded_rides(msgs).collect()}
    assert sorted(good) == [1, 2]
    assert good[1].passenger_cnt == 2 and good[1].end_time is None
    assert good[2].passenger_cnt is None and good[2].end_time.year == 1970
    assert abs(good[1].start_lat - 40.805673) < 1e-5
    assert undecodable(msgs).count() == 6


def test_publish_round_trip(spark):
    from ridestream.schemas import RIDE
    t = dt.datetime(2025, 6, 2, 0, 1, 46, 7006, tzinfo=UTC)
    rows = [(1, True, t, None, float("nan"), 40.749023, -73.98926, 40.4375, None),
            (2, False, t, t, -74.3125, 40.9375, -73.6875, 40.60254, -1)]
    rides = spark.createDataFrame(rows, RIDE)
    encoded = rides.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                           F.current_timestamp().alias("msg_time"), encode_ride_json().cast("binary").alias("value"))
    back = {r.ride_id: r for r in decoded_rides(encoded).collect()}
    src = {r.ride_id: r for r in rides.collect()}
    for k in src:
        a, b = src[k].asDict(), back[k].asDict()
        for c in a:
            if isinstance(a[c], float) and math.isnan(a[c]):
                assert math.isnan(b[c])
            else:
                assert a[c] == b[c], (c, a[c], b[c])


def test_gzip_file_lines_keep_paths_and_numbers(spark, tmp_path):
    import gzip

    from ridestream.sources.ride_files import read_ride_file_lines

    day = tmp_path / "rides" / "date=2025-06-02"
    day.mkdir(parents=True)
    with gzip.open(day / "rides a+b.csv.gz", "wt", newline="") as fh:
        fh.write("ride_id,is_start\r\n" + GOOD + "\r\n\n" + GOOD)
    with gzip.open(day / "rides-2.csv.gz", "wt") as fh:
        fh.write(GOOD + "\n")
    got = sorted((r.path, r.line_no, r.value) for r in read_ride_file_lines(spark, str(tmp_path / "rides")).collect())
    assert got == [
        ("date=2025-06-02/rides a+b.csv.gz", 1, "ride_id,is_start\r"),
        ("date=2025-06-02/rides a+b.csv.gz", 2, GOOD + "\r"),
        ("date=2025-06-02/rides a+b.csv.gz", 3, ""),
        ("date=2025-06-02/rides a+b.csv.gz", 4, GOOD),
        ("date=2025-06-02/rides-2.csv.gz", 1, GOOD),
    ]


def test_json_of_one_object_only(spark):
    """Made-up messages: text after the object is an error, unknown and repeated fields are not."""
    good = '{"ride_id": 1, "is_start": true%s}'
    cases = {good % "": True, good % ', "x": 1, "x": 2': True, good % "" + " ": True, good % "" + " junk": False,
             good % "" + good % "": False, good % "" + "}": False, good % "" + "," + good % "": False}
    from ridestream.functions.codec import decode_ride_json
    from ridestream.session import prepare

    rows = prepare(spark).createDataFrame([(t.encode(),) for t in cases], "value binary")
    got = {bytes(r.value).decode(): r.ok for r in decode_ride_json(rows).selectExpr("value", "_ride.ok AS ok").collect()}
    assert got == cases
