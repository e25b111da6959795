"""Operators on small inputs built here, including odd rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from ridestream.functions import geo
from ridestream.operators import rides as R
from ridestream.operators import windows as W
from ridestream.schemas import RIDE, RIDE_EVENT
from ridestream.settings import Windows

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def ride(ride_id, slon, slat, elon, elat, is_start=True, t=T0, passengers=3):
    return (ride_id, is_start, t, t, slon, slat, elon, elat, passengers)


def rides_df(spark, rows):
    return spark.createDataFrame(rows, RIDE)


def test_geofence_keeps_box_corners_and_drops_odd_points(spark):
    # Made-up rides for the test: two on the box corners, the rest with odd points.
    rows = [
        ride(1, -73.6875, 40.9375, -74.3125, 40.4375),   # north-east start, south-west end: kept
        ride(2, -73.6875, 40.9375, -74.3125, 40.4375),   # repeated id: kept
        ride(2, -72.6875, 40.9375, -74.3125, 40.4375),   # start east of the box
        ride(3, -74.0, 40.75, -74.0, 41.5),              # only the end outside
        ride(4, None, 40.75, -74.0, 40.75),              # null coordinate
        ride(5, float("nan"), 40.75, -74.0, 40.75),      # NaN coordinate
        ride(6, 40.75, -74.0, -74.0, 40.75),             # swapped longitude and latitude
    ]
    kept = R.geofence(rides_df(spark, rows))
    assert sorted(r.ride_id for r in kept.collect()) == [1, 2]
    assert R.geofence(kept).count() == kept.count()


def test_grid_cells_and_centres(spark):
    points = [(-74.3125, 40.9375, 0), (-73.6875, 40.9375, 319), (-73.6875, 40.4375, 81919), (-74.0, 40.75, 30880)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b, _ in points], "lon float, lat float")
    got = [r.c for r in df.select(geo.cell_id("lon", "lat").alias("c")).collect()]
    assert got == [c for _, _, c in points]
    centre = spark.createDataFrame([(30880,)], "cell_id int")
    row = R.cell_centers(centre).first()
    assert (row.lon, row.lat) == (-73.9990234375, 40.7490234375)
    # every centre maps back to its own cell
    cells = spark.range(0, 81920, 97).select(F.col("id").cast("int").alias("cell_id"))
    back = R.cell_centers(cells).select("cell_id", geo.cell_id("lon", "lat").alias("again"))
    assert back.filter(F.col("cell_id") != F.col("again")).count() == 0


def _counts(spark, rows, threshold=None):
    events = R.cell_events(rides_df(spark, rows))
    counts = W.count_cell_windows(events)
    if threshold is not None:
        counts = W.popular(counts, threshold)
    return sorted((r.window_end_ms, r.cnt) for r in counts.collect())


def test_windows_are_half_open(spark):
    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    def ms(minutes):
        return int((T0 + dt.timedelta(minutes=minutes)).timestamp() * 1000)

    just_before = ride(1, -74.0, 40.75, -74.0, 40.75, t=at(299.999))
    on_edge = ride(2, -74.0, 40.75, -74.0, 40.75, t=at(300))
    assert [e for e, _ in _counts(spark, [just_before])] == [ms(5), ms(10), ms(15)]
    assert [e for e, _ in _counts(spark, [on_edge])] == [ms(10), ms(15), ms(20)]


def test_threshold_is_inclusive_and_kinds_separate(spark):
    t = T0 + dt.timedelta(minutes=1)
    twenty = [ride(i, -74.0, 40.75, -74.0, 40.75, t=t) for i in range(20)]
    assert [c for _, c in _counts(spark, twenty, 20)] == [20, 20, 20]
    mixed = [ride(i, -74.0, 40.75, -74.0, 40.75, is_start=(i % 2 == 0), t=t) for i in range(38)]
    assert _counts(spark, mixed, 20) == []


@pytest.mark.parametrize("size,slide", [(15, 5), (15, 15), (10, 4)])
def test_repeated_rides_count_once_per_window(spark, size, slide):
    # made-up events: rides seen again at the same time, in the next windows, much later and before 1970
    minutes = [(1, 0), (1, 0), (1, 3), (1, 9), (1, 31), (2, 4), (2, 5), (2, 19), (3, -7), (3, -1), (None, 2), (4, None)]
    rows = [(ride, cell, True, None if m is None else dt.datetime.fromtimestamp(60 * (m + cell), UTC))
            for cell in (0, 2) for ride, m in minutes]
    events = spark.createDataFrame(rows, "ride_id bigint, cell_id int, is_start boolean, event_time timestamp")
    expected = {}
    for cell in (0, 2):
        for start in range(-10 * slide, 10 * slide, slide):
            rides = {r for r, m in minutes if None not in (r, m) and start <= m + cell < start + size}
            if rides:
                expected[cell, (start + size) * 60_000] = len(rides)
    counts = W.distinct_rides_per_window(events, Windows(size_ms=size * 60_000, slide_ms=slide * 60_000)).collect()
    assert len(counts) == len(expected) and {(r.cell_id, r.window_end_ms): r.cnt for r in counts} == expected


def test_validation_status_order(spark):
    rows = [
        (1, True, None, None, -74.0, 40.75, -74.0, 40.75, 1),       # no event time
        (2, True, T0, None, None, 40.75, -74.0, 40.75, 1),          # bad point
        (3, False, T0, T0, -74.0, 40.75, -74.0, 41.0, 1),           # outside
        (4, False, T0, T0, -74.0, 40.75, -74.0, 40.75, None),       # ok
    ]
    got = {r.ride_id: r.s for r in rides_df(spark, rows).select("ride_id", R.validation_status().alias("s")).collect()}
    assert got == {1: "no_event_time", 2: "bad_point", 3: "outside_box", 4: "ok"}


def test_running_passengers_across_buckets(spark):
    rows = []
    for i in range(30):
        t = T0 + dt.timedelta(minutes=7 * i)
        rows.append((i, True, t, t, -74.0, 40.75, -74.0, 40.75, None if i % 5 == 0 else i % 4 - 1, t))
    df = spark.createDataFrame(rows, RIDE_EVENT)
    got = sorted((r.ingest_time, r.total) for r in R.running_passengers(df).collect())
    total, want = 0, []
    for i in range(30):
        total += 0 if i % 5 == 0 else i % 4 - 1
        want.append(total)
    assert [t for _, t in got] == want


def test_dedup_keeps_first_arrival_and_nan_rows(spark):
    schema = RIDE_EVENT
    a = (1, True, T0, None, float("nan"), 40.75, -74.0, 40.75, None)
    rows = [a + (T0 + dt.timedelta(minutes=2),), a + (T0 + dt.timedelta(minutes=1),),
            (1, True, T0, None, -74.0, 40.75, -74.0, 40.75, None, T0)]
    out = R.dedup_events(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 2
    nan_row = [r for r in out if math.isnan(r.start_lon)][0]
    assert nan_row.ingest_time.replace(tzinfo=UTC) == T0 + dt.timedelta(minutes=1)


def test_search_document_shape(spark):
    from ridestream.sinks.search_index import place_documents
    place = spark.createDataFrame([(-73.9892578125, 40.7490234375, 1704067800000, True, 24)],
                                  "lon float, lat float, window_end_ms bigint, is_start boolean, cnt bigint")
    doc = place_documents(place).first().asDict()
    assert doc == {"time": "1704067800000", "location": "40.749023,-73.98926", "isStart": "true", "cnt": "24"}


def test_bulks_of_ten_and_stable_ids(spark, tmp_path, monkeypatch):
    from ridestream.sinks import search_index as S
    docs = spark.createDataFrame([(str(1704067800000 + i), "40.749023,-73.98926", "true", "24") for i in range(25)],
                                 "time string, location string, isStart string, cnt string").coalesce(1)
    with_ids = S.with_doc_ids(docs)
    folder = f"file://{tmp_path}/index"
    S.send_documents(with_ids, S.IndexTarget(folder=folder))
    S.send_documents(with_ids, S.IndexTarget(folder=folder))
    requests = spark.read.parquet(folder).collect()
    assert sorted(r.actions for r in requests) == [5, 5, 10, 10, 10, 10]
    metas = [json.loads(line)["index"] for r in requests for line in r.body.splitlines()[0::2]]
    assert {m["_index"] for m in metas} == {"nyc-places"} and len(metas) == 50 and len({m["_id"] for m in metas}) == 25

    sent = []  # what would go to a search cluster, which fails once
    monkeypatch.setattr(S.time, "sleep", lambda _: None)
    monkeypatch.setattr(S, "_failure", lambda body, _: None if sent.append(body) or len(sent) > 1 else "busy")
    told = S.SearchIndexWriter(S.IndexTarget(url="http://index")).write(iter(with_ids.collect()))
    assert (told.requests, told.documents) == (3, 25)
    assert sorted(sent[1:]) == sorted({r.body for r in requests}) and sent[0] == sent[1]
