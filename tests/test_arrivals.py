"""Watermark jobs against a brute-force, group-by-group simulation in pandas."""

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest

from ridestream.plans import arrivals as A

WEST, EAST, SOUTH, NORTH = -74.3125, -73.6875, 40.4375, 40.9375


def _in_box(lon, lat):
    lon, lat = lon.astype("float32"), lat.astype("float32")
    return ((lon >= np.float32(WEST)) & (lon <= np.float32(EAST)) & (lat >= np.float32(SOUTH))
            & (lat <= np.float32(NORTH))).fillna(False).astype(bool)


def simulate(rides: pd.DataFrame, group: pd.Series) -> pd.DataFrame:
    """Process arrival groups one after another, as a stream would."""
    df = rides.copy()
    t = df["start_time"].where(df["is_start"], df["end_time"])
    df["event_ms"] = t.map(lambda x: None if pd.isna(x) else int(pd.Timestamp(x).value // 1_000_000))
    df["group"] = group
    df["kept"] = _in_box(df["start_lon"], df["start_lat"]) & _in_box(df["end_lon"], df["end_lat"])
    lon = df["start_lon"].where(df["is_start"], df["end_lon"]).astype("float64")
    lat = df["start_lat"].where(df["is_start"], df["end_lat"]).astype("float64")
    x = np.minimum(np.floor((lon + 74.3125) * 512), 319)
    y = np.minimum(np.floor((40.9375 - lat) * 512), 255)
    df["cell_id"] = (x + 320 * y).where(df["kept"])
    running, marks = None, {}
    for g in sorted(df["group"].unique()):
        marks[g] = None if running is None else running - 60_000
        top = df.loc[df["group"] == g, "event_ms"].dropna()
        if len(top):
            running = int(top.max()) if running is None else max(running, int(top.max()))
    df["watermark_ms"] = df["group"].map(marks)
    df["final_ms"] = None if running is None else running - 60_000

    def late(row):
        if row.event_ms is None or pd.isna(row.event_ms):
            return None
        if row.watermark_ms is None or pd.isna(row.watermark_ms):
            return 0
        return sum(1 for i in (1, 2, 3) if (int(row.event_ms) // 300_000 + i) * 300_000 <= row.watermark_ms)
    df["late_windows"] = df.apply(late, axis=1)
    return df


def emitted(sim: pd.DataFrame) -> set:
    out = {}
    final = sim["final_ms"].iloc[0]
    for row in sim[sim["kept"] & sim["event_ms"].notna()].itertuples():
        for i in (1, 2, 3):
            end = (int(row.event_ms) // 300_000 + i) * 300_000
            if (row.watermark_ms is None or pd.isna(row.watermark_ms) or end > row.watermark_ms) and end <= final:
                key = (int(row.cell_id), end, bool(row.is_start))
                out[key] = out.get(key, 0) + 1
    return {(k[0], k[1], k[2], v) for k, v in out.items()}


@pytest.fixture(scope="module")
def landed(small):
    rides = pd.read_parquet(f"{small}/ride_events.parquet")
    return rides, simulate(rides, rides["ingest_time"].dt.floor("min"))


def test_watermark_per_event(spark, small, landed):
    _, sim = landed
    got = A.watermark_late_data(spark, small).toPandas()
    want = sim[sim["event_ms"].notna()]
    assert len(got) == len(want)
    assert got["late_windows"].value_counts().to_dict() == want["late_windows"].astype(int).value_counts().to_dict()
    got_wm = got["watermark"].map(lambda x: None if pd.isna(x) else int(pd.Timestamp(x).value // 1_000_000))
    assert sorted(got_wm.dropna().astype(int)) == sorted(want["watermark_ms"].dropna().astype(int))


def test_late_drop_counts(spark, small, landed):
    _, sim = landed
    got = A.late_drop_counts(spark, small).toPandas()
    late = sim["kept"] & sim["event_ms"].notna() & (sim["late_windows"].fillna(0) > 0)
    want = sim.assign(late=late, dropped=sim["late_windows"].where(late, 0)).groupby("group").agg(
        rows=("late", "size"), late_rows=("late", "sum"), dropped=("dropped", "sum"))
    assert len(got) == len(want)
    assert int(got["rows"].sum()) == int(want["rows"].sum())
    assert int(got["late_rows"].sum()) == int(want["late_rows"].sum())
    assert int(got["dropped"].sum()) == int(want["dropped"].sum())


def test_emitted_window_counts(spark, small, landed):
    _, sim = landed
    got = {(r.cell_id, r.window_end_ms, r.is_start, r.cnt) for r in A.cell_window_count_stream(spark, small).collect()}
    assert got == emitted(sim)


RIDE_SCHEMA = ("ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, "
               "end_lon float, end_lat float, passenger_cnt smallint, ingest_time timestamp")


@pytest.fixture(scope="module")
def odd_feed(spark, tmp_path_factory):
    """A pickup that came 25 times at 12:01, some without time or place, one at 13:00, then the first one again."""
    at = lambda minute: dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    pickup = lambda time, lon, arrived: (1, True, time, None, lon, 40.7, -74.0, 40.7, 1, at(arrived))
    rows = [*[pickup(at(1), -74.0, 1)] * 25, pickup(None, -74.0, 1), pickup(at(1), None, 1), pickup(at(1), float("nan"), 1),
            pickup(at(60), -80.0, 60), pickup(at(1), -74.0, 61)]
    folder = str(tmp_path_factory.mktemp("odd"))
    spark.createDataFrame(rows, RIDE_SCHEMA).write.parquet(f"{folder}/ride_events.parquet")
    return folder


def test_interrupted_snapshot_is_written_again(spark, tmp_path):
    from ridestream.sinks.tables import KeyedTable

    table = KeyedTable(spark, str(tmp_path / "t"), ["word"], "word string, cnt bigint")
    one = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    table.merge(one, "batch-0", combine="add")
    for marker in (tmp_path / "t").glob("v=*/_SUCCESS"):
        marker.unlink()  # as an interrupted write leaves it
    assert table.merge(one, "batch-0", combine="add") and not table.merge(one, "batch-0", combine="add")
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
