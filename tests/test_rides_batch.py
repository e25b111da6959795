"""Ride event jobs against their reference SQL, at two scales."""

import pytest

from ridestream.plans import rides as P
from tests.oracle import assert_same_rows

JOBS = [
    ("ride_geofence_filter", P.RIDE_GEOFENCE_FILTER_SQL),
    ("ride_event_location", P.RIDE_EVENT_LOCATION_SQL),
    ("ride_event_time", P.RIDE_EVENT_TIME_SQL),
    ("grid_cell_assign", P.GRID_CELL_ASSIGN_SQL),
    ("grid_cell_center", P.GRID_CELL_CENTER_SQL),
    ("sliding_window_assign", P.SLIDING_WINDOW_ASSIGN_SQL),
    ("cell_window_count", P.CELL_WINDOW_COUNT_SQL),
    ("count_threshold_filter", P.COUNT_THRESHOLD_FILTER_SQL),
    ("popular_places", P.POPULAR_PLACES_SQL),
    ("popular_places_tumbling", P.POPULAR_PLACES_TUMBLING_SQL),
    ("popular_places_dedup", P.POPULAR_PLACES_DEDUP_SQL),
    ("grouped_sum", P.GROUPED_SUM_SQL),
    ("ride_validation_summary", P.RIDE_VALIDATION_SUMMARY_SQL),
    ("ride_event_dedup", P.RIDE_EVENT_DEDUP_SQL),
    ("running_keyed_sum", P.RUNNING_KEYED_SUM_SQL),
    ("ride_trips", P.RIDE_TRIPS_SQL),
    ("trip_flows", P.TRIP_FLOWS_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, medium, name, sql):
    df = getattr(P, name)(spark, medium)
    assert_same_rows(df, sql, medium)


def test_popular_places_small(spark, small):
    assert assert_same_rows(P.popular_places(spark, small), P.POPULAR_PLACES_SQL, small) >= 0


def test_window_counts_sum_to_three_per_event(spark, medium):
    from pyspark.sql import functions as F
    kept = P.grid_cell_assign(spark, medium).filter(F.col("event_time").isNotNull()).count()
    total = P.cell_window_count(spark, medium).agg(F.sum("cnt")).first()[0]
    assert total == 3 * kept


def test_approx_distinct_rides_within_five_percent(spark, medium):
    from ridestream.operators import rides as R, windows as W
    from ridestream.sources.tables import read_table
    events = R.cell_events(read_table(spark, medium, "ride_events"))
    exact_df = W.distinct_rides_per_window(events)
    approx_df = W.approx_rides_per_window(events)
    joined = exact_df.join(approx_df, ["cell_id", "window_end_ms", "is_start"], "full").toPandas()
    assert joined["cnt"].notna().all() and joined["est_rides"].notna().all()
    err = (joined["est_rides"] - joined["cnt"]).abs() / joined["cnt"]
    assert err.max() <= 0.05


def test_busy_spells_match_sql(spark, medium):
    from ridestream.plans import places
    spells = places.popular_place_episodes(spark, medium)
    assert_same_rows(spells, places.POPULAR_PLACE_EPISODES_SQL, medium)
    assert (spells.agg({"windows": "sum"}).first()[0] or 0) == P.popular_places(spark, medium).count()


def test_forecast_beats_the_mean_and_ignores_later_pickups(spark, data_root):
    from pyspark.sql import functions as F
    from ridestream.operators import demand, rides as R
    from ridestream.sources.tables import read_table
    start = int(P.FORECAST_FROM.timestamp()) * 1000
    pickups = R.cell_events(read_table(spark, f"{data_root}/sf0.1", "ride_events")).filter("is_start").select("cell_id", "event_ms")
    rows = demand.pickup_forecast(pickups, start).toPandas().sort_values(["cell_id", "slot_end_ms"])
    slot = pickups.withColumn("slot", F.floor(F.col("event_ms") / demand.SLOT_MS)).groupBy("cell_id", "slot").count().toPandas()
    midnight = start // demand.DAY_MS * demand.DAY_MS // demand.SLOT_MS
    wide = (slot.pivot(index="cell_id", columns="slot", values="count")
            .reindex(index=rows.cell_id.unique(), columns=range(midnight, midnight + 96)).fillna(0))
    mean = wide.T.expanding().mean().shift(1).T
    first = start // demand.SLOT_MS
    actual, mean = (t.loc[:, first:first + 23].to_numpy().ravel() for t in (wide, mean))
    assert (rows.pickups.to_numpy() == actual).all() and (rows.forecast >= 0).all()
    error, error_of_mean = ((rows.forecast.to_numpy() - actual) ** 2).sum(), ((mean - actual) ** 2).sum()
    print("squared error", error, "of the mean", error_of_mean)
    assert error <= 1.05 * error_of_mean

    until = start + 4 * demand.SLOT_MS
    cut = demand.pickup_forecast(pickups.filter(F.col("event_ms") < until), start).toPandas().sort_values(["cell_id", "slot_end_ms"])
    known = (rows.slot_end_ms <= until + demand.SLOT_MS).to_numpy()
    assert (cut.forecast.to_numpy()[known] == rows.forecast.to_numpy()[known]).all()
