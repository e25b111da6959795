"""Sliding event-time windows over cell events: assignment, counts, threshold, places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions.timing import epoch_ms
from ridestream.operators.rides import cell_centers
from ridestream.settings import DEFAULT_GRID, DEFAULT_WINDOWS, POPULAR_THRESHOLD, Grid, Windows


def time_window(windows: Windows = DEFAULT_WINDOWS, column: str = "event_time"):
    """Spark's epoch-aligned, half-open window column; tumbling when slide equals size."""
    if windows.slide_ms == windows.size_ms:
        return F.window(column, windows.size)
    return F.window(column, windows.size, windows.slide)


def assign_windows(events: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """One row per event and window that holds its event time; null times get none."""
    return (events.filter(F.col("event_time").isNotNull())
            .select("*", time_window(windows).alias("window"))
            .withColumn("window_start", F.col("window.start"))
            .withColumn("window_end", F.col("window.end"))
            .drop("window"))


def count_cell_windows(events: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Events per cell, event kind and window, labelled by the window end in epoch ms.

    Pickups and drop-offs count separately; windows without events give no
    row. Spark expands each event into its windows and counts with a partial
    aggregate before the shuffle, so state and shuffle hold one counter per
    key and window, not the events.
    """
    return (events.filter(F.col("event_time").isNotNull())
            .groupBy(time_window(windows).alias("window"), "cell_id", "is_start")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("cell_id", F.unix_millis(F.col("window.end")).alias("window_end_ms"), "is_start", "cnt"))


def popular(counts: DataFrame, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Keep counts that reach the threshold, inclusive; rows pass unchanged."""
    return counts.filter(F.col("cnt") >= F.lit(threshold))


def to_places(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Replace the cell id by its centre, longitude first."""
    return cell_centers(counts, grid).select("lon", "lat", "window_end_ms", "is_start", "cnt")


def busy_spells(places: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Popular windows of a place that follow each other without a gap, joined into one row.

    Pickups and drop-offs have spells of their own. The peak is the window with
    the largest count, the earliest of equals.
    """
    place = ["lon", "lat", "is_start"]
    nth = F.row_number().over(Window.partitionBy(*place).orderBy("window_end_ms"))
    spell = F.col("window_end_ms") - nth * F.lit(windows.slide_ms)  # the same for windows without a gap between them
    return (places.withColumn("spell", spell).groupBy(*place, "spell")
            .agg(F.min("window_end_ms").alias("first_end"), F.max("window_end_ms").alias("to_ms"),
                 F.count(F.lit(1)).alias("windows"),
                 F.max(F.struct("cnt", (-F.col("window_end_ms")).alias("minus_end"))).alias("peak"))
            .select(*place, (F.col("first_end") - windows.size_ms).alias("from_ms"), "to_ms", "windows",
                    F.col("peak.cnt").alias("peak_cnt"), (-F.col("peak.minus_end")).alias("peak_end_ms")))


def distinct_rides_per_window(events: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Distinct ride ids per cell, event kind and window, as ``cnt``.

    Of the windows that hold an event, only those ending after all windows of
    the ride's event before it in the cell are new. Equal spans of new windows
    are counted first and expanded into windows then, so each event is shuffled
    and sorted once, whatever the number of windows that hold it.
    """
    ms, slide = F.col("event_ms"), F.lit(windows.slide_ms)
    last_end = ms - F.pmod(ms, slide) + windows.size_ms
    before_first = ms - F.pmod(ms - windows.size_ms, slide)
    by_time = Window.partitionBy("ride_id", "cell_id", "is_start").orderBy("event_ms")
    spans = (events.filter(F.col("event_time").isNotNull() & F.col("ride_id").isNotNull())
             .select("ride_id", "cell_id", "is_start", epoch_ms("event_time").alias("event_ms"))
             .select("cell_id", "is_start", last_end.alias("last_end"),
                     F.greatest(before_first, F.lag(last_end).over(by_time)).alias("after"))
             .filter(F.col("after") < F.col("last_end"))
             .groupBy("cell_id", "is_start", "after", "last_end").agg(F.count(F.lit(1)).alias("rides")))
    ends = F.explode(F.sequence(F.col("after") + slide, F.col("last_end"), slide))
    return (spans.select("cell_id", ends.alias("window_end_ms"), "is_start", "rides")
            .groupBy("cell_id", "window_end_ms", "is_start").agg(F.sum("rides").alias("cnt")))


def approx_rides_per_window(events: DataFrame, windows: Windows = DEFAULT_WINDOWS,
                            lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct rides per cell, event kind and window (HLL sketch).

    Each group keeps a sketch of at most 2^lg_config_k bytes (16 KB, about 0.8%
    relative error); small groups stay in the sketch's list mode, which is
    near exact. Sketches merge across partitions, so state and shuffle stay
    bounded whatever the number of repeated events.
    """
    return (events.filter(F.col("event_time").isNotNull())
            .groupBy(time_window(windows).alias("window"), "cell_id", "is_start")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ride_id", lg_config_k)).cast("double").alias("est_rides"))
            .select("cell_id", F.unix_millis(F.col("window.end")).alias("window_end_ms"), "is_start", "est_rides"))
