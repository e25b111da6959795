"""Pickup demand per grid cell and quarter of an hour, and its forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_MS = 15 * 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000
RECENT_SLOTS = 4  # whose pickups in all cells tell how busy the city is


def pickup_forecast(pickups: DataFrame, cutoff_ms: int, slots: int = 24) -> DataFrame:
    """Actual and expected pickups of each cell in each of the ``slots`` slots from ``cutoff_ms``.

    ``pickups`` has ``cell_id`` and ``event_ms``. A cell is expected to keep its
    share of the day's pickups so far, of as many pickups in all cells as the
    last hour had per slot. Each slot is forecast from pickups before it alone.
    """
    if cutoff_ms % SLOT_MS:
        raise ValueError("the cutoff must lie on a quarter of an hour")
    first, day = cutoff_ms // SLOT_MS, cutoff_ms // DAY_MS * DAY_MS // SLOT_MS
    counts = (pickups.filter(F.col("event_ms") < (first + slots) * SLOT_MS)
              .groupBy("cell_id", F.floor(F.col("event_ms") / SLOT_MS).alias("slot"))
              .agg(F.count(F.lit(1)).alias("n")))
    cells = counts.filter(F.col("slot") < first).select("cell_id").distinct()
    every_slot = F.explode(F.sequence(F.lit(day).cast("bigint"), F.lit(first + slots - 1).cast("bigint")))
    rows = (cells.select("cell_id", every_slot.alias("slot")).join(counts, ["cell_id", "slot"], "left")
            .select("cell_id", "slot", F.coalesce("n", F.lit(0)).alias("n")))
    earlier = Window.partitionBy("cell_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    # how busy the city was in the slots before each slot: at most a day of rows
    later = F.explode(F.sequence(F.col("slot") + 1, F.lit(first + slots)))
    city = (counts.filter(F.col("slot") >= day).groupBy("slot").agg(F.sum("n").alias("n"))
            .select("n", F.col("slot").alias("at"), later.alias("slot"))
            .groupBy("slot").agg(F.sum("n").alias("city_before"),
                                 F.sum(F.when(F.col("at") >= F.col("slot") - RECENT_SLOTS, F.col("n")).otherwise(0))
                                 .alias("city_recent")))
    recent_slots = F.greatest(F.lit(1), F.least(F.lit(RECENT_SLOTS), F.col("slot") - day))
    expected = F.col("before") / F.col("city_before") * F.col("city_recent") / recent_slots
    return (rows.filter(F.col("slot") >= first).join(city, "slot", "left")
            .select("cell_id", ((F.col("slot") + 1) * SLOT_MS).alias("slot_end_ms"), F.col("n").alias("pickups"),
                    F.coalesce(expected, F.lit(0.0)).alias("forecast")))
