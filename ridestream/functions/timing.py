"""Event time and sliding-window arithmetic on epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridestream.settings import DEFAULT_WINDOWS, Windows


def event_time() -> Column:
    """Start time for a start event, end time for an end event."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def epoch_ms(ts: str | Column) -> Column:
    """Whole epoch milliseconds, rounded down; null stays null."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def window_end_ms(ms: str | Column, i: int, windows: Windows = DEFAULT_WINDOWS) -> Column:
    """End of the i-th window (i = 1 .. size/slide) that holds an event at ``ms``."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return (F.floor(ms / F.lit(windows.slide_ms)) + F.lit(i)) * F.lit(windows.slide_ms)
