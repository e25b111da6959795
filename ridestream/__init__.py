"""ridestream: taxi-ride and text-stream analytics on Spark.

The package turns landed ride events, ride CSV files, ride topic messages and
lines of text into cleansed rides, popular places over sliding event-time
windows, search documents and word counts. Every operator takes and returns a
Spark DataFrame, so the same code runs on bounded tables and, where the
operator is stateless or keyed by event-time windows, on streams.

Layout:
  functions/  column expressions (box test, grid cells, event time, tokens, codecs)
  operators/  DataFrame -> DataFrame transforms built from those expressions
  sources/    readers for tables, ride files, the ride topic and text
  sinks/      result tables, the ride topic and the search index
  plans/      the batch jobs, one function of (spark, data_dir) per job
  streaming/  the Structured Streaming jobs
"""

from ridestream.settings import Box, Grid, Windows, DEFAULT_BOX, DEFAULT_GRID, DEFAULT_WINDOWS

__all__ = ["Box", "Grid", "Windows", "DEFAULT_BOX", "DEFAULT_GRID", "DEFAULT_WINDOWS"]
