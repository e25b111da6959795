"""Streaming word jobs: text scan, running totals per trigger and per token occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.operators import words as Wd
from ridestream.session import prepare, run_dir
from ridestream.sinks.tables import append_partition, read_appended, read_latest
from ridestream.sources.tables import read_table_stream
from ridestream.streaming.runner import run_to_end, start
from ridestream.streaming.totals import add_sums, carry_totals

BATCH = "batch_id"
TOTALS_SCHEMA = "word string, cnt bigint"


def text_stream_scan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Lines of text read as a stream and landed in a table; returns the table."""
    folder = run_dir(prepare(spark), "text_stream_scan", folder)
    lines = read_table_stream(spark, data_dir, "text_lines").select("line_id", "arrival_time", "value")
    run_to_end(lines, lambda df, bid: append_partition(df, f"{folder}/lines", BATCH, bid), f"{folder}/checkpoint")
    return read_appended(spark, f"{folder}/lines", "line_id bigint, arrival_time timestamp, value string")


def running_totals_stream(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Keep a total per word with no expiry; each trigger appends the new totals of changed words to ``table``.

    The counts live in the stream's state store; update mode emits only words
    seen in the trigger. ``read_latest`` gives the current totals.
    """
    counts = Wd.word_totals(lines)
    return start(counts, lambda df, bid: append_partition(df, table, BATCH, bid), checkpoint, trigger, output_mode="update")


def running_word_count(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running word count over the text stream, kept in a totals table; returns the current totals."""
    folder = run_dir(prepare(spark), "running_word_count", folder)
    lines = read_table_stream(spark, data_dir, "text_lines")
    running_totals_stream(lines, f"{folder}/totals", f"{folder}/checkpoint").awaitTermination()
    return read_latest(spark, f"{folder}/totals", ["word"], TOTALS_SCHEMA)


def result_table_sink(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming word totals written per trigger into a result table; returns the table."""
    return running_word_count(spark, data_dir, folder)


def per_occurrence_stream(spark: SparkSession, folder: str, trigger: dict | None = None):
    """Emit (word, running total) for every token occurrence that ``word_sums_stream`` has added up.

    The range of a word's new totals is expanded in chunks, so a very frequent word is
    spread over tasks.
    """
    def emit(carried: DataFrame, batch_id: int, steps: list[int]) -> None:
        ranges = carried.select("word", F.col("carried").alias("start"), "added")
        append_partition(Wd.numbered_occurrences(ranges), f"{folder}/occurrences", BATCH, batch_id)
    return carry_totals(spark, folder, "word", "string", emit, trigger)


def word_sums_stream(lines: DataFrame, folder: str, trigger: dict | None = None):
    """Append how often each word occurs in each micro-batch of ``lines``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        add_sums(Wd.word_totals(batch).withColumnRenamed("cnt", "added"), folder, batch_id)
    return start(lines, process, f"{folder}/checkpoint", trigger)


def running_word_count_per_record(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running word count with one row per token occurrence; returns every emitted row."""
    folder = run_dir(prepare(spark), "running_word_count_per_record", folder)
    word_sums_stream(read_table_stream(spark, data_dir, "text_lines"), folder).awaitTermination()
    per_occurrence_stream(spark, folder).awaitTermination()
    return read_appended(spark, f"{folder}/occurrences", TOTALS_SCHEMA)


# Reference SQL (DuckDB) for what the text streams hold once all lines arrived.
TEXT_STREAM_SCAN_SQL = "SELECT line_id, arrival_time, value FROM text_lines"

RUNNING_WORD_COUNT_PER_RECORD_SQL = """
SELECT word, unnest(range(1, cnt + 1)) AS cnt FROM (
  SELECT word, count(*) AS cnt
  FROM (SELECT unnest(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[^a-z0-9_]+')) AS word
        FROM text_lines)
  WHERE word <> '' GROUP BY word)"""
