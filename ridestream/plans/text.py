"""Batch jobs over lines of text (table ``text_lines``) and the ``documents`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.operators import words as Wd
from ridestream.session import prepare, run_dir
from ridestream.sinks.tables import KeyedTable, overwrite_table
from ridestream.sources.tables import read_table

TEXT_LINES = "text_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, TEXT_LINES)


def _text(lines: DataFrame, *columns: str) -> DataFrame:
    """Only the needed columns, spread over all cores before tokenizing."""
    return lines.select(*columns)


def text_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded lines of text from a table column, unchanged."""
    return _lines(spark, data_dir).select("line_id", "value")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its line id and the count one."""
    return Wd.tokenize(_text(_lines(spark, data_dir), "line_id", "value"))


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all lines (lazy, no side effect)."""
    return Wd.word_totals(_text(_lines(spark, data_dir), "value"))


def word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Batch word count, written to a result table and returned read back."""
    target = output or f"{run_dir(spark, 'word_count')}/totals"
    return overwrite_table(word_totals(spark, data_dir), target)


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over the text of the documents table."""
    return Wd.word_totals(_text(read_table(prepare(spark), data_dir, "documents"), "text"), text="text")


def word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals per text source."""
    return Wd.word_totals(_text(_lines(spark, data_dir), "source", "value"), by=("source",))


def word_count_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count that counts each received line once."""
    return Wd.word_totals(Wd.distinct_lines(_lines(spark, data_dir)))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words, with bounded memory."""
    return Wd.approx_distinct_words(_text(_lines(spark, data_dir), "value"))


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all tokens, with approximate counts."""
    return Wd.heavy_hitters(_text(_lines(spark, data_dir), "value"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words of each hour used far more often than in the day before."""
    return Wd.trending_words(_text(_lines(spark, data_dir), "arrival_time", "value"))


DEFAULT_CUTOFF = dt.datetime(2025, 6, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def word_totals_upsert(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                       table: str | None = None) -> DataFrame:
    """Keep a table of word totals current: add lines up to ``cutoff``, then those that arrived later.

    Each increment is named by the arrival time that it reaches, and a run adds
    only lines from beyond the latest one in the table. A rerun, also with another
    cutoff, therefore adds nothing. Returns the totals table read back.
    """
    lines = _lines(spark, data_dir)
    totals = KeyedTable(spark, table or f"{run_dir(spark, 'word_totals_upsert')}/totals", ["word"],
                        "word string, cnt bigint")
    arrived = F.unix_micros("arrival_time")
    newest = lines.agg(F.max(arrived)).first()[0]
    reached = max((int(name.removeprefix("before-")) for name in totals.increments()), default=None)
    for until in (int(cutoff.timestamp()) * 1_000_000, None if newest is None else newest + 1):
        if until is not None and (reached is None or until > reached):
            new = lines.filter((arrived < until) & (F.lit(reached is None) | (arrived >= F.lit(reached or 0))))
            totals.merge(Wd.word_totals(new), f"before-{until}", combine="add")
            reached = until
    return totals.read()


# Lower-casing follows Unicode's full, locale-independent mapping, under which
# capital I with dot above (U+0130) becomes "i" and a combining dot (U+0307);
# DuckDB's lower() uses the one-character mapping, so the SQL spells it out.
WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[^a-z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""

DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))), '[^a-z0-9_]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word"""

WORD_COUNT_BY_SOURCE_SQL = """
SELECT source, word, count(*) AS cnt
FROM (SELECT source, unnest(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[^a-z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY source, word"""

WORD_COUNT_DEDUP_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[^a-z0-9_]+')) AS word
      FROM (SELECT DISTINCT ON (line_id) * FROM text_lines))
WHERE word <> '' GROUP BY word"""

TOKENIZE_SQL = """
SELECT line_id, word, 1 AS cnt
FROM (SELECT line_id, unnest(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[^a-z0-9_]+')) AS word FROM text_lines)
WHERE word <> ''"""

TEXT_TABLE_SCAN_SQL = "SELECT line_id, value FROM text_lines"

TRENDING_WORDS_SQL = """
WITH c AS (
  SELECT epoch_us(arrival_time) // 3600000000 AS h, word, count(*) AS cnt
  FROM (SELECT arrival_time,
          unnest(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[^a-z0-9_]+')) AS word
        FROM text_lines)
  WHERE word <> '' GROUP BY ALL
), n AS (SELECT h, sum(cnt) AS n FROM c GROUP BY h),
m AS (SELECT a.h, a.n, sum(b.n) AS m FROM n a JOIN n b ON b.h BETWEEN a.h - 24 AND a.h - 1 GROUP BY ALL),
p AS (
  SELECT c.*, coalesce(sum(cnt) OVER (PARTITION BY word ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS p
  FROM c
), e AS (SELECT h, word, cnt, CAST(n * p AS DOUBLE) / CAST(m AS DOUBLE) AS expected FROM p JOIN m USING (h)),
s AS (SELECT *, (cnt - expected) / sqrt(expected + 1) AS score FROM e)
SELECT make_timestamptz(h * 3600000000) AS hour, row_number() OVER w AS rank, word, cnt, expected, score
FROM s WHERE score > 0 WINDOW w AS (PARTITION BY h ORDER BY score DESC, word) QUALIFY rank <= 10"""
