"""Word operators over lines of text: tokens, totals, sketches and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions.text import tokens


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence, in line order: the kept columns, ``word`` and ``cnt`` = 1."""
    return (lines.select(*keep, F.explode(tokens(text)).alias("word"))
            .withColumn("cnt", F.lit(1)))


def word_totals(lines: DataFrame, text: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each word (per ``by`` columns). Partial counts combine before the shuffle,
    so frequent words do not pile up in one task."""
    return (lines.select(*by, F.explode(tokens(text)).alias("word"))
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt")))


def trending_words(lines: DataFrame, text: str = "value", arrival: str = "arrival_time", top: int = 10,
                   hours: int = 24) -> DataFrame:
    """The ``top`` words of each hour that stand out most against the ``hours`` before it.

    A word's expected count is its share of the earlier tokens, of the hour's
    tokens; the score is the excess over it in units of its spread. Hours with no
    earlier tokens have no trends. After the count per hour and word, a word has
    one row an hour, and only each task's best words are shuffled for the ranks.
    """
    hour = F.floor(F.unix_seconds(arrival) / 3600)
    counts = word_totals(lines.select(hour.alias("hour"), text), text, by=("hour",))
    day_before = Window.partitionBy("word").orderBy("hour").rangeBetween(-hours, -1)
    words = counts.withColumn("p", F.coalesce(F.sum("cnt").over(day_before), F.lit(0)))

    totals = counts.groupBy("hour").agg(F.sum("cnt").alias("n"))
    later = F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + hours))
    earlier = totals.select("n", later.alias("hour")).groupBy("hour").agg(F.sum("n").alias("m"))
    expected = F.col("n").cast("double") * F.col("p") / F.col("m")
    scored = (words.join(totals.join(earlier, "hour"), "hour").withColumn("expected", expected)
              .withColumn("score", (F.col("cnt") - F.col("expected")) / F.sqrt(F.col("expected") + 1))
              .filter(F.col("score") > 0))
    best = Window.partitionBy("hour").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "rank", "word", "cnt", "expected", "score"))


def distinct_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per line id; rows equal in the id are copies of one received line."""
    return lines.dropDuplicates([key])


def approx_distinct_words(lines: DataFrame, text: str = "value", lg_config_k: int = 16) -> DataFrame:
    """Estimated number of distinct words, one row (HLL sketch, 64 KB, about 0.4% error)."""
    words = lines.select(F.explode(tokens(text)).alias("word"))
    return words.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).cast("double").alias("words"))


def heavy_hitters(lines: DataFrame, text: str = "value", share: float = 0.001,
                  max_items_tracked: int = 1 << 17) -> DataFrame:
    """Words holding at least ``share`` of all tokens, with approximate counts.

    One pass keeps a frequent-items sketch of ``max_items_tracked`` counters
    per task and merges the sketches; its count error is at most
    3.5 / max_items_tracked of all tokens (under 0.003% by default). A word is
    reported when its estimate reaches ``share`` less a margin of a twentieth
    of ``share``, which keeps every word at the share and drops every word
    below nine tenths of it. The sketch returns up to k = 1 / (0.9 * share)
    words; no more than that many words can each hold 0.9 * share of the
    tokens, so k drops no word that qualifies.
    """
    k = int(1.0 / (share * 0.9)) + 1
    words = lines.select(F.explode(tokens(text)).alias("word"))
    top = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(max_items_tracked))
    summary = words.agg(top.alias("top"),
                        F.count(F.lit(1)).alias("n"))
    return (summary.select(F.explode("top").alias("t"), "n")
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_cnt"), "n")
            .filter(F.col("est_cnt") >= F.col("n") * F.lit(share * 0.95))
            .select("word", "est_cnt"))


def numbered_occurrences(totals: DataFrame, start_col: str = "start", count_col: str = "added",
                         chunk: int = 4096) -> DataFrame:
    """Expand (word, start, added) into rows (word, start + 1) .. (word, start + added).

    The range is cut into chunks first and the chunks are spread over tasks,
    so a very frequent word never expands inside one task.
    """
    chunks = totals.select(
        "word", start_col, count_col,
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col(count_col) - 1) / F.lit(chunk)).cast("bigint"))).alias("chunk"))
    spread = chunks.repartition("word", "chunk")
    lo = F.col(start_col) + F.col("chunk") * F.lit(chunk) + F.lit(1)
    hi = F.least(F.col(start_col) + F.col(count_col), lo + F.lit(chunk - 1))
    return spread.select("word", F.explode(F.sequence(lo, hi)).alias("cnt"))
