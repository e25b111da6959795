"""Line-first quality rules for documents, in DataFrame expressions only.

Every line is judged on its own: lines without closing punctuation, navigation
lines and boilerplate lines are removed. A document is then rejected when too
little of its text is left, or when its base counts mark it as too short or too
repetitive. No row leaves the scan's partition: there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_KEPT_PERCENT = 50

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# A line ends well with closing punctuation, possibly inside quotes or brackets and before white space.
LINE_END = r"[.!?:;…。．！？：；｡।॥؟؛۔։።፧។៕။།]"
CLOSING = "'\")]»”’」』】》）"
BLANK = " \t\n\x0b\x0c\r\x85\u2028\u2029"
# Menus and breadcrumbs part their items by these characters.
NAVIGATION = r"[|»›•·>]"
MIN_NAVIGATION = 3
SYMBOLS_OR_NAVIGATION = r"[#*$%&|<>»›•·]"
# More symbols than this among the characters of a line with several is decoration, not punctuation.
MAX_SYMBOL_PERCENT = 10
# Phrases of notices that sites print on every page. A notice is a short line; longer prose may mention one.
BOILERPLATE = (r"(?i)all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|uses cookies"
               r"|enable javascript|licensed under|released under the|subscribe to our|click here to")
MAX_NOTICE_BYTES = 200


def _bind(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f`` of a value that is computed once, however often ``f`` uses it."""
    return F.transform(F.array(value), f)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _joined(hashes: Column, shift: int) -> Column:
    """Hashes of windows twice as wide: each joined with the one ``shift`` places on."""
    def join(h: Column) -> Column:
        n = F.greatest(F.size(h) - shift, F.lit(0))
        return F.zip_with(F.slice(h, 1, n), F.slice(h, shift + 1, n), lambda a, b: F.xxhash64(a, b))

    return _bind(hashes, join)


def _window_hashes(words: Column) -> Column:
    """One 64-bit hash per run of WINDOW_WORDS (eight) words, in order."""
    return _joined(_joined(_joined(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)


def _words_in_repeats(hashes: Column) -> Column:
    """Number of words that lie in a window whose hash occurs at least twice.

    Sorting (hash, position) puts equal windows side by side; the positions of
    those with an equal neighbour, sorted again, each cover the words up to the
    next position, at most a whole window.
    """
    def repeated(s: Column) -> Column:
        same = lambda e, j: F.coalesce(F.get(s, j)["h"] == e["h"], F.lit(False))
        return F.transform(F.filter(s, lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["i"])

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _bind(_bind(pairs, lambda s: F.sort_array(repeated(s))), covered)


def _line_passes(line: Column) -> Column:
    count = lambda chars: F.regexp_count(line, F.lit(chars))
    # one search settles most lines: with fewer such characters than a menu has, neither rule can fail
    plain = count(SYMBOLS_OR_NAVIGATION) < MIN_NAVIGATION
    decorated = 100 * count(SYMBOLS) > MAX_SYMBOL_PERCENT * F.char_length(line)
    navigation = count(NAVIGATION) >= MIN_NAVIGATION
    notice = (F.octet_length(line) <= MAX_NOTICE_BYTES) & line.rlike(BOILERPLATE)
    last = F.substring(F.rtrim(F.rtrim(line, F.lit(BLANK)), F.lit(CLOSING)), -1, 1)
    return last.rlike(LINE_END) & (plain | ~(decorated | navigation)) & ~notice


def judge(docs: DataFrame) -> DataFrame:
    """Add the base counts and both verdicts to each document.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``line_chars`` and ``kept_line_chars`` (long; characters of the lines that
    hold a word, and of those that pass), ``clean_text`` (the passing lines),
    ``base_failed`` and ``kept`` (boolean).

    A null or empty text has no words, so its base counts are zero and it fails.
    Rows are judged one by one: repeated rows get equal verdicts. Columns of
    ``docs`` with the names of added columns are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]"))
    measured = (docs
                .withColumns({"_words": words_of(F.col("text")), "_lines": lines})
                .withColumns({"_windows": _window_hashes(F.col("_words")),
                              "_good": F.filter("_lines", _line_passes)}))
    chars = lambda c: F.char_length(F.array_join(c, "")).cast("long")
    repeats = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                     _words_in_repeats(F.col("_windows"))).otherwise(F.lit(0))
    counted = measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": chars("_words"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeats.cast("long"),
        "line_chars": chars("_lines"),
        "kept_line_chars": chars("_good"),
        "clean_text": F.array_join("_good", "\n"),
    }).drop("_words", "_lines", "_windows", "_good")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    enough = 100 * F.col("kept_line_chars") >= MIN_KEPT_PERCENT * F.col("line_chars")
    return counted.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & enough)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and verdict of the line-first quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "line_chars", "kept_line_chars")
