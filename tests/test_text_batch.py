"""Text jobs against their reference SQL and known totals."""

import pytest
from pyspark.sql import functions as F

from ridestream.plans import text as P
from tests.oracle import assert_same_rows, duck

JOBS = [
    ("tokenize", P.TOKENIZE_SQL),
    ("text_table_scan", P.TEXT_TABLE_SCAN_SQL),
    ("word_count", P.WORD_COUNT_SQL),
    ("word_totals_upsert", P.WORD_COUNT_SQL),
    ("document_word_count", P.DOCUMENT_WORD_COUNT_SQL),
    ("word_count_by_source", P.WORD_COUNT_BY_SOURCE_SQL),
    ("word_count_dedup", P.WORD_COUNT_DEDUP_SQL),
    ("trending_words", P.TRENDING_WORDS_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, medium, name, sql):
    assert_same_rows(getattr(P, name)(spark, medium), sql, medium)


@pytest.mark.parametrize("scale,words,tokens,the", [("sf0.001", 19010, 81395, 3237), ("sf0.01", 54083, 401751, 15304)])
def test_document_word_count_known_totals(spark, data_root, scale, words, tokens, the):
    df = P.document_word_count(spark, f"{data_root}/{scale}")
    row = df.agg(F.count("*").alias("w"), F.sum("cnt").alias("t")).first()
    assert (row.w, row.t) == (words, tokens)
    assert df.filter(F.col("word") == "the").first().cnt == the


def test_hamlet_lines(spark):
    # The four opening lines of Hamlet's soliloquy, as the classic word count example.
    lines = ["To be, or not to be,--that is the question:--", "Whether 'tis nobler in the mind to suffer",
             "The slings and arrows of outrageous fortune", "Or to take arms against a sea of troubles,"]
    from ridestream.operators.words import word_totals
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, value string")
    got = {r.word: r.cnt for r in word_totals(df).collect()}
    assert sum(got.values()) == 34 and len(got) == 26
    assert (got["to"], got["the"], got["be"], got["of"], got["or"]) == (4, 3, 2, 2, 2)


def test_tokenizer_edges(spark):
    from ridestream.operators.words import tokenize
    rows = [(1, "Größe café l'été a_b 3.14"), (2, "'Tis"), (3, "--"), (4, ""), (5, None), (6, "ＡＢ ﬁne K")]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = {}
    for r in tokenize(df).collect():
        got.setdefault(r.line_id, []).append(r.word)
    assert got[1] == ["gr", "e", "caf", "l", "t", "a_b", "3", "14"]
    assert got[2] == ["tis"]
    assert 3 not in got and 4 not in got and 5 not in got
    assert got[6] == ["ne", "k"]


def test_distinct_words_within_two_percent(spark, medium):
    est = P.distinct_words_approx(spark, medium).first().words
    exact = P.word_totals(spark, medium).count()
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters_bounds(spark, medium):
    exact = duck(P.WORD_COUNT_SQL, medium)
    n = exact["cnt"].sum()
    got = {r.word: r.est_cnt for r in P.heavy_hitter_words(spark, medium).collect()}
    counts = dict(zip(exact["word"], exact["cnt"]))
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
    for w, e in got.items():
        assert counts[w] >= 0.0009 * n
        assert abs(e - counts[w]) <= 0.0001 * n


def test_upsert_increment_applies_once(spark, medium, tmp_path):
    table = str(tmp_path / "totals")
    first = P.word_totals_upsert(spark, medium, table=table)
    again = P.word_totals_upsert(spark, medium, table=table)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_source_totals_sum_to_word_count(spark, medium):
    by_source = P.word_count_by_source(spark, medium).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    total = P.word_totals(spark, medium)
    assert sorted(map(tuple, by_source.collect())) == sorted(map(tuple, total.collect()))


def test_dedup_counts_never_exceed_word_count(spark, medium):
    dedup = P.word_count_dedup(spark, medium).withColumnRenamed("cnt", "once")
    joined = dedup.join(P.word_totals(spark, medium), "word", "full")
    assert joined.filter(F.col("cnt").isNull() | (F.col("once") > F.col("cnt"))).count() == 0


def test_totals_are_the_same_for_any_cutoff(spark, small, tmp_path):
    import datetime as dt

    from ridestream.plans import text

    want = sorted(map(tuple, text.word_count(spark, small).collect()))
    for hour in (12, 15, 3):
        cutoff = dt.datetime(2025, 6, 2, hour, tzinfo=dt.timezone.utc)
        got = text.word_totals_upsert(spark, small, cutoff, str(tmp_path / "totals"))
        assert sorted(map(tuple, got.collect())) == want


def test_replaced_table_reads_plainly(spark, small, tmp_path):
    table = str(tmp_path / "totals")
    P.word_count(spark, small, table)
    again = P.word_count(spark, small, table)
    plain = spark.read.parquet(table)
    assert plain.columns == ["word", "cnt"]
    assert plain.count() == again.count() == plain.select("word").distinct().count()
