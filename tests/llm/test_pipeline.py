"""The corpus pipeline over small tables of made-up documents."""

import random

import corpus_pipeline

LABELS = "doc_id bigint, quality int, toxic int"
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


def _prose(seed, sentences=8):
    rng = random.Random(seed)
    return "\n".join(" ".join(f"word{rng.randrange(5000)}" for _ in range(9)) + "." for _ in range(sentences))


def _documents(spark, texts):
    rows = [(i, t, "en", f"site{i % 3}", len(t or ""), "an extra column") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_rejected_lines_go_and_other_columns_stay(spark):
    text = _prose(1)
    docs = _documents(spark, [f"Home | News | Sport | Contact\n{text}\nAll rights reserved.", text, None, "", "Too short."])
    got = corpus_pipeline.keep_good_text(spark, docs, "")
    assert got.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(tuple, got.collect())) == [
        (i, text, "en", f"site{i}", len(text), "an extra column") for i in (0, 1)]


def test_one_document_of_each_group_is_packed(spark, tmp_path):
    """Copies that differ in removed lines alone are exact copies afterwards; near copies and rejected texts go too."""
    first, second = _prose(1, 12), _prose(2, 12)
    texts = [first, first, f"{first}\nRead more", second, second.replace(second.split()[40], "changed"), _prose(3), None, "x " * 90]
    _documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1, 0), (None, None, None)], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [2, 3, 5]
    assert {r.doc_id: r.length for r in packed} == {2: len(first), 3: len(second), 5: len(texts[5])}


def test_empty_tables(spark, tmp_path):
    _documents(spark, ["x"]).where("false").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
