"""Exact and near deduplication against plain Python over made-up documents."""

import hashlib
import random

import numpy as np

from ridestream.llm import exact_dedup, near_dedup
from ridestream.llm.components import components
from ridestream.session import run_dir
from tests.llm.conftest import ODD_TEXTS


def _rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_largest_doc_id_of_equal_texts_stays(documents):
    texts = ODD_TEXTS + ["x"] * 50 + [f"only {i}" for i in range(30)]
    got = _rows(exact_dedup.remove_repeats(documents(texts)))
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert bytes(got[i].digest) == hashlib.sha256((t or "").encode()).digest()


def test_history_keeps_its_own_documents(documents, spark):
    history = spark.createDataFrame([(900, "old"), (901, "old"), (902, "other")], "doc_id bigint, text string")
    got = _rows(exact_dedup.remove_repeats(documents(["old", "new", "new", "old"]), history))
    assert [(got[i].keep_id, got[i].kept) for i in range(4)] == [(901, False), (2, False), (2, True), (901, False)]


def test_hash_is_minimal_and_perfect():
    rng = np.random.default_rng(5)
    with np.errstate(over="ignore"):
        for n in (1, 2, 3, 1000):
            keys = rng.integers(-1 << 63, 1 << 63, n)
            _, slots = exact_dedup.place(keys, rng.integers(0, max(1, n // 4), n))
            assert sorted(slots) == list(range(n))
        # equal keys of two digests, as happens among very many; their buckets differ
        keys, buckets = np.array([5, 5, 7, 8, 9, 10]), np.array([0, 1, 0, 1, 2, 2])
        assert sorted(exact_dedup.place(keys, buckets)[1]) == list(range(6))


def test_kept_documents_have_all_columns_and_empty_tables_work(documents):
    docs = documents(["a", "a", "b"])
    assert exact_dedup.kept_documents(docs).columns == docs.columns
    for module in (exact_dedup, near_dedup):
        assert module.kept_documents(docs.where("false")).count() == 0


def _shingles(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(documents, monkeypatch):
    """Chains of edits reach from one text to others far from it; blocks are small, so groups are split."""
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    rng = random.Random(2)
    texts = list(ODD_TEXTS)
    for _ in range(6):
        words = [f"w{rng.randrange(500)}" for _ in range(60)]
        for _ in range(14):
            texts.append(" ".join(words).capitalize())
            words = list(words)
            words[rng.randrange(60)] = f"w{rng.randrange(500)}"
    got = _rows(near_dedup.near_duplicates(documents(texts), shingle_words=4))
    sets, least = [_shingles(t, 4) for t in texts], list(range(len(texts)))
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j]
              and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    assert [got[i].component_id for i in range(len(texts))] == least
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].kept for i in range(len(texts))] == [least[i] == i for i in range(len(texts))]


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "child bigint, centre bigint")
    got = {(r.child, r.centre) for r in components(path, run_dir(spark, "test")).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(100, 90)}
