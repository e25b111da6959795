"""Ranked search, text fingerprints and the conversation tree against plain Python over made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from ridestream.llm import conversation_trie, ranked_search, text_fingerprints
from tests.llm.conftest import ODD_TEXTS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranking(docs, items):
    """All scores, one by one."""
    terms = [Counter(_terms(t)) for t in docs]
    n_docs, n_terms = sum(map(bool, terms)), sum(t.total() for t in terms)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, own in enumerate(terms):
            score = 0
            for t in _terms(text):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for d in terms) + 1)))
                m = 75 + 25 * own.total() * n_docs // n_terms
                score += w * (10**9 * own[t] // (1000 * own[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:20], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile, weights, chars", [(2048, ranked_search.MAX_WEIGHTS, 1 << 18), (7, 5000, 100)])
def test_ranking_matches_plain_scores(documents, spark, monkeypatch, tile, weights, chars):
    """Also with tiny tiles, weights split over several rows, and items in many blocks."""
    for name, value in (("DOCUMENT_TILE", tile), ("TERM_TILE", tile), ("MAX_WEIGHTS", weights), ("BLOCK_CHARS", chars)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(4)
    words = [f"{w}{i}" for i in range(12) for w in ("Wort", "é", "語")]
    some = lambda n: rng.choice(" ,\n_").join(rng.choices(words, k=n))
    texts = [*ODD_TEXTS, *(some(rng.randrange(1, 60)) for _ in range(80)), *["É copy Wort1"] * 30, some(20_000)]
    items = [(i, some(rng.randrange(1, 12))) for i in range(9)] + [(9, "copy copy copy"), (10, None), (11, "?!"), (12, "nowhere")]
    query = spark.createDataFrame(items + items[:2], "item_id bigint, text string")
    got = ranked_search.search(documents(texts), query).collect()
    assert sorted(map(tuple, got)) == _ranking(texts, items)


def test_layers_add_up_and_stay_small():
    weights = np.array([3, 0, 25, 7, 1])
    layers = ranked_search.exact_layers(weights, 10)
    assert (sum(layers) == weights).all() and all(x.sum() <= 10 for x in layers)


def test_search_over_empty_tables(documents, spark):
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.search(documents(["a"]).where("false"), items).isEmpty()
    assert ranked_search.search(documents(["a"]), items.where("false")).isEmpty()


def _likeness(a, b):
    a, b = text_fingerprints.digests_of(a), text_fingerprints.digests_of(b)
    if not a or not b:
        return float(not a and not b)
    return sum(n for d, n in [*a.items(), *b.items()] if d in a and d in b) / sum([*a.values(), *b.values()])


def test_documents_are_compared_with_their_edit_and_the_next(documents):
    rng = random.Random(6)
    words = "über das Wort 語 geht. nichts\n also doch".split(" ")
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(words, k=rng.randrange(400))) for _ in range(60)), "é" * 100_001,
             *["same text\n" * 50] * 4]
    rows = {r.doc_id: r for r in text_fingerprints.compare_with_next(documents(texts).repartition(5)).collect()}
    assert len(rows) == len(texts)
    by_text = {}
    for i, text in enumerate(texts):
        own, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        got = rows[i]
        assert (got.n_chars, got.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert got.near_edited == pytest.approx(_likeness(own, edited)) and got.near_next == pytest.approx(_likeness(own, following))
        assert by_text.setdefault(own, got.fingerprint) == got.fingerprint
    assert len(set(by_text.values())) == len(by_text)
    assert text_fingerprints.compare_with_next(documents(["a"]).where("false")).isEmpty()
    [alone] = text_fingerprints.compare_with_next(documents(["one text"])).collect()
    assert alone.near_next == 1.0


def test_sketches_give_back_all_differences():
    one, other = ({rng.getrandbits(64): 1 for _ in range(9)} for rng in (random.Random(1), random.Random(2)))
    both = {random.Random(3).getrandbits(64): 1}
    a, b = (text_fingerprints.Sketch(x | both, 96) for x in (one, other))
    only_a, only_b = text_fingerprints.differing(a, b)
    assert (set(only_a), set(only_b)) == (set(one), set(other))
    assert text_fingerprints.differing(text_fingerprints.Sketch(one, 3), text_fingerprints.Sketch(other, 3)) is None


def _tree(rows):
    """Every node by its sequence of turns."""
    turns = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1])):
        turns.setdefault(conv_id, []).append((role or "", text or ""))
    built = {}
    for c, own in turns.items():
        h = crc32(str(c).encode()) % 6
        built[c] = tuple(turns.get(c - c % 100, [])[:h] + own[h:])
    nodes = {s[:d] for s in built.values() for d in range(len(s) + 1)}
    members = {n: [c for c, s in built.items() if s[:len(n)] == n] for n in nodes}
    below = {n: [m for m in nodes if m[:len(n)] == n] for n in nodes}
    out = []
    for n in nodes:
        ends = ",".join(map(str, sorted(c for c in members[n] if built[c] == n)))
        out.append((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]),
                    sum(len(m) == len(n) + 1 for m in below[n]), sum(not any(len(x) > len(m) for x in nodes if x[:len(m)] == m) for m in below[n]),
                    sum((len(members[m]) - 1) * len(m[-1][1]) for m in below[n] if m), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_conversation_tree_matches_all_prefixes(spark):
    """The turns are made up: few different texts, so that conversations share beginnings and repeat each other."""
    rng = random.Random(8)
    rows = []
    for c in [*range(0, 130), *range(205, 230), 70_000, 140_003]:
        for turn in range(rng.randrange(1, 9)):
            rows.append((c, turn if turn else None, rng.choice(["user", None]), rng.choice(["é語", "", None, "x" * 3000])))
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id bigint, turn bigint, role string, text string, node string")
    got = [tuple(r) for r in conversation_trie.prefix_nodes(df.repartition(7)).collect()]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(got, key=key) == sorted(_tree(rows), key=key)
    assert conversation_trie.prefix_nodes(df.where("false")).isEmpty()
