"""Quality rules, URL rules and packing against plain Python over made-up rows."""

import random
import re

import pytest

from ridestream.llm import packing, quality, url_rules
from tests.llm.conftest import ODD_TEXTS


def _base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_base_counts(documents):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["a " * 30, "é# b|\n\n é# b|\r\n x", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 9 1"]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in range(0, 90, 3)]
    got = {r.doc_id: r for r in quality.judge(documents(texts)).collect()}
    for i, t in enumerate(texts):
        r, want = got[i], _base_counts(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, t
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_lines_decide(documents):
    prose = "The river rose in the night, and by morning the whole lower town stood under water again.\n" \
            "Nobody had expected it so early in the year, least of all the people at the mill."
    menu = "\n".join(["Home | News | Sport | Weather | Contact"] * 3 + ["Read more about this"] * 9)
    got = {r.doc_id: r for r in quality.judge(documents([prose, prose + "\nAll rights reserved.", menu + "\nIt rained."])).collect()}
    assert [got[i].kept for i in range(3)] == [True, True, False]
    assert got[1].clean_text == prose


def test_white_space_and_quotes_after_a_sentence(documents):
    ends = [".", "." + " " * 60, ".\t\r", ".)" + "\"')]" * 5 + " " * 9, " " * 20, ", " + "\"" * 12]
    got = {r.doc_id: r for r in quality.judge(documents(["It rained all night" + end for end in ends])).collect()}
    assert [got[i].kept_line_chars > 0 for i in range(len(ends))] == [True] * 4 + [False] * 2


def _verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h), len(p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_sentences_end_in_any_script(documents):
    ends = ["नदी रात में बढ़ गई।", "هل ارتفع النهر في الليل؟", "دریا رات کو چڑھ گیا۔", "ወንዙ በሌሊት ጨመረ።", "「川は夜に増水した。」", "Река поднялась ночью."]
    texts = ["\n".join(f"{i} {n} {end}" for n, i in enumerate("abcdefgh")) for end in ends] + ["\n".join(f"{i} नदी रात में" for i in range(9))]
    assert [r.kept for r in sorted(quality.judge(documents(texts)).collect(), key=lambda r: r.doc_id)] == [True] * len(ends) + [False]


def test_url_rules_match_a_scan_of_all_rules(spark, monkeypatch):
    """Nested rules on nested hosts; few keys are swept together, so hosts are split."""
    monkeypatch.setattr(url_rules, "PART_KEYS", 7)
    rng = random.Random(1)
    hosts, paths = ["a", "b.a", "c.b.a", "x", "b.x"], ["/", "/a/", "/a/b", "/a/bc", "/é", "/a/b/c/"]
    rules = [(rng.choice(["allow", "block"]), h, p) for h in hosts for p in paths if rng.random() < 0.6]
    urls = [rng.choice(["http://", "HTTPS://", "x:"]) + rng.choice([*hosts, "B.A", "q.c.b.a", "za", ""]) + rng.choice([*paths, ""])
            + rng.choice(["", "x", "b/c", "?q=/a/", "#t"]) for _ in range(300)] + [None, "", None]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    frame = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = {r.page_id: r for r in url_rules.judge(pages, frame).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(len(urls))] == [_verdict(u, rules) for u in urls]
    assert url_rules.judge(pages, frame.where("false")).where("verdict = 'allow'").count() == len(urls)


def test_tightest_compatible_bin():
    # 6 and 5 open bins with rooms 4 and 5; 4 fits the first exactly but shares its source
    assert packing.pack([6, 5, 4], [1, 2, 1], [0, 0, 0], 10) == [(0, 0), (1, 0), (1, 5)]
    assert packing.pack([6, 5, 4], [1, 2, 4], [1, 2, 4], 10) == [(0, 0), (1, 0), (0, 6)]
    assert packing.pack([6, 5, 4], [1, 2, 4], [1, 1, 1], 10) == [(0, 0), (1, 0), (2, 0)]


def test_near_duplicates_are_packed_apart(spark, tmp_path):
    words = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join([*words[:-1], f"end{i}"]), f"s{i}") for i in range(3)] + [(3, "something else", "s3")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    bins = {r.doc_id: r.bin_id for r in packing.packed_sequences(spark, str(tmp_path)).collect()}
    assert len(bins) == 4 and len({bins[i] for i in range(3)}) == 3


@pytest.mark.parametrize("capacity", [7, 100])
def test_packing_is_whole_and_free_of_conflicts(documents, capacity):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["é" * rng.randrange(60) for _ in range(200)]
    source = [rng.choice(["hot", "hot", "a", "b", None]) for _ in texts]
    plan = packing.pack_documents(documents(texts, source=source), capacity).toPandas().sort_values(["doc_id", "piece"])
    sizes = plan.groupby("doc_id")["length"].sum()
    assert sizes.tolist() == [len((t or "").encode()) for t in texts]
    assert (plan["start"] == plan.groupby("doc_id")["length"].cumsum() - plan["length"]).all()
    assert plan.groupby("bin_id")["length"].sum().max() <= capacity
    plan["source"] = [source[i] for i in plan["doc_id"]]
    assert not plan[plan["source"].notna()].duplicated(["bin_id", "source"]).any()
    assert packing.pack_documents(documents(texts).where("false")).count() == 0


def test_busy_hosts_are_swept_in_parts(spark, monkeypatch):
    """One host has all URLs; a rule without a path fits its URLs without one too."""
    monkeypatch.setattr(url_rules, "PART_KEYS", 50)
    rules = spark.createDataFrame([("block", "net", ""), ("allow", "a.net", "/en/")], "verdict string, host string, path string")
    urls = [f"http://a.net/{x}/{i}" for i in range(500) for x in ("en", "de")] + ["http://a.net", "net", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    judged = url_rules.judge(pages, rules)
    assert "hashpartitioning(site" in (plan := judged._jdf.queryExecution().toString()) and re.search(r"hashpartitioning\(site#\d+, part#\d+", plan)
    rule = {r.page_id: r.rule for r in judged.collect()}
    assert [rule[i] for i in range(len(urls))] == ["a.net/en/", "net"] * 500 + ["net", None, None]
