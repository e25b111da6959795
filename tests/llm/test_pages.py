"""Page extraction and archive conversion. Pages and archives are made up for the tests."""

import itertools
import random
import time

from pyspark.sql import functions as F

from ridestream.llm import html_text, warc
from ridestream.session import run_dir

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>My site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy now, it is cheap.</div>
<article><h1>Rain &amp; wind</h1><p>It   rained all<br>night, and the wind took two old trees down by the church.<p>Then it <b>stopped</b>.
<div class="cookie-notice">We use cookies</div><p>1 &lt; 2.</p></article>
<section class="comments"><p>A reader says that none of this is true, and says so at some length.</p></section><footer>&copy; me"""


def test_article_without_its_surroundings():
    assert html_text.main_text(PAGE) == ("Rain & wind It rained all night, and the wind took two old trees down by the church. "
                                         "Then it stopped. 1 < 2.")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p> ") == ""


def test_careless_names_around_an_article():
    text = "It rained all night, and the wind took two old trees down by the church."
    for attributes in ("class=has-sidebar", "class='page no-sidebar'", "style='overflow:hidden'", "aria-hidden=false",
                       "class='sidebar-layout'", "id=search data-id=menu"):
        for tag, inner in (("body", "div"), ("body", "article"), ("div", "article"), ("div", "main")):
            page = f"<{tag} {attributes}><{inner} class=content><p>{text}</p></{inner}></{tag}>"
            assert html_text.main_text(page) == text, page
    for attributes in ("hidden", "style='color:red;display: none'", "class=related-posts", "class=comments"):
        assert html_text.main_text(f"<div {attributes}><article><p>{text}</p></article></div>") == "", attributes
    assert html_text.main_text(f"<article><p>{text}</p><div class=widget><article><p>Read on.</p></article></div></article>") == text


def test_open_head_and_empty_drawing_hide_no_text():
    text = "It rained all night, and the wind took two old trees down by the church."
    for head in ("<head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title><link rel=icon href=i>",
                 "<head><title>T</title></head><body><svg viewBox='0 0 1 1'/>", "<svg><title>T</title><path d='M0'/></svg>"):
        assert html_text.main_text(f"<html>{head}<article><p>{text}</p></article>") == text, head


def test_article_parts_that_look_like_something_else():
    text = "It rained all night, and the wind took two old trees down by the church."
    for part in ("<div class=share-price><p>Shares fell.</p></div>", "<section id=search-and-rescue><p>Shares fell.</p></section>",
                 "<ul><li><a href=a>Shares</a></li> <li><a href=b>fell.</a></li></ul>"):
        assert html_text.main_text(f"<article><p>{text}</p>{part}<p>{text}</p></article>") == f"{text} Shares fell. {text}", part
    assert html_text.main_text(f"<article><p>{text}</p><div class=share-bar><p>Tell your friends.</p></div></article>") == text
    assert html_text.main_text(f"<body><form action=/><div><p>{text * 3}</p></div></form></body>") == text * 3


def test_long_and_broken_pages_take_linear_time():
    start = time.process_time()
    for part in ("<div><p>some short words</p></div>", "<p>" + "w " * 90 + "</p><p><a href=x>link</a></p>", "<p <b ", "<i a=\"b>", "<div></nav>x"):
        html_text.main_text("<body>" + part * 40_000)
    assert time.process_time() - start < 60  # hours, if it grew with the square


def test_cut_is_minimal():
    rng = random.Random(7)
    for _ in range(200):
        n = rng.randrange(1, 7)
        costs = [rng.randrange(-5, 6) for _ in range(n)]
        edges = [(a, b, rng.randrange(1, 4)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        price = lambda labels: (sum(c if c > 0 and not x else -c if c < 0 and x else 0 for c, x in zip(costs, labels))
                                + sum(w for a, b, w in edges if labels[a] != labels[b]))
        assert abs(price(html_text.minimum_cut(costs, edges)) - min(map(price, itertools.product([True, False], repeat=n)))) < 1e-6


def test_extract_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", PAGE), (2, "u", PAGE)], "page_id bigint, url string, html string")
    got = html_text.extract(pages).collect()
    assert [r.n_chars > 0 for r in sorted(got, key=lambda r: r.page_id)] == [False, True, True]


def _arc(version, bodies):
    fields = warc.ARC_FIELDS[version]
    described = f"{version} 0 test\n{' '.join(fields)}\n".encode()
    line = lambda url, n: " ".join({"url": url, "ip": "192.0.2.1", "date": "20240229010203", "mime": "text/html", "length": str(n)}
                                   .get(f, "-") for f in fields).encode() + b"\n"
    return line("filedesc://t", len(described)) + described + b"\n" + b"".join(
        line(f"http://e.example/{i} x", len(b)) + b + b"\n" for i, b in enumerate(bodies))


def test_archives_round_trip(spark):
    """Both versions, payloads that hold line ends, record marks and bytes that are no text, and an empty file."""
    http = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
    bodies = [http + b"one\n\nWARC/1.1\r\n\r\n", http + b"two", b"\xff\x00 no http", http + b"two", http]
    archives = spark.createDataFrame([("a", _arc("1", bodies)), ("b", _arc("2", bodies[:2])), ("c", b""), ("d", None)],
                                     "archive string, content binary")
    got = warc.convert(archives, F.col("url"), f"{run_dir(spark, 'test')}/warc").toPandas()
    assert len(got) == 7
    whole = got[got["record_type"] != "revisit"]
    assert sorted(map(bytes, whole["payload"])) == sorted({b.removeprefix(http) for b in bodies})
    assert (whole["payload_digest"] == [warc.sha1_base32(bytes(p)) for p in whole["payload"]]).all()
    held = whole.set_index("record_id")["payload_digest"]
    for r in got[got["record_type"] == "revisit"].itertuples():
        assert held[r.refers_to_id] == r.payload_digest
    assert set(got["date"]) == {"2024-02-29T01:02:03Z"}
    assert (got["record_type"] == "resource").sum() == 1
