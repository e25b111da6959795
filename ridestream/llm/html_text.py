"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text at its block-level tags. Every block is a node
between two terminals: what it costs to call it boilerplate is its capacity to the
content terminal, and the other way round. The costs come from the elements around
the block, their class and id, its length and its share of link text. Edges between
neighbours in page order, and between neighbours whose elements have one parent, charge for
labelling them differently. The minimum cut is the cheapest labelling: a short
paragraph goes with the article around it, and a lone sentence in a menu does not.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridestream.sources.tables import read_table

# A comment, a drawing closed in its own tag, an element whose content is not text, or a tag. Unclosed elements end with
# the page, unclosed tags before the next one. A head is no such element, as its end tag may be left out; what it holds is.
ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|noscript|template|iframe|svg|textarea|select|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*)({ATTRIBUTES})(?:>|(?=<)|\Z)"
    r"|<[!?/][^<>]*+(?:>|(?=<)|\Z)", re.S | re.I)
SPACE = re.compile(r"\s+")
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
INVISIBLE = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of these is closed by the next of its kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

# Log odds, content against boilerplate, of an element around a block; the strongest for and against count.
ELEMENTS = {"article": 4.0, "main": 3.0, "nav": -8.0, "aside": -8.0, "footer": -8.0, "form": -8.0, "button": -8.0,
            "header": -3.0, "dialog": -8.0, "menu": -8.0}
# Nothing in these is the page's content, not even an article; other boilerplate may be an article's wrapper.
SURE_ELEMENTS = frozenset("nav aside footer button dialog menu".split())
PAGE_ELEMENTS = frozenset("html head body".split())  # their names describe the whole page
# Names that tell what a layout has or what a post is about, not what the element is.
DESCRIPTION = re.compile(r"(?<!\S)(?:(?:has|no|with|without|category|tag)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled))(?!\S)", re.I)
# Such elements hold articles of their own: what readers write, and teasers of other pages.
OTHER_ARTICLES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus|related|recommended|sponsor(?:ed)?)(?:$|[\s_-])", re.I)
CONTENT_NAME = re.compile(r"^(?:article|content|post|entry|story|main|body)(?:$|[-_])", re.I)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "footer masthead cookie cookies consent notice alert popup modal newsletter subscribe signup login share sharing social "
    "related recommended comment comments replies disqus widget copyright legal toolbar pagination complementary contentinfo "
    "search".split())
BOILERPLATE_NAME = re.compile(rf"(?:^|[\s_-])(?:{'|'.join(sorted(BOILERPLATE_WORDS))})(?:$|[\s_-])", re.I)
# Words that say nothing about what an element holds. In an article, a name with any other word is the name of a topic.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons center col column container content fixed form google group header icon icons inline inner "
    "item items left link links list main message middle more outer overlay page panel post posts right row section site slot sticky text "
    "top unit wrap wrapper".split())
CONTENT_NAME_ODDS, BOILERPLATE_NAME_ODDS = 2.0, -8.0
PAGE_FORM_ODDS = -1.5  # of a form right below the body, which may hold the whole page
BASE_ODDS, LENGTH_ODDS, LINK_ODDS = -0.5, 2.5, -4.0  # of any block, for 200 characters or more, for nothing but links
ARTICLE_LINK_ODDS = -2.5  # the same in an article, which may have lists of links
NEXT_COST, SAME_ELEMENT_COST = 0.5, 0.5


@dataclass
class Element:
    tag: str
    odds: float
    number: int
    sure: bool = False  # that no article inside is the page's content


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    odds: float = 0.0
    element: int = 0
    text: str = ""


def _names_boilerplate(names: str, in_article: bool) -> bool:
    """Whether class names and the like are those of boilerplate; ``share-price`` in an article is not, ``share-bar`` is."""
    if not BOILERPLATE_NAME.search(names):
        return False
    words = [set(filter(str.isalpha, re.split("[_-]", name))) for name in names.lower().split()]
    return not in_article or any(w & BOILERPLATE_WORDS and w <= BOILERPLATE_WORDS | LAYOUT_WORDS for w in words)


def _opened(tag: str, attributes: str, outer: Element, number: int) -> Element:
    """An element with the odds of its content: boilerplate counts first, else the best sign so far.

    An article or main element starts anew inside a wrapper that only looks like
    boilerplate. One inside a part of another article is a comment or a teaser.
    """
    if tag in PAGE_ELEMENTS:
        return Element(tag, outer.odds, number, outer.sure)
    own, sure = ELEMENTS.get(tag, 0.0), outer.sure or tag in SURE_ELEMENTS
    if attributes:
        found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
        names = DESCRIPTION.sub(" ", " ".join(found[x] for x in ("class", "id", "role") if x in found))
        hidden = "hidden" in found or bool(INVISIBLE.search(found.get("style", "")))
        if hidden or _names_boilerplate(names, outer.odds >= ELEMENTS["article"]) or found.get("aria-hidden", "").lower() == "true":
            own, sure = BOILERPLATE_NAME_ODDS, sure or hidden or bool(OTHER_ARTICLES.search(names))
        elif own == 0.0 and any(map(CONTENT_NAME.search, names.split())):
            own = CONTENT_NAME_ODDS
    if tag == "form" and outer.tag in PAGE_ELEMENTS and own == ELEMENTS["form"]:
        own = PAGE_FORM_ODDS
    if tag == "header" and outer.odds > 0:
        own = 0.0  # the heading of an article, not of the site
    if own < 0:
        sure = sure or outer.odds >= ELEMENTS["article"]
    elif tag in ("article", "main") and not sure:
        return Element(tag, max(own, outer.odds), number)
    return Element(tag, min(own, outer.odds) if min(own, outer.odds) < 0 else max(own, outer.odds), number, sure)


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page that have text, in page order."""
    found: list[Block] = []
    open_elements = [Element("", 0.0, 0)]
    open_tags: Counter[str] = Counter()
    block, links, number, at = Block(), 0, 0, 0

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            block.linked += len(text) * (links > 0)

    def closed() -> Block:
        if block.parts:
            block.text = SPACE.sub(" ", unescape("".join(block.parts))).strip()
            if block.text:
                block.odds, block.element = open_elements[-1].odds, open_elements[max(0, len(open_elements) - 2)].number
                found.append(block)
            return Block()
        return block

    for mark in MARKUP.finditer(html):
        add(html[at:mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif tag == "a":
            links = 0 if mark[2] else 1
        elif tag not in INLINE:
            block = closed()
            if open_tags[tag] and (mark[2] or tag in SELF_CLOSING):
                # up to the last open one of this kind; one in another container stays open
                for depth in range(len(open_elements) - 1, 0, -1):
                    if open_elements[depth].tag == tag:
                        open_tags.subtract(e.tag for e in open_elements[depth:])
                        del open_elements[depth:]
                        break
                    if not mark[2] and open_elements[depth].tag not in SELF_CLOSING:
                        break
            if not mark[2] and tag not in VOID:
                number += 1
                open_elements.append(_opened(tag, mark[4], open_elements[-1], number))
                open_tags[tag] += 1
    add(html[at:])
    closed()
    return found


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label each node True or False at the least total cost.

    A node with ``costs`` above zero pays that much for False, one below zero pays
    its size for True; an edge (a, b, cost) charges for different labels. Each node
    of the first kind sends flow to the nearest ones of the second along paths that
    have room. When it finds none any more, all that it reaches is True, and no later
    path can lead through there; so every node is given up only once, and long pages
    take time in proportion to their length.
    """
    room: list[dict[int, float]] = [{} for _ in costs]
    for a, b, cost in edges:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    left, content = list(costs), [False] * len(costs)
    for start in range(len(costs)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for other, space in room[node].items():
                    if space > 1e-9 and other not in came and not content[other]:
                        came[other] = node
                        if left[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end < 0:
                for node in came:
                    content[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(room[a][b] for b, a in zip(path, path[1:])))
            left[start] -= flow
            left[end] += flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by single spaces; empty for a null or empty page."""
    blocks = blocks_of(html or "")
    costs = [b.odds + BASE_ODDS + LENGTH_ODDS * min(1.0, len(b.text) / 200)
             + (ARTICLE_LINK_ODDS if b.odds >= ELEMENTS["article"] else LINK_ODDS) * min(1.0, b.linked / len(b.text)) for b in blocks]
    edges, before = [], {}
    for i, b in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_COST))
        if b.element in before:
            edges.append((before[b.element], i, SAME_ELEMENT_COST))
        before[b.element] = i
    return " ".join(b.text for b, content in zip(blocks, minimum_cut(costs, edges)) if content)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html); repeated rows get equal texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the table."""
    return extract(read_table(spark, data_dir, "pages"))
