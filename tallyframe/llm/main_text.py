"""The main text of web pages, parted from the rest by a minimum cut.

A page is read as a row of text blocks. Each block is tied to "content" or to
"boilerplate" as strongly as a classifier is sure of it, and to its neighbours on
the page and in the document tree, because blocks of one kind stand together.
The cheapest way to cut these ties so that the two sides fall apart labels every
block at once; a maximum flow finds it.

The classifier adds what the enclosing elements say by their tags and names to
what the block looks like: its length, links, ending and kind. How looks speak
for content is counted over all pages, by the blocks whose elements say plainly
what they are.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that start a block of their own.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is never page text.
SILENT = set("""audio button canvas datalist head iframe math noscript object script select style svg
template textarea title video""".split())
# Block elements that end where the next of them starts.
IMPLIED_END = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
               "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}

# How strongly an element speaks for content (above 0) or boilerplate, by its tag or role ...
TAGS = {"article": 3, "main": 3, "nav": -8, "footer": -8, "aside": -8, "menu": -8, "dialog": -8,
        "search": -8, "header": -4, "form": -3, "navigation": -8, "contentinfo": -8,
        "complementary": -8, "banner": -4, "alert": -8}
# ... and by the words of its class and id.
GOOD_NAMES = set("article body content entry main post story text".split())
BAD_NAMES = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs byline comment
comments consent cookie cookies disclaimer discussion disqus footer gdpr legal login masthead menu modal
nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted
promotion recommended related replies reply respond search share sharing sidebar signup social sponsor
sponsored subscribe subscription toolbar widget""".split())
NAMED_GOOD, NAMED_BAD = 3, -8
PLAIN = 3  # evidence of at least this strength makes a block an example

LOOKS_MOST = 1.5  # a block's looks count less than a plain element
SAME_PARENT, NEXT = 1.0, 0.25  # ties of neighbours in one element, and of others


class Block(NamedTuple):
    text: str
    looks: int
    evidence: int
    parent: int


class _Reader(HTMLParser):
    """Collects a page's blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, evidence, number
        self.elements = 0
        self.silent = ""
        self.parts: list[str] = []
        self.in_link, self.linked = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if tag in IMPLIED_END.get(self.open[-1][0], ()):
                self.open.pop()
            if tag != "hr":
                self.elements += 1
                above = self.open[-1][1]
                self.open.append((tag, above + self.evidence(tag, dict(attrs)), self.elements))

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.silent = "" if tag == self.silent else self.silent
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
            for n in range(len(self.open) - 1, 0, -1):
                if self.open[n][0] == tag:
                    del self.open[n:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)

    def evidence(self, tag: str, attrs: dict[str, str | None]) -> int:
        if tag in ("html", "body"):
            return 0
        within = any(name in ("article", "main") for name, _, _ in self.open)
        found = 0 if tag == "header" and within else TAGS.get(tag, 0)
        found += TAGS.get((attrs.get("role") or "").lower(), 0)
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        words = set(re.sub("([a-z])([A-Z])", r"\1 \2", names).lower().replace("_", "-").replace(
            "-", " ").split())
        if not words & {"has", "no", "with", "without"}:  # such names tell of other elements
            found += NAMED_BAD if words & BAD_NAMES else NAMED_GOOD if words & GOOD_NAMES else 0
        if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style") or ""):
            found += NAMED_BAD
        return found

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, evidence, number = self.open[-1]
            words = min(text.count(" ").bit_length(), 6)
            links = min(2 * self.linked // len(text), 1) + (self.linked > 0)
            kind = 2 if tag in ("li", "td", "th", "dt", "dd") else re.fullmatch("h[1-6]", tag) is not None
            looks = ((words * 3 + links) * 3 + int(kind)) * 2 + (text[-1] in ".!?…。")
            self.blocks.append(Block(text, looks, evidence, number if kind == 2 else self.parent()))
        self.parts, self.linked = [], 0

    def parent(self) -> int:
        return self.open[max(len(self.open) - 2, 0)][2]


LOOKS = 7 * 3 * 3 * 2


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of a page, in page order. An unfinished tag at its end is no text."""
    reader = _Reader()
    reader.feed(re.sub(r"<[A-Za-z/!][^<>]*\Z", "", html or ""))
    reader.close()
    reader.end_block()
    return reader.blocks


def minimum_cut(costs: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Labels with the least sum of denied costs and cut ties.

    A positive cost is paid by a node labelled False, a negative one by a node
    labelled True, and a tie ``(a, b, cost)`` if a and b differ.
    """
    left = list(costs)  # what can still flow out of (or, negative, into) each node
    room: list[dict[int, int]] = [{} for _ in costs]
    for a, b, cost in ties:
        room[a][b] = room[a].get(b, 0) + cost
        room[b][a] = room[b].get(a, 0) + cost
    while True:
        level = {node: 0 for node, cost in enumerate(left) if cost > 0}
        queue, reached = deque(level), False
        while queue:
            node = queue.popleft()
            reached |= left[node] < 0
            for other, free in room[node].items():
                if free and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not reached:
            return [node in level for node in range(len(costs))]
        choices = {node: iter(list(room[node])) for node in level}
        for start in [node for node, n in level.items() if n == 0]:
            path = [start]
            while path and left[start] > 0:
                node = path[-1]
                if left[node] < 0:
                    flow = min(left[start], -left[node], *(room[a][b] for a, b in zip(path, path[1:])))
                    left[start] -= flow
                    left[node] += flow
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= flow
                        room[b][a] += flow
                    path = [start]
                    continue
                for other in choices[node]:
                    if room[node][other] and level[other] == level[node] + 1:
                        choices[node] = _again(other, choices[node])
                        path.append(other)
                        break
                else:
                    path.pop()
                    if path:
                        next(choices[path[-1]])  # this way is used up


def _again(first: int, others: Iterator[int]) -> Iterator[int]:
    yield first
    yield from others


def label(blocks: list[Block], looks: list[float]) -> list[bool]:
    """Which blocks are content; ``looks`` holds the classifier's value of each kind of looks."""
    costs = [round(100 * (block.evidence + looks[block.looks])) for block in blocks]
    ties, last = [], {}
    for n, block in enumerate(blocks):
        sibling = last.get(block.parent)
        if sibling is not None:
            ties.append((sibling, n, round(100 * SAME_PARENT)))
        if n and sibling != n - 1:
            ties.append((n - 1, n, round(100 * NEXT)))
        last[block.parent] = n
    return minimum_cut(costs, ties)


def value_of_looks(counts: dict[int, tuple[int, int]]) -> list[float]:
    """Log odds of content for each kind of looks, from the pages with it in (content, boilerplate).

    Two made-up examples of each kind keep rare ones in bounds: blocks of eight or
    more words with few links for content, all others for boilerplate.
    """
    prior = [(2, 0) if n // 18 >= 3 and n // 6 % 3 < 2 else (0, 2) for n in range(LOOKS)]
    rows = [[c + p + 0.5 for c, p in zip(counts.get(n, (0, 0)), prior[n])] for n in range(LOOKS)]
    return [max(-LOOKS_MOST, min(LOOKS_MOST, math.log(good / bad))) for good, bad in rows]


def extract(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` without ``html_col`` and with ``out``: each page's main text.

    Blocks of content are joined by line ends in page order. In a block,
    character references are decoded and white space is a single space. A page
    without content, such as a null or empty one, has an empty text. Rows map one
    to one; a column that already has the name ``out`` is replaced.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [[0, 0] for _ in range(LOOKS)]
        for batch in batches:
            for html in batch.column(0):
                for looks, bad in {(block.looks, block.evidence < 0) for block in blocks_of(html.as_py())
                                   if abs(block.evidence) >= PLAIN}:
                    counts[looks][bad] += 1
        good, bad = zip(*counts)
        yield pa.RecordBatch.from_arrays([pa.array(range(LOOKS)), pa.array(good), pa.array(bad)],
                                         names=["looks", "good", "bad"])

    counted = (pages.select(html_col).mapInArrow(count, "looks long, good long, bad long")
               .groupBy("looks").agg(F.sum("good"), F.sum("bad")).collect())  # one row a kind
    looks = value_of_looks({kind: (good, bad) for kind, good, bad in counted})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column(0):
                blocks = blocks_of(html.as_py())
                texts.append("\n".join(block.text for block, good in zip(
                    blocks, label(blocks, looks), strict=True) if good))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())],
                                             names=schema.names)

    kept = [c for c in pages.columns if c not in (html_col, out)]
    schema = T.StructType([*pages.select(*kept).schema, T.StructField(out, T.StringType())])
    return pages.select(html_col, *kept).mapInArrow(run, schema)
