"""Main text of made-up pages, and the minimum cut against trying every labelling."""

from __future__ import annotations

import itertools
import random

import pytest

from tallyframe.llm import main_text

# Made up for the tests: pages of different builds, each with the text to find.
SENTENCE = "The harbour was quiet that morning, and nobody had seen the boat leave."
PAGES = {
    "plain": (f"<html><head><title>No</title><style>p{{}}</style><script>var a='</p><p>no</p>';</script></head>"
              f"<body><nav><ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul></nav>"
              f"<div class=ad>Buy this now, it is good for you and cheap.</div><article><h1>A &amp; B</h1>"
              f"<p><b>Short.<br><p>{SENTENCE}</article><footer>&copy; us</footer>", f"A & B\nShort.\n{SENTENCE}"),
    "comments": (f"<main><h2>T</h2><p>{SENTENCE}</p><section id='comments'><p>{SENTENCE} I think so too.</p>"
                 f"</section></main><aside><p>{SENTENCE}</p></aside>", f"T\n{SENTENCE}"),
    "no semantics": (f"<div id='top-menu'><a href=1>One</a> <a href=2>Two</a></div><div id=content><div><p>{SENTENCE}"
                     f"</p><p>Yes.</p><p>{SENTENCE}\n  {SENTENCE}</p></div></div><div class='cookie-notice'>{SENTENCE}"
                     f"</div><form><label>Name</label><input></form>", f"{SENTENCE}\nYes.\n{SENTENCE} {SENTENCE}"),
    "bare": (f"<p>{SENTENCE}</p><p>{SENTENCE}</p>", f"{SENTENCE}\n{SENTENCE}"),
    "header within": (f"<header>Site</header><article><header><h1>T</h1></header><p>a<i>b</i>&nbsp;&lt;c</p>"
                      f"<div class='share'>Share this story with all of your friends.</div><p>{SENTENCE} <a hre",
                      f"T\nab <c\n{SENTENCE}"),
    "unfinished script": (f"<article><p>{SENTENCE}</p><script>if (a < b) <p>no", SENTENCE),
    "empty": ("", ""), "null": (None, ""), "no text": ("<div></div></p></b><br/>", ""),
    "long": ("<article>" + "<p>Word.</p><ul><li>x" * 3000, "\n".join(["Word.\nx"] * 3000)),
}


def test_finds_the_text_of_each_page(spark):
    rows = [(name, html, "old", n) for n, (name, (html, _)) in enumerate(PAGES.items())] * 2
    pages = spark.createDataFrame(rows, "url string, html string, text string, looks int")
    found = main_text.extract(pages)
    assert found.columns == ["url", "looks", "text"]
    got = [(row["url"], row["text"]) for row in found.collect()]
    assert sorted(got) == sorted((name, text) for name, (_, text) in PAGES.items() for _ in range(2))
    assert main_text.extract(pages.where("false")).count() == 0


@pytest.mark.parametrize("seed", range(60))
def test_cut_is_the_cheapest(seed):
    draw = random.Random(seed)
    nodes = draw.randrange(1, 9)
    costs = [draw.randrange(-9, 10) for _ in range(nodes)]
    ties = [(a, b, draw.randrange(1, 7)) for a in range(nodes) for b in range(a) if draw.random() < 0.5]

    def price(labels):
        return (sum(abs(c) for c, good in zip(costs, labels) if c and good != (c > 0))
                + sum(c for a, b, c in ties if labels[a] != labels[b]))

    best = min(map(price, itertools.product([False, True], repeat=nodes)))
    assert price(main_text.minimum_cut(costs, ties)) == best
