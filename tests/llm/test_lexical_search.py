"""Ranked search against scoring every document by hand."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import lexical_search

DOCS = "doc_id long, text string, score string, rank string"


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs, queries, top=10):
    """{query: [(rank, doc_id, score)]} from plain loops."""
    counts = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    found = {}
    for query, text in queries:
        scores = []
        for doc, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        found[query] = [(rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return {query: rows for query, rows in found.items() if rows}


def searched(df):
    found = {}
    for row in sorted(df.collect(), key=lambda row: (row["item_id"], row["rank"])):
        found.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))
    return found


def random_texts(draw, count, length):
    # Made up for the test: common and rare words, capitals, marks, letters beyond ASCII.
    words = [f"{a}{b}" for a in ("Wind", "sun-", "É", "x7 ") for b in ("", "a", "lt", "_y", "über", "\xa0z")]
    return [" ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(1, length)))
            for _ in range(count)]


@pytest.mark.parametrize("limits", [{}, {"segment": 70, "most_terms": 8}])
def test_equals_scoring_every_document(spark, limits):
    draw = random.Random(3)
    docs = list(enumerate(random_texts(draw, 400, 40)))
    docs += docs[:30] + [(500, None), (501, ""), (502, " .-"), (None, docs[3][1]), (503, "wind " * 20_000)]
    queries = list(enumerate([*random_texts(draw, 12, 12), None, "", "?", "absent", "wind WIND"]))
    table = spark.createDataFrame([(n, text, "s", "r") for n, text in docs], DOCS).repartition(5)
    items = spark.createDataFrame(queries, "item_id int, text string")
    assert searched(lexical_search.search(table, items, **limits)) == ranked(docs, queries)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "s", "r")], DOCS)
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert searched(lexical_search.search(docs, items)) == ranked([(1, "a")], [("q", "a")])
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0


def test_a_summary_is_never_below_its_documents():
    rng = np.random.default_rng(2)
    factors = (rng.integers(0, 10**6, (300, 40)) * (rng.random((300, 40)) < 0.2)).astype(np.int32)
    segment = lexical_search.Segment(factors)
    for term in range(40):
        blocks, summaries = segment.blocks(term)
        assert sorted(np.concatenate(blocks)) == np.flatnonzero(factors[:, term]).tolist()
        for docs, summary in zip(blocks, summaries, strict=True):
            assert (summary.astype(int) * lexical_search.STEP >= factors[docs]).all()
