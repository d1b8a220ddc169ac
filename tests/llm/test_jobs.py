"""Registered corpus jobs over small stored tables with repeated and missing ids."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from tallyframe.llm import importance, jobs

# Made up for the tests: equal texts in other letters, repeated rows, ids that repeat or are missing.
DOCS = [(1, "Same Text"), (1, "same text"), (None, "SAME text"), (4, "same text"), (5, None), (6, ""),
        (7, "É"), (8, "é"), (8, "é"), (None, None)]


def lowered(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def test_exact_duplicates_keep_every_row(spark, scratch):
    spark.createDataFrame(DOCS, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    expected = []
    for doc, text in DOCS:
        group = [other for other, copy in DOCS if lowered(copy) == lowered(text)]
        expected.append((doc, max((n for n in group if n is not None), default=None), len(group),
                         hashlib.sha256(lowered(text).encode()).hexdigest()))
    got = jobs.exact_duplicate_documents(spark, scratch).collect()
    assert sorted(map(str, expected)) == sorted(
        str((row["doc_id"], row["keep_id"], row["group_size"], row["text_sha256"])) for row in got)
    kept = [row["text_sha256"] for row in got if row["kept"]]
    assert len(kept) == len(set(kept)) == len({row["text_sha256"] for row in got})


def test_resampling_repeats_exactly_with_repeated_ids(spark):
    rng = np.random.default_rng(7)
    words = [f"w{n}" for n in range(50)]
    rows = [(n % 40, " ".join(rng.choice(words, 30)) if n % 4 else "### " * 30) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(40)], "doc_id long, quality int")
    runs = [sorted(importance.resample(docs.coalesce(1), labels, sample=40).collect()) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 400
    assert all(row["kept"] == bool(row["doc_id"] % 4) for row in runs[0])
