"""Phrase mining against counting every phrase by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallyframe.llm import phrases


def counted(texts, support, longest, most):
    """The same result from plain counters: {lang: [(phrase, a, l, r, n, score)]}."""
    counts: dict[str, Counter] = {}
    for text, lang in texts:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1)
                       for i in range(len(words) - k + 1))
    found = {}
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= support and len(p) > 1}
        held = {q for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                if often[q := p[i:i + k]] <= a}
        rows = []
        for p, a in often.items():
            if p not in held:
                score, k = min((1000 * a * own[()] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((" ".join(p), a, own[p[:k]], own[p[k:]], own[()], score))
        rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        if rows:
            found[lang] = rows[:most]
    return found


def mined(df):
    found = {}
    for row in sorted(df.collect(), key=lambda row: (row["lang"], row["rank"])):
        found.setdefault(row["lang"], []).append(tuple(row)[2:])
        assert row["rank"] == len(found[row["lang"]])
    return found


def test_equals_counting_every_phrase(spark):
    # Made up for the test: random words, marks inside and between them, other white space.
    draw = random.Random(5)
    words = ["New", "york", "new", "City", "é", "a b", "É", "of", "x"]
    texts = [("".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n", "."])
                      for _ in range(draw.randrange(60))), draw.choice(["en", "en", None, "und", ""]))
             for _ in range(150)]
    texts += [(None, "en"), ("", None), ("york " * 3000, "en"), ("one two three", "rare")] + texts[:20]
    docs = spark.createDataFrame(texts, "text string, lang string").withColumnRenamed("x", "n")
    for partitions in (1, 7):
        got = mined(phrases.collocations(docs.repartition(partitions), support=12, longest=4, most=40))
        assert got == counted(texts, 12, 4, 40)


def test_shards_of_any_size_lose_nothing(spark):
    texts = [("the cat sat on the mat " * (n % 3), "en") for n in range(60)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    for words in (1, 100, 10**6):
        assert mined(phrases.collocations(docs, support=30, shard_words=words)) == counted(texts, 30, 5, 2000)


def test_no_rows_without_frequent_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.union(spark.createDataFrame([("a b", None)], docs.schema))).count() == 0


def test_chance_meetings_of_common_words_are_not_counted(spark, monkeypatch):
    # Made up for the test: 40 phrases of rare words, one of words a little commoner, and noise.
    draw = random.Random(3)
    parts = [f"left{n} right{n}" for n in range(40)] * 12 + [f"left{n}. right{n}" for n in range(40)] * 3
    parts += ["middle part"] * 17 + [f"alone{n}" for n in range(40)] * 20
    parts += [" ".join(f"common{draw.randrange(30)}" for _ in range(12)) for _ in range(1000)]
    draw.shuffle(parts)
    texts = [(". ".join(parts[n::50]), "en") for n in range(50)]
    found, search = [], phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *a, **k: found.append(search(*a, **k)) or found[-1])
    docs = spark.createDataFrame(texts, "text string, lang string")
    expected = counted(texts, 12, 5, 40)
    assert expected["en"][0][0] == "middle part"
    assert mined(phrases.collocations(docs, support=12, most=40, shard_words=1000)) == expected
    assert not [row for rows in found for row in rows.where("length > 1 and phrase like '%common%'").collect()]


def test_too_few_rare_phrases_do_not_let_in_the_commonest_words(spark, monkeypatch):
    # Made up for the test: 25 phrases of rare words, 20 of words a little commoner, and noise.
    draw = random.Random(4)
    parts = [f"left{n} right{n}" for n in range(25)] * 14 + [f"upper{n} lower{n}" for n in range(20)] * 40
    parts += [" ".join(f"common{draw.randrange(30)}" for _ in range(12)) for _ in range(1000)]
    draw.shuffle(parts)
    texts = [(". ".join(parts[n::50]), "en") for n in range(50)]
    found, search = [], phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *a, **k: found.append(search(*a, **k)) or found[-1])
    docs = spark.createDataFrame(texts, "text string, lang string")
    assert mined(phrases.collocations(docs, support=12, most=40, shard_words=1000)) == counted(texts, 12, 5, 40)
    assert len(found) > 1
    assert not [row for rows in found for row in rows.where("length > 1 and phrase like '%common%'").collect()]


def test_all_words_are_let_in_where_phrases_stay_few(spark):
    # Made up for the test: two languages with fewer phrases than asked for, one of them with none.
    draw = random.Random(6)
    texts = [(" ".join(draw.choice("abcdefgh") for _ in range(40)) + ". rare pair", "en") for _ in range(60)]
    texts += [(f"word{n} once", "de") for n in range(30)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    assert mined(phrases.collocations(docs, support=20, shard_words=100)) == counted(texts, 20, 5, 2000)
