"""Corpus operators against brute force and exact round trips, odd rows included."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyframe.llm import (byte_bpe, chunks, exact_dedup, importance, licence_texts, licences, mixing,
                            personal_data, simhash, token_store, url_filter, vectors)

SCHEMA = "doc_id long, text string, source string, row_number string, size string"
# Made up for the tests: nulls, empty and long texts, case variants, repeated rows.
TEXTS = [None, "", " \n ", "One two three four five", "one TWO three four five", "É one", "é one",
         "x " * 40_000, "x " * 40_000 + "y", "a  b\n\n c\t'll don't \u3000日本 <|endoftext|>", "z" * 70_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(n, text, None if n == 3 else f"s{n % 3}", "r", "s") for n, text in enumerate(TEXTS)], SCHEMA)


def rows(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_round_trip_equals_tiktoken(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    model = byte_bpe.sentencepiece_model(ranks)
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={token: n for n, token in enumerate(ranks)})
    got = rows(byte_bpe.decode(byte_bpe.encode(docs, model), model))
    for n, text in enumerate(TEXTS):
        assert np.frombuffer(got[n]["ids"], "<u4").tolist() == plain.encode_ordinary(text or "")
        assert bytes(got[n]["decoded"]).decode() == (text or "")


def test_encoder_remembers_a_bounded_amount():
    # Made up for the test: texts without spaces, each with words of its own.
    encoder = chunks.ChunkEncoder(lambda tokens: [[len(token)] for token in tokens])
    most = 0
    for start in range(0, 100_000, 5_000):
        texts = [f"{n}日{n}本、{n}語。" * 10 for n in range(start, start + 5_000)]
        assert sum(map(len, encoder.encode(texts))) > 0
        assert encoder.encode(["a " + text for text in texts])
        most = max(most, encoder.characters + len(encoder.ids))
    assert most < 40 * chunks.REMEMBERED + 3 * sum(map(len, texts))


def test_encoder_keeps_common_words_when_it_forgets_rare_ones(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED", 1000)
    given = Counter()

    def encode_tokens(tokens):
        given.update(tokens)
        return [list(map(ord, token)) for token in tokens]

    encoder, shown = chunks.ChunkEncoder(encode_tokens), chunks.byte_characters()
    for start in range(0, 20_000, 500):
        # Made up for the test: every text has numbers of its own between common words.
        texts = [f"No {n} où {n}, of\n{n}" for n in range(start, start + 500)]
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            expected = "".join(shown[byte] for byte in text.encode())
            assert ids.decode("utf-32-le") == expected
        assert len(encoder.known) < 1000 + 4 * 500
    assert given[shown[32] + "où".encode().decode("latin-1").translate(shown)] == 1


def test_token_store_finds_every_key_and_no_other(spark, docs, scratch):
    from tokenizers import Tokenizer

    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        settings = file.read()
    library = Tokenizer.from_str(settings)
    library.encode_special_tokens = True
    extra = spark.createDataFrame([(None, "no key", "s", "r", "s")], SCHEMA)
    token_store.write_store(docs.union(extra), f"{scratch}/store", settings, end_id=2)
    asked = spark.createDataFrame([(n,) for n in [*range(-50, 50), None]], "doc_id long")
    got, start = rows(token_store.look_up(spark, f"{scratch}/store", asked)), None
    assert sorted(got) == list(range(len(TEXTS)))
    for n, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[n]["ids"], "<u4").tolist() == ids
        assert start is None or got[n]["start"] == start
        start = got[n]["start"] + len(ids)


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(1).choice(10**12, 5000, replace=False)
    slots = token_store.slots_of(token_store.perfect_hash(keys), keys)
    assert sorted(slots) == list(range(5000))


def test_exact_duplicates_by_blocks(docs):
    # A tiny block makes every text several blocks long.
    for block in (7, exact_dedup.BLOCK):
        short = docs.where("doc_id not in (7, 8, 10)") if block == 7 else docs
        got = rows(exact_dedup.exact_duplicates(short, block=block))
        assert sorted(n for n in got if not got[n]["kept"]) == [0, 3]
        assert (got[0]["keep_id"], got[3]["keep_id"], got[4]["group_size"]) == (1, 4, 2)


def test_exact_duplicates_with_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (1, "b"), (None, "b"), (None, None)],
                                 "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.count() == 3 and kept.columns == docs.columns
    assert exact_dedup.exact_duplicates(docs).where("kept").count() == 3


def test_simhash_links_all_fingerprints_within_the_radius(spark):
    rng = np.random.default_rng(3)
    prints = {0}
    for centre in rng.integers(0, 2**63, 40, dtype=np.uint64):
        for _ in range(12):
            near = int(centre)
            for bit in rng.choice(64, rng.integers(0, 6), replace=False):
                near ^= 1 << int(bit)
            prints.add(near)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    got = simhash.near_fingerprints(table).collect()
    assert components([tuple(x) for x in got], signed) == components(links, signed)


def test_crowded_variant_regions_are_split(spark, monkeypatch):
    # Made-up fingerprints that all lie close to one.
    rng = np.random.default_rng(5)
    prints = sorted({sum(1 << int(bit) for bit in rng.choice(63, 5, replace=False)) for _ in range(150)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    whole = components([tuple(x) for x in simhash.near_fingerprints(table).collect()], prints)
    monkeypatch.setattr(simhash, "CROWDED", 60_000)
    sizes = {}
    for bits, region, _, left in simhash.variant_regions(table, 2, 4).collect():
        sizes[bits, region] = sizes.get((bits, region), 0) + len(simhash.flips(bits, left))
    assert len({bits for bits, _ in sizes}) > 1 and max(sizes.values()) <= 60_000
    assert components([tuple(x) for x in simhash.near_fingerprints(table).collect()], prints) == whole


def test_variant_slices_find_the_same_links(monkeypatch):
    prints = np.array([0, 3, 15, 255, 2**63, 2**63 + 7], np.uint64)
    left = np.full(len(prints), 2)

    def found():
        return components([(int(x), int(y)) for a, b in simhash.variant_links(prints, left, 64, 4)
                           for x, y in zip(a, b)], [int(p) for p in prints])

    whole = found()
    monkeypatch.setattr(simhash, "AT_ONCE", 500)
    assert found() == whole and len(set(whole.values())) == 1


def test_fingerprint_by_definition():
    words = "the quick Brown fox jumps over the lazy dog again and again".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[n:n + 4]).encode(), 42) for n in range(len(words) - 3)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words), block=4) == wanted
    assert simhash.fingerprint(" \n") == 0


def test_near_documents_and_empty_tables(docs):
    got = rows(simhash.near_duplicates(docs))
    assert len(got) == len(TEXTS) and got[4]["component_id"] == 3 and got[2]["component_id"] == 0
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert mixing.sampled_copies(none).count() == 0
    assert importance.resample(none, docs.selectExpr("doc_id", "1 quality")).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "RANGE", 60)  # several ranges even for few vectors
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 24))
    data = np.concatenate([centres[rng.integers(0, 20, 300)]
                           + 0.25 * rng.standard_normal((300, 24)), rng.standard_normal((60, 24))])
    data[5] = data[6] * 3
    listed = [*map(list, data.tolist()), data[0].tolist(), data[0].tolist()]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    table = spark.createDataFrame(list(enumerate(listed + odd)), "vec_id long, embedding array<double>")
    x = np.array(listed)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    root = components([(int(a), int(b)) for a, b in np.argwhere(near)], range(len(listed + odd)))
    got = rows(vectors.near_vectors(table), "vec_id")
    assert near.sum() > 1000 and len(got) == len(root)
    for n in root:
        links = int(near[n].sum()) if n < len(near) else 0
        assert got[n][1:] == (links, root[n], root[n] == n), n


def test_vectors_are_compared_without_shuffled_copies(spark):
    table = spark.createDataFrame([(1, 1, [1.0, 0.0]), (2, 1, [0.0, 1.0])],
                                  "node long, copies long, vector array<double>")
    plan = vectors._links(table, 2, 2, 0.9)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_resampling_keeps_good_and_drops_bad_documents(spark):
    # Made-up prose and made-up junk, half of each labelled.
    rng = np.random.default_rng(5)
    words = [f"w{n}" for n in range(200)]
    texts = [" ".join(rng.choice(words, 60)) if n % 4 else "### ".join(rng.choice(words, 60))
             for n in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "int(doc_id % 4 <> 0) quality")
    held_out = importance.resample(docs, labels).where("doc_id >= 200").collect()
    assert np.mean([row["kept"] == bool(row["doc_id"] % 4) for row in held_out]) > 0.98


def test_kth_largest(spark):
    scores = spark.createDataFrame([(float(n % 50),) for n in range(1000)] + [(None,)], "x double")
    assert [importance.kth_largest(scores, "x", k) for k in (1, 20, 21, 1000)] == [49, 49, 48, 0]


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(n, "w " * (n % 40), ("b", "a", None)[min(n % 7, 2)])
                                  for n in range(2000)], "doc_id long, text string, source string")
    got = mixing.sampled_copies(docs).collect()
    taken = {}
    for row in got:
        assert row["copies"] in (0, 1, 2)
        taken.setdefault(row["target"], []).append(row["copies"] * row["size"])
    assert all(abs(sum(words) - target) <= 40 for target, words in taken.items())
    assert sorted(got) == sorted(mixing.sampled_copies(docs.repartition(3)).collect())
    assert mixing.mix(docs).count() == sum(row["copies"] for row in got)


def test_targets_share_what_full_sources_leave(spark):
    def targets(sizes):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        return {row["source"]: row["target"] for row in mixing.source_targets(
            table, (3, 1, 2), 1.5, 2).collect()}

    assert targets({"a": 10, "b": 100, "c": 100}) == pytest.approx({"a": 20, "b": 98.3333333, "c": 196.6666667})
    assert targets({None: 10, "b": 0, "é": 1000, "z": 90}) == pytest.approx({"b": 0, "z": 180, "é": 1450, None: 20})
    # A source for each document: the targets must add up, whatever their number.
    many = targets({f"s{n:05}": n % 50 for n in range(20_000)})
    assert sum(many.values()) == pytest.approx(1.5 * 24.5 * 20_000)
    assert all(target <= 2 * (int(name[1:]) % 50) for name, target in many.items())


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/x?q", "https://example.net/de/", "x://anet/", "http://example.net",
            "http://b.org/fr/1#t", "http://example.com/de", None, "no scheme", "http://net/?://x.org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("org", "/fr/", "allow")]
    got = rows(url_filter.judge_urls(pages, rules), "page_id")
    assert [got[n]["rule"] for n in range(len(urls))] == [
        "example.net/en/", "net/", None, None, "org/fr/", None, None, None, "net/"]
    assert got[0][1:3] == ("a.example.net", "/en/x") and got[6][1:3] == ("", "")
    assert url_filter.judge_urls(pages, []).where("verdict = 'allow'").count() == len(urls)


def test_url_rules_of_many_lengths_equal_brute_force(spark):
    # Made-up hosts and paths; one host is only dots, another longer than any rule's.
    draw = random.Random(5)
    hosts = [".".join(draw.choices(["a", "bb", "ccc", "é"], k=draw.randint(1, 4))) for _ in range(60)]
    rules = [url_filter.Rule(draw.choice(hosts), "/" + "xy"[n % 2] * draw.randint(0, 30), draw.choice(["allow", "block"]))
             for n in range(400)]
    urls = [(n, f"http://{draw.choice(['', 'www.', 'a.'])}{draw.choice(hosts)}/{'xy'[n % 2] * draw.randint(0, 40)}")
            for n in range(500)] + [(500, f"http://{'.' * 20_000}/"), (501, f"http://{'q' * 500}.{hosts[0]}/")]
    last = {(rule.host, rule.path): rule.verdict for rule in rules}
    wanted = {}
    for n, url in urls:
        host, _, path = url.removeprefix("http://").partition("/")
        fitting = [(len(h + p), len(h), h + p, verdict) for (h, p), verdict in last.items()
                   if f".{host}".endswith(f".{h}") and f"/{path}".startswith(p)]
        wanted[n] = max(fitting)[2:] if fitting else (None, "unknown")
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules, default="unknown")
    assert {row.page_id: (row.rule, row.verdict) for row in got.collect()} == wanted
    assert len({verdict for _, verdict in wanted.values()}) == 3


def test_personal_data_spans():
    # Invented addresses and numbers; the card and account pass their checks.
    text = ("Mail é a.b@c.de_x@y.org, ip 1.2.3.4.5.6.7.8 or 1.2.3.400, card 4111 1111 1111 1111, "
            "4111111111111112, +1 (555) 555-1234, GB82 WEST 1234 5698 7654 32, ssn 123-45-6789")
    found = [(kind, text[start:end]) for kind, start, end, _ in personal_data.find_spans(text)]
    assert found == [("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-1234"),
                     ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]
    assert personal_data.find_spans("a" * 200_000 + "1" * 200_000) == []


def test_licences_by_sentences():
    known = {text: name for name, text in licences.SENTENCES.items()}

    def named(text):
        return licences.match_rules(licences.find_sentences(text, known), licences.RULES)

    assert named("Some prose.\nReleased under the MIT License.\nMore prose") == ["MIT"]
    assert named("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use "
                 "this file except in compliance with the License.") == ["Apache-2.0"]
    assert named("A word on the MIT licence and its history.") == []
    assert re.sub(r"\s", "", licences.normalise("CC BY-NC 4.0")) == "ccbync40"


def test_account_numbers_end_where_their_country_says():
    # The published example numbers of these countries; what surrounds them is made up.
    accounts = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332",
                "SE45 5000 0000 0583 9825 7466", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    for after in ("", " BIC KREDBEBB", " 2024", " A", " Bank", "です", " 2024 PAID 1000"):
        for account in accounts:
            text = f"Pay to AB12 CDEF {account}{after}"
            assert [text[start:end] for kind, start, end, _ in personal_data.find_spans(text)
                    if kind == "iban"] == [account]
    text = " ".join(accounts)
    assert [text[start:end] for kind, start, end, _ in personal_data.find_spans(text)
            if kind == "iban"] == accounts
    assert not [1 for kind, *_ in personal_data.find_spans("BE68 5390 0754 7035 BIC") if kind == "iban"]


KNOWN = {sentence: name for name, sentence in licences.SENTENCES.items()}
PREPARED = licences.prepare(KNOWN)


def named(text):
    return licences.match_rules(licences.find_sentences(text, KNOWN, PREPARED), licences.RULES)


def test_every_licence_rule_matches_its_published_text():
    for licence, text in licence_texts.TEXTS:
        assert named(text) == [licence], text
    assert named("This program is free software: you can redistribute it and/or modify\nit under the terms "
                 "of the GNU General Public License as published by\nthe Free Software Foundation, either "
                 "version 3 of the License, or\n(at your option) any later version.") == ["GPL-3.0-or-later"]
    assert named("This program is free software; you can redistribute it and/or modify\nit under the terms "
                 "of the GNU General Public License as published by\nthe Free Software Foundation; either "
                 "version 2 of the License, or\n(at your option) any later version.") == ["GPL-2.0-or-later"]
    assert named("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a "
                 "copy of the MPL was not distributed with this\nfile, You can obtain one at "
                 "http://mozilla.org/MPL/2.0/.") == ["MPL-2.0"]


def test_bsd_clause_may_name_any_organisation():
    bsd = next(text for licence, text in licence_texts.TEXTS if licence == "BSD-3-Clause")
    ours = "Neither the name of the copyright holder nor the names of its contributors may be"
    assert ours in bsd
    # Made-up organisations.
    for clause in ("Neither the name of Example Inc. nor the names of its contributors may be",
                   "Neither the name of the University of\n# Example nor the names of any contributors may be",
                   "The name of the author may not be"):
        assert named(bsd.replace(ours, clause)) == ["BSD-3-Clause"]


def test_licence_in_source_comments():
    # A made-up file header, wrapped as editors do.
    mit = next(text for licence, text in licence_texts.TEXTS if licence == "MIT")
    wrapped = textwrap.wrap(mit, 60)
    for mark in ("# ", " * ", "// ", ""):
        for between in ([], [""]):
            lines = ["Copyright (c) 2020 Example", *between, *wrapped, *between, "import os"]
            assert named("\n".join(mark + line for line in lines)) == ["MIT"]


@pytest.mark.parametrize("licence, text", [
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or\nmodify it under the terms "
     "of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 "
     "of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify\nit under the terms "
     "of the GNU Affero General Public License as published\nby the Free Software Foundation, either version 3 of "
     "the License, or\n(at your option) any later version."),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE\n\nVersion 3, 29 June 2007\n\nCopyright (C) 2007"),
    ("GPL-2.0-or-later", "Licensed under GPLv2+."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee "
     "is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, Example Inc. has waived all copyright and related or neighboring "
     "rights to Example Data."),
    ("EPL-2.0", "This program and the accompanying materials are made\navailable under the terms of the Eclipse "
     "Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
     "License."),
    ("CC-BY-NC-4.0", "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International "
     "License. To view a copy of this license, visit the site."),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE.md file for details"),
    ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0-or-later BSD-3-Clause",
     "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause */"),
    ("", "It is not licensed under the MIT License."),
    ("", "This code is no longer licensed under the MIT License."),
    ("", "Parts of it are no longer\nlicensed under the MIT License"),
    ("", "It hasn't been released under the MIT License."),
    ("MIT", "This is not a toy.\n\nLicensed under the MIT License."),
    ("Apache-2.0 MIT", "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
    ("MIT", "Name: example\nLicense: MIT\nVersion: 3"),
    ("Apache-2.0", "# License: Apache-2.0"),
    ("", "License: see the file"),
])
def test_usual_licence_notices(licence, text):
    assert named(text) == licence.split()


def test_common_blocks_get_the_same_names(spark, monkeypatch):
    # Made-up texts of several blocks; a third of all rows are copies of one.
    docs = spark.createDataFrame(
        [(n, "same text" if n % 3 == 0 else f"text {n // 2}") for n in range(300)],
        "doc_id long, text string")
    found = []
    for common in (1, 4, 1000):  # no block, one block and all blocks are common
        monkeypatch.setattr(exact_dedup, "COMMON", common)
        found.append(sorted(exact_dedup.exact_duplicates(docs, block=4).collect()))
    assert found[0] == found[1] == found[2]
    assert rows(exact_dedup.exact_duplicates(docs))[0][1:] == (297, 100, False)
