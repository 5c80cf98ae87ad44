"""Operators on single texts, against brute force and the tokenizer library. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimscope.llm import bpe, language, licences, packing, quality, sharding, toxicity, url_filter
from claimscope.llm.batches import ChunkCache

TEXTS = [
    None, "", " ", "\n\n", "one", "a b  c\td\n\n e ", "It's the dog's  bone, isn't it?\n \nYes!", "Été déjà vu ΑΣ İ ß 中文 🙂🙂 12345",
    "x<|endoftext|>y <|endoftext|>", "the same five words here " * 9, "ab" * 3000, "word " * 5000, "\x1c\x85\xa0a b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "extra")], "doc_id long, text string, failures string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_the_library_and_decode(docs):
    known = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = bpe.encode_and_decode(docs, vocabulary("byte_bpe_50k.json")).where("doc_id IS NOT NULL").collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == known.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_packing_keeps_every_id_once_and_fills_sequences(docs):
    known = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = packing.pack(docs.where("doc_id IS NOT NULL").dropDuplicates(), vocabulary("word_bpe_49k.json"), window=64)
    rows = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), np.uint32).tolist()
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    places = [r["sequence_id"] * 64 + r["offset"] for r in rows]
    assert places == np.cumsum([0, *(r["length"] for r in rows)])[:-1].tolist()
    built = packing.sequences(pieces, window=64).orderBy("sequence_id").collect()
    assert all(len(r["ids"]) == 4 * 64 for r in built[:-1])
    assert b"".join(r["ids"] for r in built).startswith(b"".join(r["ids"] for r in rows))


def test_word_ids_equal_the_library():
    known = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    draw = random.Random(6)
    characters = "abcdeftrsABLVE'0123,.!?-_<|>\x00\x01\x1c\x7f\x85\xa0éßİ中🙂"
    words = ["".join(draw.choices(characters, k=draw.randint(1, 9))) for _ in range(5000)] + ["<|endoftext|>", "DON'T", "we'LL've"]
    codes = packing.word_codes(vocabulary("word_bpe_49k.json")).codes([[w.encode()] for w in words])
    assert [np.frombuffer(c, np.uint32).tolist() for c in codes] == [known.encode(w, add_special_tokens=False).ids for w in words]


def test_accented_word_ids_equal_the_library():
    known = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    letters = "".join(map(chr, range(0xC0, 0x100)))
    draw = random.Random(7)
    words = [*letters, *("".join(draw.choices(letters + "aeNST'.5", k=draw.randint(2, 9))) for _ in range(5000))]
    codes = packing.word_codes(vocabulary("word_bpe_49k.json")).codes([[w.encode()] for w in words])
    assert [np.frombuffer(c, np.uint32).tolist() for c in codes] == [known.encode(w, add_special_tokens=False).ids for w in words]


def test_a_full_cache_keeps_the_chunks_in_use():
    encoded = []

    def encode(chunks):
        encoded.extend(chunks)
        return [c.upper() for c in chunks]

    cache = ChunkCache(encode, limit=2 * ChunkCache.ENTRY_BYTES)
    assert cache.codes([[b"the", b"cat"], [b"the", b"dog"]]) == [b"THECAT", b"THEDOG"]
    assert cache.codes([[b"the", b"cow"]]) == [b"THECOW"]
    assert sorted(encoded) == [b"cat", b"cow", b"dog", b"the"]
    assert sorted(cache.known) == [b"cow", b"the"]


def test_quality_measures_equal_brute_force(docs):
    for row in quality.rule_ledger(docs).where("doc_id IS NOT NULL").collect():
        text = TEXTS[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert bool(row["failures"] & 1) == (len(words) < 10)


def test_policy_keeps_columns_and_ablation_counts_rules(spark, docs):
    kept = quality.passing(docs, "v1")
    assert kept.columns == docs.columns
    assert quality.passing(docs.limit(0), "v1").count() == 0
    ledger = spark.createDataFrame([(1,), (1,), (3,), (0,)], "failures long")
    found = {r["rule"]: (r["failed"], r["only_this"]) for r in quality.ablation(ledger, "base").collect()}
    assert found == {"too_few_words": (3, 2), "repeated_passages": (1, 0)}


def test_language_backs_off_to_parts_of_unseen_words(spark):
    rows = [(i, t, lang) for i in range(20) for t, lang in (("the thing is thinking", "en"), ("der sich schicht", "de"))]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "thinks"), (2, "Schichten!"), (3, "12 ..."), (4, None)], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(asked, model).collect()}
    assert [found[i][0] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= s <= 1 for _, s in found.values())


def test_toxicity_learns_on_other_rows(spark):
    plain, rude = "some quiet words about number {} today", "some quiet words you zorgle about number {} today"
    rows = [(i, (rude if i % 3 == 0 else plain).format("abcdefghij"[i % 10] * (i % 7 + 1)), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(table, model).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i >= 200)
    odd = spark.createDataFrame([(1, None, 1), (2, "", 2)], "doc_id long, text string, score int")
    assert toxicity.without_toxic(odd, model, 0.3).columns == odd.columns
    unlabelled = toxicity.train(table, table.limit(0))
    assert {r["score"] for r in toxicity.score(odd, unlabelled).collect()} == {0.0}


def test_licences_match_notices_in_lines_only(spark):
    notice = "Licensed under the Apache License, version 2.0"
    rows = [(1, f"Some text.\n{notice}\nMore."), (2, "A licence is a text about permission."), (3, None), (4, "")]
    found = {r["doc_id"]: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: found[i]["licence"] for i in found} == {1: "Apache-2.0", 2: None, 3: None, 4: None}
    assert found[1]["licences"][0]["passage"] == notice


def test_notices_that_differ_in_one_word_keep_their_own_licence(spark):
    terms = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as " \
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    conditions = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following " \
        "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the " \
        "following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the " \
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "This work is licensed under the GNU General Public License, version 3 or later.": "GPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 7.": None,
        terms.format("Lesser"): "LGPL-3.0-or-later",
        terms.format("Affero"): "AGPL-3.0-or-later",
        terms.format(""): "GPL-3.0-or-later",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-SA 2.5.": "CC-BY-SA-2.5",
        conditions: "BSD-2-Clause",
        f"{conditions}\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.": "BSD-3-Clause",
    }
    found = licences.scan(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licence"] for r in found} == dict(enumerate(notices.values()))


def test_notices_are_found_among_other_words(spark):
    texts = {
        "Copyright 2024 Acme Inc. Licensed under the Apache License, Version 2.0.": [("Apache-2.0", "Licensed under the Apache License, Version 2.0.")],
        "Copyright (c) 2020 Jane Doe. Released under the MIT License.": [("MIT", "Released under the MIT License.")],
        "We wrote this in spring. This work is licensed under the GNU General\n# Public License, version 3. It was fun, 5 times.": [
            ("GPL-3.0-only", "This work is licensed under the GNU General\n# Public License, version 3.")
        ],
        "Code: licensed under the GNU General Public License, version 2.1, or so.": [],
        "The text is licensed under CC BY-SA 4.0. The code is released under the MIT License.": [
            ("MIT", "released under the MIT License."), ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0.")
        ],
        "İ. Released under the MIT License. " * 3: [("MIT", "Released under the MIT License.")],
    }
    found = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [(x["licence"], x["passage"]) for x in r["licences"]] for r in found} == dict(enumerate(texts.values()))


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * len(before)
    rows = spark.range(1000).select(F.when(F.col("id") > 300, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"))
    placed = sharding.place(rows, names)
    assert placed.count() == 1000
    assert placed.where("doc_id IS NULL").select("shard").distinct().count() == 10


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    rows = [
        (1, "http://A.Example.org/es/1?x"), (2, "http://b.org/"), (3, "http://b.org"), (4, None), (5, "no scheme"),
        (6, "http://pills.net/buy/7"), (7, "http://news.net/read/7"), (8, "http://notexample.org/es/1"),
    ]
    rules = (("allow", "org", "/"), ("block", "example.org", "/es/"))
    seen = [(f"http://{'pills' if i % 2 else 'news'}.net/p/{i}", bool(i % 2)) for i in range(40)]
    mined = url_filter.mine(spark.createDataFrame(seen, "url string, unwanted boolean"))
    found = {r["page_id"]: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), rules, mined).collect()}
    assert [found[i]["verdict"] for i in range(1, 9)] == ["block", "allow", "allow", "allow", "allow", "block", "allow", "allow"]
    assert [found[i]["rule"] for i in (1, 2, 3, 8)] == ["example.org/es/", "org/", None, "org/"]
    assert (found[1]["host"], found[1]["path"], found[5]["host"]) == ("a.example.org", "/es/1", "")


def test_no_url_rules_come_from_chance(spark):
    # A quarter of the site's pages is unwanted, whatever their URL; all of the shop's are.
    draw = random.Random(1)
    words = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    site = [(f"http://site.net/{draw.choice(words)}/x{draw.choice(words)}", draw.random() < 0.25) for _ in range(1000)]
    shop = [(f"http://pills.net/buy/{i}", True) for i in range(30)]
    assert url_filter.mine(spark.createDataFrame(site, "url string, unwanted boolean")).count() == 0
    mined = url_filter.mine(spark.createDataFrame(site + shop, "url string, unwanted boolean")).collect()
    assert {tuple(r["token"]) for r in mined} == {("host1=pills",), ("path=0",), ("path=buy",)}
