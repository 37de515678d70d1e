"""Operators over documents, on small tables that the tests make up."""

from __future__ import annotations

import functools
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelens.llm import language_id, licences, mixing, packing, similar_documents, token_files, tokens, toxicity
from ratelens.llm.tokens import TextEncoder, read_vocabulary, tokenizer_path

DOCS = "doc_id bigint, text string"
ODD_TEXTS = [None, "", "   ", "one", "Two  blanks", "tab\t x  y", "line\n end <|endoftext|>", "é́ Ça 日本語 😀",
             "long " * 9000]


@functools.cache
def plain_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.cache
def plain_ids(name: str, text: str | None) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(3, "one"), (-7, "negative id")]
    # Columns whose names the operators use themselves must do no harm.
    return spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("x")).withColumn("score", F.lit(1))


@pytest.mark.parametrize("name", [packing.VOCABULARY, token_files.VOCABULARY])
def test_encoder_equals_the_tokenizer(name):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *["".join(rng.choices("ab1 .,'\n\t s é", k=60)) for _ in range(300)]]
    encoder = TextEncoder(read_vocabulary(tokenizer_path(name)))
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_ids(name, text)


@pytest.mark.parametrize("name", [packing.VOCABULARY, token_files.VOCABULARY])
def test_words_met_before_are_not_encoded_again(name, monkeypatch):
    encoder, encoded = TextEncoder(read_vocabulary(tokenizer_path(name))), []
    plain = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda parts: encoded.extend(parts) or plain(parts))
    texts = ["So one  two don't", None, "So two one\n one", "", "  two \u0301e"]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)]
        assert found == [plain_ids(name, text) for text in texts]
    assert encoded.count(" one") == encoded.count(" two") == 1


def test_encoder_keeps_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_BYTES", 5_000)
    encoder = TextEncoder(read_vocabulary(tokenizer_path(packing.VOCABULARY)))
    for i in range(0, 1000, 10):
        text = "often " * 2 + " ".join(f"w{j}" for j in range(i, i + 10))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_ids(packing.VOCABULARY, text)
    assert len(encoder._known) < 50 and "often" in encoder._known


def test_packing_loses_no_id_and_pads_little(spark, odd_docs):
    rng = random.Random(2)
    more = spark.createDataFrame([(i, "w " * rng.randint(0, 300)) for i in range(100, 400)], DOCS)
    docs = odd_docs.select("doc_id", "text").union(more)
    pieces = packing.pack_texts(docs, tokenizer_path(packing.VOCABULARY), 1, capacity=256, with_ids=True).collect()
    whole, windows, texts = Counter(), {}, {}
    for row in docs.collect():
        texts.setdefault(row.doc_id, set()).add(row.text)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(piece.ids) and piece.length == len(piece.ids) // 4 > 0
        windows.setdefault(piece.sequence_id, []).append((piece.offset, piece.length, piece.sequence_length))
        whole[piece.doc_id] += piece.length
        # A piece holds its document's ids from ``start`` on.
        own = [[*plain_ids(packing.VOCABULARY, text), 1] for text in texts[piece.doc_id]]
        assert np.frombuffer(piece.ids, "<u4").tolist() in [ids[piece.start:piece.start + piece.length] for ids in own]
    for parts in windows.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end == parts[0][2] <= 256 and (end == 256 or end & (end - 1) == 0)
    expected = Counter()
    for row in docs.collect():
        expected[row.doc_id] += len(plain_ids(packing.VOCABULARY, row.text)) + 1
    assert whole == expected


def test_sum_of_squares_places_at_the_best_level():
    packer = packing.LevelPacker(10)
    for size in [3, 4, 4, 6, 2, 5, 3, 3, 1, 7, 2, 2]:
        before = packer.counts[1:10].copy()
        choices = []
        for level in [0, *[h for h in range(1, 11 - size) if before[h - 1]]]:
            after = before.copy()
            if level:
                after[level - 1] -= 1
            if level + size < 10:
                after[level + size - 1] += 1
            choices.append(int((after ** 2).sum()))
        packer.place((0, 0, b"1234" * size, size))
        assert int((packer.counts[1:10] ** 2).sum()) == min(choices)


def test_token_files_round_trip(spark, odd_docs):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    docs = odd_docs.unionByName(spark.createDataFrame([(None, "no id", "x", 1)], odd_docs.schema))
    token_files.write_token_files(docs, path, tokenizer_path(token_files.VOCABULARY), 0, block_tokens=5)
    rows = sorted(token_files.read_token_files(spark, path, with_ids=True).collect(), key=lambda row: row.start)
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    start = 0
    for row, (known, doc_id, text) in zip(rows, texts, strict=True):
        ids = np.array([*plain_ids(token_files.VOCABULARY, text), 0], "<u4").tobytes()
        assert (row.doc_id, row.start, row.ids, row.ids_crc32) == (doc_id if known else None, start, ids, zlib.crc32(ids))
        start += row.n_tokens


def test_elias_fano_selects_each_number():
    values = sorted(random.Random(3).choices(range(10 ** 9), k=3000)) + [2 ** 62]
    for numbers in (values, [0], [], [5, 5, 5]):
        coded = token_files.EliasFano(token_files.EliasFano.encode(numbers))
        assert coded.all().tolist() == numbers
        assert [coded.select(i) for i in range(len(numbers))] == numbers
    dense = sorted(random.Random(4).choices(range(10 ** 6), k=10_000))
    assert len(token_files.EliasFano.encode(dense)) < 10_000 * 9 // 8 + 100  # under 9 bits each


def brute_force_links(rows, words: int, percent: int) -> dict:
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
        sets[doc_id] = runs or ({tuple(found)} if found else set())
    group, links = {i: i for i in sets}, Counter()
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], links[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent", "part"), [(3, 90, 10 ** 6), (5, 80, 10 ** 6), (3, 90, 200)])
def test_links_equal_brute_force(spark, monkeypatch, words, percent, part):
    monkeypatch.setattr(similar_documents, "PART_SHINGLES", part)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    bases = [rng.choices(vocabulary, k=rng.choice([2, 8, 30, 120])) for _ in range(15)]
    rows = [(100 + i, text) for i, text in enumerate(ODD_TEXTS)]
    for i in range(300):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        rows.append((1000 + i, " ".join(text)))
    found = similar_documents.link_documents(spark.createDataFrame(rows, DOCS), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.links) for r in found} == brute_force_links(rows, words, percent)


def test_language_of_unseen_texts(spark, odd_docs):
    # Invented words from two made-up alphabets of syllables.
    rng = random.Random(6)
    syllables = {"aa": ["ba", "lo", "mi"], "bb": ["krz", "szt", "ow"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 6))) for _ in range(20))
    labelled = spark.createDataFrame([(text(x), x) for x in ["aa", "bb"] * 40] + [(None, "aa"), ("ba", None)],
                                     "text string, lang string")
    model = language_id.learn_languages(labelled)
    assert all(model.predict(text(lang))[0] == lang for lang in ["aa", "bb"] * 50)
    assert model.predict(None) == model.predict("12 + 3!") == model.predict("² ½ Ⅷ ٣") == ("und", 0.0)
    found = language_id.identify_languages(odd_docs, model)
    assert found.count() == odd_docs.count() and set(odd_docs.columns) < set(found.columns)
    assert all(0 <= row.score <= 1 for row in found.collect())
    nothing = language_id.learn_languages(labelled.limit(0))
    assert {row.lang_pred for row in language_id.identify_languages(odd_docs, nothing).collect()} == {"und"}


def test_toxic_texts_are_found(spark, odd_docs):
    rng = random.Random(7)
    words = [f"word{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10]}" for i in range(100)]
    rows = [(i, " ".join(rng.choices(words, k=40) + ["badword"] * (i % 4 == 0)), i % 3 == 0, i % 4 == 0)
            for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, poor boolean, toxic boolean")
    docs, labels = data.select("doc_id", "text"), data.select(
        "doc_id", F.col("poor").cast("int").alias("poor"), F.col("toxic").cast("int").alias("toxic"))
    chain = toxicity.learn_toxicity(docs.where("doc_id < 300"), labels)
    for row in chain.predict(docs.where("doc_id >= 300")).collect():
        assert (row.toxic > toxicity.TOXIC_FROM) == (row.doc_id % 4 == 0)
    assert chain.predict(odd_docs).count() == odd_docs.count()
    unlabelled = toxicity.learn_toxicity(docs, labels.limit(0)).predict(odd_docs)
    assert {(row.poor, row.toxic) for row in unlabelled.collect()} == {(0.0, 0.0)}


def test_earlier_categories_help_with_later_ones(spark):
    # Made-up words: a text is toxic if it is poor, which many different words tell, each of them rarely.
    rng = random.Random(8)
    letters = "abcdefghij"
    poor_words = [f"bad{a}{b}" for a in letters for b in letters]
    good_words = [f"fine{a}{b}" for a in letters for b in letters]
    rows = [(i, " ".join(rng.choices(poor_words if i % 2 else good_words, k=6)), i % 2) for i in range(600)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, poor int")
    labels = data.select("doc_id", "poor", F.col("poor").alias("toxic"))
    chain = toxicity.learn_toxicity(data.select("doc_id", "text"), labels)
    same_words = spark.createDataFrame([([], 0.02), ([], 0.98)], "_words array<int>, poor double")
    found = toxicity.with_probability(same_words, "toxic", {-1: chain.models["toxic"]}, ["poor"]).collect()
    assert {row.poor: row.toxic > 0.5 for row in found} == {0.02: False, 0.98: True}


def test_rare_toxic_words_are_learned(spark):
    # Words made up for this test: ten insults, each in 5 of 6,000 texts.
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["tree", "house", "river", "road", "cloud", "stone"], k=8))
             + (f" insult{'abcdefghij'[i // 120 % 10]}" if i % 120 == 0 else ""), int(i % 120 == 0)) for i in range(6000)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    chain = toxicity.learn_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"), ("toxic",), most_texts=5000)
    new = spark.createDataFrame([(i, f"tree road insult{x}") for i, x in enumerate("abcdefghij")] + [(10, "tree road")], DOCS)
    found = {r.doc_id: r.toxic for r in chain.predict(new).collect()}
    assert all(found[i] > toxicity.TOXIC_FROM for i in range(10)) and found[10] < 0.1


def test_licences_by_sentence_order(spark, odd_docs):
    mit = [licences.SENTENCES[name] for name in ("mit-grant", "mit-notice")]
    texts = {
        1: f"Copyright 2020 Somebody\n\n{mit[0].replace(' free', chr(10) + 'free')}:\n\n{mit[1]}.",
        2: f"{mit[1]}. {mit[0]}:",  # the wrong order is no licence
        3: "No full stop\nReleased under the MIT License.\nAll rights reserved.",
        4: "We released under pressure the MIT License.",
        5: None,
    }
    found = licences.find_licences(spark.createDataFrame(list(texts.items()), DOCS))
    assert {r.doc_id: (r.licence, r.licences) for r in found.collect()} == {
        1: ("MIT", ["MIT"]), 2: (None, []), 3: ("MIT", ["MIT", "all rights reserved"]), 4: (None, []), 5: (None, [])}
    assert licences.find_licences(odd_docs).count() == odd_docs.count()


@pytest.mark.parametrize("text, found", [
    ("Licensed under either of Apache License, Version 2.0 or MIT license, at your option.", ["Apache-2.0", "MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license.", ["Apache-2.0", "MIT"]),
    ("// SPDX-License-Identifier: Apache-2.0 OR MIT\n", ["Apache-2.0", "MIT"]),
    ("SPDX-License-Identifier: (MIT OR GPL-2.0-or-later OR ISC)", ["MIT", "ISC", "GPL-2.0-or-later"]),
    ("This code is licensed under the MIT license, found in the LICENSE file.", ["MIT"]),
    ("License: MIT\nAuthor: Foo", ["MIT"]),
    ("## Licence\n\nMIT\n", ["MIT"]),
    ("Use of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file.", ["BSD"]),
    ("or MIT license.", []),
    ("She lost her license. MIT or Harvard would take her anyway.", []),
    ("The band was governed by a zlib of rules, or MIT and ISC.", []),
    ("Licensed under GPL version 2 or any newer one.", []),
    ("Work and MIT\n", []),
])
def test_notices_that_name_licences(spark, text, found):
    assert sorted(licences.find_licences(spark.createDataFrame([(1, text)], DOCS)).first().licences) == sorted(found)


@pytest.mark.parametrize("text, licence", [
    ("This is release v. 2.0. Version: 2.0.", None),
    ("This Source Code Form is subject to the terms of the Mozilla Public License,\nv. 2.0. If a copy", "MPL-2.0"),
    ("Released under the MIT License\nCopyright 2020 Foo", "MIT"),
    ("# Copyright 2020 Foo\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n"
     "# you may not use this file except in compliance with the License.\n", "Apache-2.0"),
    ("/*\n * Copyright 2020 Foo\n *\n * " + "\n * ".join(
        re.sub("(.{60}[^ ]*) ", r"\1\n * ", licences.SENTENCES[name]) + "." for name in ("mit-grant", "mit-notice")), "MIT"),
    ("Distributed under the MIT license.", "MIT"),
    ("This project is licensed under the MIT Licence - see the LICENSE file for details.", "MIT"),
    ("// SPDX-License-Identifier: GPL-2.0\nint x;", "GPL-2.0-only"),
    ("Licensed under GPLv3+\n", "GPL-3.0-or-later"),
    ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public "
     "License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any "
     "later version.", "GPL-2.0-or-later"),
    ("  GNU LESSER GENERAL PUBLIC LICENSE\n    Version 2.1, February 1999\n\n Copyright", "LGPL-2.1-only"),
    ("Foo is available under the GNU Affero General Public License v3.0.", "AGPL-3.0-only"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("To the extent possible under law, Ann Lee has waived all copyright and related or neighboring rights to Foo.",
     "CC0-1.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0\n"
     "which is available at", "EPL-2.0"),
    (". ".join(licences.SENTENCES[f"bsd-{x}"] for x in ("grant", "source", "binary")) + ".", "BSD-2-Clause"),
    (":\n\n* ".join(licences.SENTENCES[f"bsd-{x}"] for x in ("grant", "source", "binary", "endorsing")).replace(
        "of *", "of Foo Inc. nor the names of its contributors") + ".", "BSD-3-Clause"),
])
def test_licence_notices_as_they_are_written(spark, text, licence):
    found = licences.find_licences(spark.createDataFrame([(1, text)], DOCS)).first()
    assert (found.licence, found.licences) == (licence, [licence] if licence else [])


def test_mix_meets_capped_targets(spark):
    rng = random.Random(8)
    sizes = {"a": 20, "b": 400, "c": 300, None: 500}
    rows = [(i, source, "w " * rng.randint(1, 9)) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([*rows, (9000, "b", None), (9001, "empty", "")], "doc_id bigint, source string, text string")
    mixed = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r.doc_id for r in docs.collect())
    own = Counter()
    for r in mixed:
        own[r.source] += r.size
        assert r.taken == r.size * r.repetitions <= 3 * r.size
    # Water-filling by hand: weights 5, 2, 1, 5 (no words), 2 in order a, b, c, empty, null.
    weights, target, left = {"a": 5, "b": 2, "c": 1, None: 2}, {}, sum(own.values())
    while over := [s for s in weights if left * weights[s] / sum(weights.values()) > 3 * own[s]]:
        for source in over:
            target[source] = 3 * own[source]
            del weights[source]
        left = sum(own.values()) - sum(target.values())
    target |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target.get(r.source, 0))
    assert all(abs(taken[source] - words) <= 9 for source, words in target.items())
    assert {tuple(r) for r in mixing.mix_sources(docs.repartition(5)).collect()} == {tuple(r) for r in mixed}


def test_every_source_of_very_many_gets_its_place(spark):
    n = 400_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 7, "0").alias("source"),
                                 F.lit(4).cast("bigint").alias("size"))
    # By hand: equal sizes and with weights 5, 2, 1 no source reaches its cap of 12 words.
    sizes, weights = 4 * n, [5, 2, 1]
    level = sizes / sum(weights[i % 3] for i in range(n))
    expected = [min(12, weight * level) for weight in weights]
    found = mixing.source_targets(docs).groupBy((F.col("source").cast("bigint") % 3).alias("place")).agg(
        F.count("*"), F.min("target"), F.max("target")).orderBy("place").collect()
    assert [row[1] for row in found] == [n // 3 + (i < n % 3) for i in range(3)]
    assert all(low == pytest.approx(high) == pytest.approx(want) for (_, _, low, high), want in zip(found, expected))


def test_last_pass_goes_on_after_a_long_document(spark):
    # Source a has 10,000 words and gives 14,000: one pass and 4,000 more, which its long document can't fill.
    rows = [(i, "a", "w " * (5000 if i == 0 else 10)) for i in range(501)] + [(1000 + i, "b", "w " * 10) for i in range(960)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    for seed in (1, 2):
        words = mixing.mix_sources(docs, seed).groupBy("source").agg(F.sum("taken"), F.first("target")).collect()
        assert all(abs(taken - target) <= 5 for _, taken, target in words)


@pytest.mark.parametrize("apply", [
    lambda docs: packing.pack_texts(docs, tokenizer_path(packing.VOCABULARY), 1),
    similar_documents.link_documents, licences.find_licences, mixing.mix_sources])
def test_empty_table_gives_no_rows(spark, apply):
    assert apply(spark.createDataFrame([], DOCS + ", source string")).count() == 0
