"""The corpus pipeline's stages on small documents made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from ratelens.llm import mixing

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    first, second = text(), text()
    rows = [(1, first), (1, first), (2, first + " more"), (3, second), (3, text()), (None, text()), (None, text()),
            (4, None), (5, ""), (6, "12 34"), *[(i, text()) for i in range(10, 40)]]
    return spark.createDataFrame([(i, t, "en", "web" if i else None, len(t or "")) for i, t in rows], DOCS)


def rows_of(df) -> Counter:
    return Counter((row.doc_id, row.text) for row in df.collect())


def test_language_stage_drops_only_texts_without_letters(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert rows_of(docs) - rows_of(kept) == Counter([(4, None), (5, ""), (6, "12 34")])


def test_one_of_each_group_of_near_copies_stays(spark, docs):
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    gone = rows_of(docs) - rows_of(kept)
    assert sum(gone.values()) == 2 and {doc_id for doc_id, _ in gone} <= {1, 2}


def test_mixing_repeats_each_row_as_decided(spark, docs):
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    assert mixed.columns == docs.columns
    times = {(row.doc_id, row.source): row.repetitions for row in mixing.mix_sources(docs).collect()}
    expected = Counter()
    for row in docs.collect():
        expected[row.doc_id, row.text] += times[row.doc_id, row.source]
    assert rows_of(mixed) == +expected


@pytest.mark.parametrize("name", ["language_id", "near_copies", "mixing", "packing"])
def test_stages_accept_an_empty_table(spark, docs, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), "").count() == 0
