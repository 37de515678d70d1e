"""Vector codes and the filter audit against plain versions of both."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import filter_audit, vector_codes


def plain_codes(vectors: dict[int, np.ndarray], parts: int, entries: int, rounds: int):
    """k-means on every part that compares everything with every entry."""
    ids = sorted(vectors)
    x = np.floor(np.array([vectors[i] for i in ids], float) * 4096).astype(np.int64).reshape(len(ids), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        distance = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        if last:
            return dict(zip(ids, zip(map(bytes, codes.astype(np.uint8)), distance.min(axis=2).sum(axis=1)))), books
        for part in range(parts):
            for entry in set(codes[:, part].tolist()):
                own = x[codes[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)


@pytest.mark.parametrize("rows, clusters", [(900, 0), (900, 20), (5, 0)])
def test_codes_equal_plain_kmeans(spark, rows, clusters):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(rows, 16)) * 0.2
    if clusters:  # far balls, equal entries and ties
        matrix = np.round(matrix * 5) / 50 + rng.integers(-3, 4, size=(clusters, 16))[rng.integers(0, clusters, rows)]
    vectors = {i * 3 - 7: v.astype(np.float32) for i, v in enumerate(matrix)}
    odd = [(5000, None), (5001, []), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0] * 8), (5005, [1.0] * 3)]
    table = spark.createDataFrame([*[(i, v.tolist()) for i, v in vectors.items()], *odd], "vec_id bigint, embedding array<float>")
    table = table.withColumn("label", F.lit("x")).withColumn("code", F.lit(1)).repartition(4)
    coded, books = vector_codes.compress_vectors(table)
    expected, expected_books = plain_codes(vectors, 8, 16, 6)
    assert (books == expected_books).all()
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert coded.count() == rows


def test_codes_of_repeated_rows_and_of_nothing(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, None), (1, [0.5] * 8, None), (2, [0.25] * 8, None), (None, [0.5] * 8, None)],
                                  "vec_id bigint, embedding array<double>, label int")
    coded, books = vector_codes.compress_vectors(table)
    assert Counter((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == {
        (1, bytes(8), 0): 2, (2, bytes([1] * 8), 0): 1, (None, bytes(8), 0): 1}
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0


def plain_audit(docs: list[tuple], labels: dict) -> set:
    """Run every order of the filters over every document."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    cases = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id > first[text]}
        cases.append((lang or "", {name for name, fail in fails.items() if fail}, *labels.get(doc_id, (0, 0))))
    found, removals = {}, Counter()
    for part in {case[0] for case in cases}:
        own = [case[1:] for case in cases if case[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [case for case in left if name in case[0]]
                left = [case for case in left if name not in case[0]]
                redundant = sum(name in fails for fails, *_ in own) - len(removed)
                removals[part, name] += len(removed)
                found[part, "".join(order), step] = (
                    len(left), len(removed), redundant, sum(fails == {name} for fails, *_ in own),
                    sum(good == 1 for _, good, _ in removed), sum(toxic == 1 for *_, toxic in removed))
    return {(*key, *values, removals[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def test_audit_equals_running_every_order(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)] + ["Upper", "CAPS"] * 20
    texts = [None, "", " \t\n", "a#b", "É" * 40 + "A"]
    for _ in range(60):
        own = rng.choice(words, size=rng.integers(2, len(words)))
        texts.append(" ".join(rng.choice(own, size=rng.choice([50, 199, 200, 400]))) + rng.choice(["", "", " $", "\v|"]))
    docs = [(i, texts[rng.integers(len(texts))], [None, "", "en", "fr"][rng.integers(4)]) for i in range(400)]
    docs += docs[:20]  # repeated rows are no copies of themselves
    labels = {i: (int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 400, 3)}
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").withColumn("marks", F.lit("x"))
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(1, None, None)], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_filters(table, marks)
    assert {tuple(row) for row in found.collect()} == plain_audit(docs, labels)
    assert found.count() == 3 * 600
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0
