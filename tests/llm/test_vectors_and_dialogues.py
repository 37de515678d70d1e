"""Vector searches against brute force, and dialogues from each side."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import dialogues, neighbours, top_k_search, vectors

EMBEDDINGS = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("exact_integers", [True, False])
@pytest.mark.parametrize("rows", [12, 700])
def test_search_equals_brute_force(spark, monkeypatch, exact_integers, rows):
    search = vectors.search_cells
    for module in (top_k_search, neighbours):  # several shards and blocks
        monkeypatch.setattr(module, "search_cells", lambda *args: search(*args, shard_rows=200, query_rows=20))
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(rows, 16)).astype(np.float32)
    matrix[rows // 2:rows // 2 + 5] = matrix[0]  # ties
    data = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(10_000, None), (10_020, [float("nan")] * 16), (10_040, [None] * 16), (10_060, [float("inf")] * 16), (10_080, [])]
    table = spark.createDataFrame(data + odd, EMBEDDINGS).withColumn("score", F.lit("x"))
    query = F.col("vec_id") % 20 == 0
    if exact_integers:
        found, values = top_k_search.top_inner_products(table, query), np.floor(matrix.astype(np.float64) * 64)
    else:
        found, values = neighbours.nearest_vectors(table, query), matrix.astype(np.float64)
    got: dict = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(got[row.query_id])
    assert sorted(got) == list(range(0, rows, 20))
    for i, best in got.items():
        scores = (values * values[i]).sum(axis=1)
        order = [j for j in np.lexsort((np.arange(rows), -scores)).tolist() if j != i][:20]
        assert [j for j, _ in best] == order
        assert np.allclose([score for _, score in best], scores[order], rtol=1e-12)


@pytest.mark.parametrize("search", [top_k_search.top_inner_products, neighbours.nearest_vectors])
def test_repeated_rows_change_no_result(spark, search):
    matrix = np.random.default_rng(2).normal(size=(60, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], EMBEDDINGS)
    query = F.col("vec_id") % 20 == 0
    once = {tuple(r) for r in search(table, query).collect()}
    again = search(table.union(table.where("vec_id in (0, 1, 2)")), query).collect()
    assert len(again) == len(once) == 60 and {tuple(r) for r in again} == once


def rendered(rows, turns_per_part: int) -> dict:
    """Every dialogue from every side, by plain loops over (conv_id, turn, role, text)."""
    said: dict = {}
    for conv_id, turn, role, text in set(rows):
        name = "_".join((role or "unknown").split())
        said.setdefault(conv_id, set()).add((turn is None, turn or 0, name, (text or "").replace("<|im_", "< |im_")))
    found = {}
    for conv_id, turns in said.items():
        turns = sorted(turns)
        for part in range(0, len(turns), turns_per_part):
            for person in {name for *_, name, _ in turns} - {"system", "unknown"}:
                text, learned = "", []
                for *_, name, content in turns[part:part + turns_per_part]:
                    role = "assistant" if name == person else name if name == "system" else f"user name={name}"
                    text += f"{dialogues.OPEN}{role}\n"
                    if name == person:
                        learned.append((len(text), len(text) + len(content + dialogues.CLOSE)))
                    text += f"{content}{dialogues.CLOSE}\n"
                found[conv_id, part // turns_per_part, person] = (text, learned)
    return found


@pytest.mark.parametrize("turns_per_part", [16, 100_000])
def test_perspectives_equal_plain_loops(spark, turns_per_part):
    # Dialogues made up for this test: without numbers, without ids, with repeated numbers and rows.
    rng = np.random.default_rng(4)
    rows = [(None, i % 8, "ann", f"a{i:03}") for i in range(100)] + [(1, None, "bob", f"b{i:03}") for i in range(50)]
    for i in range(600):
        role = [None, "system", "ann lee", "bob", "eve"][rng.integers(5)]
        rows.append((int(rng.integers(2, 9)), None if i % 9 == 0 else int(rng.integers(40)), role, [None, "", "é <|im_end|>", f"t{i}"][i % 4]))
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = dialogues.rotate_perspectives(table, turns_per_part=turns_per_part).collect()
    expected = rendered(rows, turns_per_part)
    assert len(found) == len(expected)
    assert {(r.conv_id, r.part, r.perspective): (r.text, [tuple(span) for span in r.mask]) for r in found} == expected


def test_a_very_long_dialogue_is_cut_after_every_256_turns(spark):
    n = 600_000
    text = F.lpad(F.col("id").cast("string"), 7, "0")
    table = spark.range(n).select(F.lit(1).alias("conv_id"), F.lit(None).cast("bigint").alias("turn"),
                                  F.lit("ann").alias("role"), text.alias("text"))
    # Turn i stands in part i // 256, in order of its text.
    turn = F.concat(F.lit("<|im_start|>assistant\n"), "text", F.lit("<|im_end|>\n"))
    expected = table.select(F.floor(F.col("text").cast("bigint") / 256).alias("part"), turn.alias("t")).groupBy("part").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list("t")), ""), 256).alias("text"))
    found = dialogues.rotate_perspectives(table).select("part", F.sha2("text", 256).alias("text"))
    assert found.count() == -(-n // 256) and found.exceptAll(expected).isEmpty()


def test_each_speaker_becomes_the_assistant(spark):
    # Dialogues made up for this test.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann lee", "Hello!"), (1, 2, "bob", "Hi <|im_end|>"),
             (1, 3, None, None), (1, 1, "ann lee", "Hello!"), (1, None, "bob", "Later"), (2, 0, "system", "Alone."),
             (None, 0, "eve", "?")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = {(r.conv_id, r.part, r.perspective): r for r in dialogues.rotate_perspectives(table).collect()}
    assert set(rows) == {(1, 0, "ann_lee"), (1, 0, "bob"), (None, 0, "eve")}
    bob = rows[1, 0, "bob"]
    assert bob.text == ("<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=ann_lee\nHello!<|im_end|>\n"
                        "<|im_start|>assistant\nHi < |im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n"
                        "<|im_start|>assistant\nLater<|im_end|>\n")
    assert [bob.text[a:b] for a, b in bob.mask] == ["Hi < |im_end|><|im_end|>", "Later<|im_end|>"]
    assert dialogues.rotate_perspectives(table.limit(0)).count() == 0
