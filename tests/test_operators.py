"""Operators on small made-up rows: bucketed ranks and medians against plain
window functions and numpy, sequential ids, audits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratelens.operators import audits, ranking, stats


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up values: group 'hot' holds most rows and many distinct values,
    # with repeats, negatives and nulls; a null group key too
    rng = np.random.default_rng(7)
    rows = [("hot", float(v)) for v in rng.integers(-50, 5000, 6000)]
    rows += [("hot", None)] * 7 + [("cold", 1.0), ("cold", 1.0), ("cold", None), (None, 3.0), (None, 2.0)]
    rows += [("only_nulls", None)]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("descending,nulls_first,dense", [(True, True, False), (False, False, False),
                                                          (True, False, True), (False, True, True)])
def test_rank_by_value_matches_window(spark, skewed, descending, nulls_first, dense):
    col = F.col("v")
    order = (col.desc_nulls_first() if nulls_first else col.desc_nulls_last()) if descending else \
        (col.asc_nulls_first() if nulls_first else col.asc_nulls_last())
    fn = F.dense_rank() if dense else F.rank()
    want = sorted((tuple(r) for r in skewed.select("g", "v", fn.over(Window.partitionBy("g").orderBy(order)))
                   .collect()), key=repr)
    got = sorted((tuple(r) for r in ranking.rank_by_value(skewed, ["g"], "v", "r", descending, nulls_first, dense)
                  .select("g", "v", "r").collect()), key=repr)
    assert got == want


def test_median_orders_middle_values_only(spark):
    rows = [(g, float(v)) for g in ("a", None) for v in range(3000)] + [("two", 1.0), ("two", 9.0), ("one", 5.0)]
    counts = stats.value_counts(spark.createDataFrame(rows, "g string, v double"), ["g"], "v")
    found = stats.median_of_counts(counts, ["g"], "v", "m", total="n")
    assert {(r.g, r.m, r.n) for r in found.collect()} == {("a", 1499.5, 3000), (None, 1499.5, 3000), ("two", 5.0, 2), ("one", 5.0, 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "_least" in plan[plan.index("Window"):]  # values are left out before the rest is ordered


def test_exact_median_matches_numpy(spark, skewed):
    got = {r.g: r.m for r in stats.exact_median(skewed, ["g"], "v", "m").collect()}
    values = {}
    for r in skewed.collect():
        if r.v is not None:
            values.setdefault(r.g, []).append(r.v)
    want = {g: float(np.median(v)) for g, v in values.items()}
    assert set(got) == set(want)
    assert all(abs(got[g] - want[g]) < 1e-9 for g in want)


def test_assign_ids_dense_and_ordered(spark):
    df = spark.createDataFrame([(k,) for k in [50, 3, 7, 1000, 2, 8, 99]], "k long").repartition(3)
    got = [(r.k, r.new_id) for r in ranking.assign_ids(df, "k").orderBy("k").collect()]
    assert got == [(k, i + 1) for i, k in enumerate(sorted([50, 3, 7, 1000, 2, 8, 99]))]


def test_audit_table_rules(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(1, 1, "ab", 5), (1, 3, None, -1), (None, None, "abcdef", None)],
                                  "id long, pid long, name string, qty int")
    out = audits.audit_table(child, "id", [F.col("id")], not_null=["name"],
                             checks={"qty": F.col("qty") >= 0}, widths={"name": 5},
                             foreign_keys=[("pid", parent, "id")])
    got = sorted(((r.id, r.rule) for r in out.collect()), key=repr)
    assert got == sorted([(1, "primary_key"), (1, "primary_key"), (None, "primary_key"),
                          (1, "not_null:name"), (1, "check:qty"), (None, "width:name"),
                          (1, "foreign_key:pid")], key=repr)


def test_small_domain_rank_matches_window(spark):
    # made-up grades with a null and repeats in one large group
    rows = [("s1", g) for g in [12, 12, 11, None, 3, 3, 3, 1]] + [("s2", None), (None, 5), (None, 5)]
    df = spark.createDataFrame(rows, "g string, v int")
    for dense in (False, True):
        fn = F.dense_rank() if dense else F.rank()
        want = sorted((tuple(r) for r in df.select(
            "g", "v", fn.over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first()))).collect()), key=repr)
        got = sorted((tuple(r) for r in ranking.rank_by_value(df, ["g"], "v", "r", True, True, dense,
                                                             small_domain=True)
                      .select("g", "v", "r").collect()), key=repr)
        assert got == want


def test_bucketed_running_sum_matches_window(spark):
    # made-up hires: one large school with repeated and null dates and null salaries
    import datetime as dt
    rng = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        day = None if i % 97 == 0 else dt.date(2000, 1, 1) + dt.timedelta(days=int(rng.integers(0, 4000)))
        pay = None if i % 13 == 0 else float(rng.integers(1, 1000))
        rows.append(("big" if i % 10 else "small", i, day, pay))
    rows += [(None, 5000, None, None), (None, 5001, dt.date(2001, 1, 1), 5.0)]
    df = spark.createDataFrame(rows, "g string, id long, d date, s double")
    w = (Window.partitionBy("g").orderBy(F.col("d").asc_nulls_last(), F.col("id"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    want = {r.id: r.t for r in df.select("id", F.sum("s").over(w).alias("t")).collect()}
    got = {r.id: r.t for r in ranking.bucketed_running_sum(df, ["g"], "d", "id", "s", "t").collect()}
    assert got == want


def test_assign_ids_keeps_every_row_of_a_wide_table(spark):
    n = 2_000_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("text"))
    found = ranking.assign_ids(df, "k").agg(
        F.count("*"), F.count_distinct("new_id"), F.count_if(F.col("new_id") == F.col("k") + 1), F.max("new_id")).first()
    assert tuple(found) == (n, n, n, n)


def test_duplicate_contents_keep_null_array_elements(spark):
    from ratelens.plans.rate_quality import duplicate_rate_items_df
    # made-up items: copies of (1, 0) differ only by a null element's position
    rows = [(1, 0, ["a", None], 1), (1, 0, [None, "a"], 2), (1, 0, ["a", None], 3), (2, 0, ["b"], 1),
            (2, 0, ["b"], 2), (3, 0, [], 1), (3, 0, None, 2), (4, 0, ["x"], 1)]
    df = spark.createDataFrame(rows, "doc_id long, item_seq int, codes array<string>, received_at long")
    got = {(r.doc_id, r.copies, r.distinct_contents) for r in duplicate_rate_items_df(df).collect()}
    assert got == {(1, 3, 2), (2, 2, 1), (3, 2, 2)}
