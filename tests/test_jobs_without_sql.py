"""Jobs whose result plain SQL cannot state exactly: checked against brute
force, exact round trips, error bounds or held-out accuracy."""

from __future__ import annotations

import gzip
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratelens.plans import entities, load_checks, rate_etl, rates
from ratelens.plans import specialty_inference as si
from ratelens.sources.sinks import write_text_lines
from ratelens.sources.tables import read_table
from tests.oracle import  rows_of


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for npi, tin in edges:
        a, b = find(("n", npi)), find(("t", tin))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        npis = [v for k, v in members if k == "n"]
        tins = [v for k, v in members if k == "t"]
        for n in npis:
            out[n] = (min(npis), len(npis), len(tins))
    return out


def test_entity_components_match_union_find(spark, odd_dir):
    edges_df = entities.provider_edges_df(read_table(spark, odd_dir, "provider_directory"),
                                          rates.flatten_rates(spark, odd_dir))
    want = _union_find([(r.npi, r.tin) for r in edges_df.collect()])
    got = {r.npi: (r.component_id, r.npis, r.tins)
           for r in entities.provider_entity_components(spark, odd_dir).collect()}
    assert got == want


def test_components_join_chains_across_rounds(spark):
    # made-up chain graph: 1-a-2-b-3-c-4 needs several rounds to settle
    edges = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (9, 99)],
                                  "npi long, tin long")
    got = {r.npi: (r.component_id, r.npis, r.tins) for r in
           entities.provider_entity_components_df(edges).collect()}
    assert got == {1: (1, 4, 3), 2: (1, 4, 3), 3: (1, 4, 3), 4: (1, 4, 3), 9: (9, 1, 1)}


def test_text_lines_are_compressed(spark, tmp_path):
    lines = [f'{{"doc": {i}}}' for i in range(50)]
    write_text_lines(spark.createDataFrame([(line,) for line in lines], "line string"), "line", f"{tmp_path}/lines")
    parts = list((tmp_path / "lines").glob("part-*"))
    assert parts and all(part.name.endswith(".gz") for part in parts)
    assert sorted(line for part in parts for line in gzip.open(part, "rt").read().splitlines()) == sorted(lines)


def test_specialty_inference_beats_majority_guess(spark, sf001):
    directory = read_table(spark, sf001, "provider_directory")
    result = si.holdout_accuracy(directory, rates.flatten_rates(spark, sf001),
                                 read_table(spark, sf001, "billing_code_list")).first()
    known = si.provider_taxonomies_df(directory)
    top_share = (known.groupBy("taxonomy_code").count().agg(F.max("count")).first()[0]
                 / known.select("npi", "tin").distinct().count())
    assert result.evaluated > 0
    assert result.accuracy > top_share


def test_specialty_inference_targets_only_providers_without_taxonomy(spark, odd_dir):
    directory = read_table(spark, odd_dir, "provider_directory")
    out = si.provider_specialty_inference(spark, odd_dir)
    targets = {(r.npi, r.tin) for r in si.providers_without_taxonomy_df(directory).collect()}
    rows = out.collect()
    assert all((r.npi, r.tin) in targets for r in rows)
    assert all(1 <= r.prediction_rank <= si.TOP_K and 0 < r.confidence <= 1 for r in rows)


def _split_items(spark, data_dir, folder):
    items = read_table(spark, data_dir, "rate_items")
    first, second = f"{folder}/part_a", f"{folder}/part_b"
    items.where(F.col("doc_id") % 2 == 0).write.parquet(first)
    items.where(F.col("doc_id") % 2 == 1).write.parquet(second)
    return first, second


def test_etl_publishes_outputs_and_reruns_identically(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="etl-")
    def t(name):
        return read_table(spark, odd_dir, name)
    names = {"nr_table": "etl_test.nr_table", "pr_table": "etl_test.pr_table", "bill_table": "etl_test.bill"}
    counts = {r.output: r.rows for r in rate_etl.run_rate_etl(
        spark, t("rate_items"), t("rate_files"), t("provider_directory"), t("billing_code_list"), out,
        quarantine_dir=f"{out}/quarantine", tables=names).collect()}
    assert counts["nr"] == rates.listed_rates(spark, odd_dir).count() == counts["nr_table"]
    assert counts["pr"] == rates.enrich_providers(spark, odd_dir).count() == counts["pr_table"]
    assert counts["left_npi"] == rates.unmatched_providers(spark, odd_dir).count()
    assert counts["bill_table"] == rates.clean_billing_codes(spark, odd_dir).count()
    pr_first = rows_of(spark.table("etl_test.pr_table"))
    assert "geom" in spark.table("etl_test.pr_table").columns
    rate_etl.run_rate_etl(spark, t("rate_items"), t("rate_files"), t("provider_directory"),
                          t("billing_code_list"), out, quarantine_dir=f"{out}/quarantine", tables=names)
    assert rows_of(spark.table("etl_test.pr_table")) == pr_first
    assert spark.read.parquet(f"{out}/quarantine").count() == \
        rq_count(spark, odd_dir)


def rq_count(spark, data_dir):
    from ratelens.plans.rate_quality import validate_items_df
    return validate_items_df(read_table(spark, data_dir, "rate_items"),
                             read_table(spark, data_dir, "rate_files")).where(F.size("failed_rules") > 0).count()


def test_failed_etl_keeps_published_tables(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="etl-fail-")
    def t(name):
        return read_table(spark, odd_dir, name)
    names = {"nr_table": "etl_fail.nr_table", "pr_table": "etl_fail.pr_table", "bill_table": "etl_fail.bill"}
    rate_etl.run_rate_etl(spark, t("rate_items"), t("rate_files"), t("provider_directory"),
                          t("billing_code_list"), out, quarantine_dir=f"{out}/q", tables=names)
    before = spark.table("etl_fail.nr_table").count()
    no_codes = t("billing_code_list").where(F.lit(False))
    with pytest.raises(RuntimeError):
        rate_etl.run_rate_etl(spark, t("rate_items"), t("rate_files"), t("provider_directory"), no_codes,
                              out, quarantine_dir=f"{out}/q", tables=names)
    assert spark.table("etl_fail.nr_table").count() == before > 0


def test_etl_refuses_orphan_items_without_quarantine(spark, odd_dir):
    def t(name):
        return read_table(spark, odd_dir, name)
    with pytest.raises(rate_etl.UnreadableDocumentsError):
        rate_etl.run_rate_etl(spark, t("rate_items"), t("rate_files").where(F.col("doc_id") % 2 == 0),
                              t("provider_directory"), t("billing_code_list"), tempfile.mkdtemp(),
                              tables={"nr_table": "etl_orphans.nr", "pr_table": "etl_orphans.pr",
                                      "bill_table": "etl_orphans.bill"})


def test_priced_pairs_equal_pairs_of_flat_rows(spark, odd_dir):
    items = rates.readable_items(read_table(spark, odd_dir, "rate_items"), read_table(spark, odd_dir, "rate_files"))
    fast = {tuple(r) for r in entities.priced_provider_pairs_df(items).distinct().collect()}
    empty_directory = read_table(spark, odd_dir, "provider_directory").where(F.lit(False))
    slow = {tuple(r) for r in entities.provider_edges_df(empty_directory, rates.flatten_rates(spark, odd_dir))
            .select("npi", "tin").collect()}
    assert fast == slow and fast


def test_specialty_prediction_holds_on_held_out_providers(spark, sf001):
    rows = si.specialty_inference_accuracy(spark, sf001).collect()
    assert len({r.taxonomy_code for r in rows}) == len(rows)
    assert all(0 <= r.hits <= r.providers and r.accuracy == r.hits / r.providers for r in rows)
    assert sum(r.hits for r in rows) >= 0.8 * sum(r.providers for r in rows)


def test_organisations_are_counted_once_per_size(spark):
    edges = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 12), (4, 13)], "npi bigint, tin bigint")
    sizes = entities.entity_sizes_df(entities.provider_entity_components_df(edges))
    assert {tuple(r) for r in sizes.collect()} == {(2, 2, 1), (1, 1, 2)}


def test_outliers_and_clean_rates_make_up_all_rows(spark, sf001, tmp_path):
    flat = rates.flatten_rates(spark, sf001)
    outliers = load_checks.quarantine_outliers(flat, f"{tmp_path}/clean", f"{tmp_path}/outliers")
    clean = spark.read.parquet(f"{tmp_path}/clean")
    assert clean.columns == flat.columns
    assert outliers.count() > 0 and clean.count() + outliers.count() == flat.count()
