"""Tables that grow with the number of providers are never broadcast; small ones spare a shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratelens.operators.nearest import nearest_other_owner
from ratelens.plans import load_checks, rates

REFS = "provider_group_id int, npi long, tin_type short, tin long"


def stored(spark, folder, rows, schema):
    """The rows as read from files, whose small size would invite a broadcast."""
    path = f"{folder}/{abs(hash(schema))}"
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


def check_plan(df, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def enriched(spark, folder):
    refs = stored(spark, folder, [(1, 10, 1, 5), (1, 10, 1, 5), (2, 20, 1, 6), (3, None, 1, None)], REFS)
    directory = stored(spark, folder, [(10, 5, "Ulm", ["a"]), (10, 5, "Bonn", ["b"]), (20, 7, "Kiel", ["a"]), (None, None, "Jena", [])],
                       "npi long, tin long, prv_city string, prv_taxonomy array<string>")
    for column in set(rates.DIRECTORY_COLUMNS) - {"prv_city", "prv_taxonomy"}:
        directory = directory.selectExpr("*", f"'x' AS {column}")
    return rates.enrich_providers_df(refs, directory)


def test_enriched_providers(spark, tmp_path, capsys):
    found = enriched(spark, tmp_path)
    check_plan(found, capsys)
    assert sorted((r.npi, r.prv_city) for r in found.collect()) == [(10, "Bonn"), (10, "Bonn"), (10, "Ulm"), (10, "Ulm")]


def test_provider_table(spark, tmp_path, capsys):
    found = rates.provider_table_with_geom_df(enriched(spark, tmp_path).withColumns({"lon": F.lit(-87.5), "lat": F.lit(41.25)}))
    check_plan(found, capsys)
    assert [r.geom for r in found.collect()] == ["SRID=4326;POINT(-87.500000 41.250000)"] * 4


def test_nearest_alternative(spark, tmp_path, capsys):
    points = stored(spark, tmp_path, [("a", 1, 10.0, 10.0), ("a", 2, 10.0, 10.0), ("a", 3, 11.0, 10.0)], "code string, npi long, lat double, lon double")
    found = nearest_other_owner(points, "code", "npi")
    check_plan(found, capsys)
    assert sorted((r.npi, r.nearest) for r in found.collect()) == [(1, 2), (2, 1), (3, 1)]


def test_specialty_matched_rates(spark, tmp_path, capsys):
    rates_listed = spark.range(2).selectExpr("1 AS provider_group_id", "array(if(id = 0, 'a', 'c')) AS taxonomy_list",
                                             *[f"'x' AS {c}" for c in rates.NETWORK_COLUMNS if c != "provider_group_id"])
    rates_listed.write.parquet(f"{tmp_path}/listed")
    found = rates.specialty_matched_rates_df(spark.read.parquet(f"{tmp_path}/listed"), enriched(spark, tmp_path))
    check_plan(found, capsys)
    assert [(r.npi, r.prv_city, r.taxonomy_list) for r in found.collect()] == [(10, "Ulm", ["a"])] * 2


def test_tin_mismatches(spark, tmp_path, capsys):
    refs = stored(spark, tmp_path, [(1, 10, 1, 5), (2, 20, 1, 6), (2, 20, 1, None), (3, 30, 1, 1)], REFS)
    found = rates.tin_mismatch_providers_df(refs, stored(spark, tmp_path, [(10, 5), (20, 8), (20, 7)], "npi long, tin long"))
    check_plan(found, capsys)
    assert [(r.npi, r.directory_tins) for r in found.collect()] == [(20, [7, 8])] * 2


def test_distinct_match_shuffles_no_specialty_lists(spark, tmp_path, capsys):
    flat = stored(spark, tmp_path, [("d", "00001", 10, "5", "x", 1.0, "n"), ("d", "00002", 10, "5", "x", 2.0, "n"), ("d", "00003", 10, "5", "x", 3.0, "n")],
                  "doc_id string, billing_code string, npi long, tin string, billing_class string, negotiated_rate double, negotiated_type string")
    pairs = stored(spark, tmp_path, [("00001", "a"), ("00001", "b"), ("00002", "c")], "billing_code string, taxonomy_code string")
    directory = stored(spark, tmp_path, [(10, 5, ["a", "b"]), (10, 5, ["a", "b"])], "npi long, tin long, prv_taxonomy array<string>")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        found = rates.specialty_matched_rates_distinct_df(flat, pairs, directory)
        found.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    by_provider = [part for part in capsys.readouterr().out.split("\n\n") if "hashpartitioning(npi" in part]
    assert by_provider and not any("allowed_taxonomy" in part for part in by_provider)
    assert [(r.billing_code, r.negotiated_rate) for r in found.collect()] == [("00001", 1.0)]


def test_prices_are_not_shuffled_to_meet_their_medians(spark, tmp_path):
    rows = [("99213", "pro", "fee", float(rate)) for rate in (1, 10, 11, 12, 500)]
    spark.createDataFrame(rows, "billing_code string, billing_class string, negotiated_type string, negotiated_rate double") \
        .write.parquet(f"{tmp_path}/flat")
    judged = load_checks.judged_rates_df(spark.read.parquet(f"{tmp_path}/flat"))
    assert "Exchange hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
    assert {(r.negotiated_rate, r.peer_median, r.reason) for r in judged.collect()} == {
        (1.0, 11.0, "too_low"), (10.0, 11.0, None), (11.0, 11.0, None), (12.0, 11.0, None), (500.0, 11.0, "too_high")}
