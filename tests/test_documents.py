"""Delivered price documents read from gzip JSON files: made-up documents,
a truncated one, a damaged gzip stream and files that must be ignored."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
import tracemalloc

import pytest
from pyspark.sql import functions as F

from ratelens.plans import rates
from ratelens.sources.documents import document_tables, read_json_lines, read_rate_documents
from ratelens.sources.large_documents import document_elements, read_large_documents
from tests.oracle import rows_of


def _doc(plan: str, items: list[dict]) -> dict:
    # made-up plan header and prices for the test
    return {"reporting_entity_name": "Example Health", "reporting_entity_type": "health insurance issuer",
            "plan_name": "Example plan", "plan_id_type": "EIN", "plan_id": plan, "plan_market_type": "group",
            "last_updated_on": "2025-01-01", "version": "1.0.0", "in_network": items}


def _item(code: str, npis: list[int], prices: list[float]) -> dict:
    return {"billing_code": code, "billing_code_type": "CPT", "billing_code_type_version": "2025",
            "negotiation_arrangement": "ffs", "name": "made-up service",
            "negotiated_rates": [{
                "provider_groups": [{"npi": npis, "tin": {"type": "ein", "value": "01-2345678"}}],
                "negotiated_prices": [{"negotiated_type": "negotiated", "negotiated_rate": p,
                                       "expiration_date": "9999-12-31", "service_code": ["11"],
                                       "billing_class": "professional", "billing_code_modifier": []}
                                      for p in prices]}]}


@pytest.fixture()
def folder():
    root = tempfile.mkdtemp(prefix="documents-")
    with gzip.open(os.path.join(root, "a.json.gz"), "wt") as f:
        json.dump(_doc("0001", [_item("99213", [1, 2], [10.5, 20.0]), _item("00100", [3], [7.25])]), f, indent=1)
    with gzip.open(os.path.join(root, "b.json.gz"), "wt") as f:
        json.dump(_doc("0002", [_item("450", [], [1.0])]), f)
    with open(os.path.join(root, "notes.txt"), "w") as f:
        f.write("not a document")
    with open(os.path.join(root, "c.json"), "w") as f:
        json.dump(_doc("0003", [_item("99214", [9], [1.0])]), f)
    return root


def _add_truncated(root: str) -> None:
    with gzip.open(os.path.join(root, "truncated.json.gz"), "wt") as f:
        f.write('{"plan_id": "0004", "in_network": [{"billing_code": "1')


def test_reads_only_gzip_documents_and_flattens(spark, folder):
    docs = read_rate_documents(spark, folder)
    assert sorted(r.file_name for r in docs.collect()) == ["a.json.gz", "b.json.gz"]
    files, items = document_tables(docs)
    assert items.count() == 3
    assert sorted((r.item_seq, r.billing_code) for r in items.collect()) == [(0, "450"), (0, "99213"),
                                                                            (1, "00100")]
    flat = rates.flatten_rates_df(items, files)
    # a.json.gz: 2 NPIs x 2 prices + 1 NPI x 1 price; b.json.gz has an empty NPI array
    assert flat.count() == 5
    assert sorted(r.negotiated_rate for r in flat.collect()) == [7.25, 10.5, 10.5, 20.0, 20.0]


def test_unreadable_document_fails_unless_quarantined(spark, folder):
    _add_truncated(folder)
    with pytest.raises(Exception):
        read_rate_documents(spark, folder)
    docs = read_rate_documents(spark, folder, quarantine=True)
    bad = [r.file_name for r in docs.collect() if r._corrupt_record is not None]
    assert bad == ["truncated.json.gz"]
    files, items = document_tables(docs)
    assert files.count() == 2 and items.count() == 3


def test_damaged_gzip_is_skipped_on_request(spark, folder):
    with gzip.open(os.path.join(folder, "damaged.json.gz"), "wt") as f:
        json.dump(_doc("0005", [_item("99215", [5], [3.0])] * 50), f)
    path = os.path.join(folder, "damaged.json.gz")
    data = open(path, "rb").read()
    with open(path, "wb") as f:
        f.write(data[: len(data) // 2])  # made-up damage: the gzip stream stops half way
    with pytest.raises(Exception):
        read_rate_documents(spark, folder, quarantine=True)
    docs = read_rate_documents(spark, folder, quarantine=True, skip_corrupt_files=True)
    assert sorted(r.file_name for r in docs.collect()) == ["a.json.gz", "b.json.gz"]


def test_json_lines_read_back(spark, folder, tmp_path):
    docs = read_rate_documents(spark, folder).drop("doc_id", "file_name", "received_at", "_corrupt_record")
    out = str(tmp_path / "lines")
    docs.write.json(out)
    again = read_json_lines(spark, out).drop("_corrupt_record")
    assert sorted(map(str, again.collect())) == sorted(map(str, docs.collect()))


def test_pipeline_from_delivered_files(spark, folder, tmp_path):
    from ratelens.plans.rate_etl import rate_pipeline
    _add_truncated(folder)
    # made-up directory: NPI 1 and 3 listed under the documents' TIN, NPI 2 missing
    directory = spark.createDataFrame(
        [(1, 12345678, "P", "T1"), (3, 12345678, "F", "T3")],
        "npi long, tin long, prv_type_code string, prv_taxonomy_1_code string")
    for c in ["provider_name_prefix_text", "provider_first_name", "provider_middle_name", "provider_last_name",
              "prv_type_desc", "prv_street_1", "prv_city", "prv_state", "prv_zip", "prv_phone", "prv_fax",
              "prv_taxonomy_2_code", "prv_taxonomy_3_code", "prv_specialty_1_desc", "prv_specialty_2_desc",
              "prv_specialty_3_desc"]:
        directory = directory.withColumn(c, F.lit(None).cast("string"))
    directory = directory.withColumn("loc", F.struct(F.lit("41.5").alias("lat"), F.lit("-87.5").alias("lon")))
    directory.write.parquet(str(tmp_path / "directory"))
    codes = tmp_path / "codes.csv"
    codes.write_text("billing_code,billing_code_type,billing_description,taxonomy_list,,,\n"
                     '99213,CPT,visit,"{T1,T2}",,,\n100,CPT,other,{T3},,,\n,CPT,blank,{T1},,,\n')
    out = rate_pipeline(spark, folder, str(tmp_path / "directory"), str(codes), str(tmp_path / "out"),
                        quarantine_dir=str(tmp_path / "quarantine"),
                        tables={"nr_table": "docs_test.nr", "pr_table": "docs_test.pr", "bill_table": "docs_test.bill"})
    counts = {r.output: r.rows for r in out.collect()}
    # listed: code 99213 (4 rows) and 00100 (1 row); b.json.gz has no NPIs
    assert counts["nr"] == 5 and counts["bill_table"] == 2
    # providers: NPIs 1 and 3 match (1 twice, 3 once); NPI 2 is unmatched twice
    assert counts["pr"] == 3 and counts["left_npi"] == 2
    assert spark.read.parquet(str(tmp_path / "quarantine" / "documents")).count() == 1


def test_large_documents_read_the_same(spark, folder):
    odd = _doc("0006", [_item("9}{][,\\\"", [5], [1.5e3]), _item("ü", [6] * 3000, [2.0] * 3000)])
    with gzip.open(os.path.join(folder, "odd.json.gz"), "wt") as f:  # plan fields after the items
        json.dump(dict(reversed(odd.items())), f)
    with gzip.open(os.path.join(folder, "none.json.gz"), "wt") as f:
        f.write('{"plan_id": "7", "in_network": []}\n')
    files, items, damaged = read_large_documents(spark, folder)
    want_files, want_items = document_tables(read_rate_documents(spark, folder))
    assert files.columns == want_files.columns and rows_of(files) == rows_of(want_files)
    assert items.columns == want_items.columns and rows_of(items) == rows_of(want_items)
    assert damaged.count() == 0 and files.count() == 4


def test_damaged_large_documents(spark, folder):
    _add_truncated(folder)
    gzip.open(os.path.join(folder, "empty.json.gz"), "wt").close()
    with gzip.open(os.path.join(folder, "late.json.gz"), "wt") as f:  # made-up fault after a good item
        f.write('{"in_network": [' + json.dumps(_item("1", [1], [1.0])) + ', {"name": oops}], "plan_id": "8"}')
    with pytest.raises(Exception):
        read_large_documents(spark, folder)
    files, items, damaged = read_large_documents(spark, folder, quarantine=True)
    assert {r.file_name for r in damaged.collect()} == {"truncated.json.gz", "empty.json.gz", "late.json.gz"}
    assert files.count() == 2 and items.count() == 3


def test_memory_does_not_grow_with_the_document():
    item = json.dumps(_item("1", list(range(500)), [1.0] * 20))

    def peak(elements: int) -> int:
        def pieces():
            yield '{"in_network": ['
            for number in range(elements):
                text = ("," if number else "") + item
                yield from (text[at:at + 700] for at in range(0, len(text), 700))
            yield '], "plan_id": "1"}'

        tracemalloc.start()
        assert sum(1 for _ in document_elements(pieces())) == elements + 1
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(1000) < 1.2 * peak(100)
