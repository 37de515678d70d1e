"""The rate pipeline on one tiny made-up document, every count worked out by
hand: a leading-zero TIN, a short code, a blank code, an empty NPI array, a
multi-specialty code, an unknown NPI and an NPI listed under another TIN."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratelens.plans import rates

PRICE = "struct<negotiated_type:string,negotiated_rate:double,expiration_date:string,service_code:array<string>," \
        "billing_class:string,billing_code_modifier:array<string>>"
ITEMS = ("doc_id bigint, item_seq int, billing_code string, billing_code_type string, "
         "billing_code_type_version string, negotiation_arrangement string, name string, "
         "negotiated_rates array<struct<provider_groups:array<struct<npi:array<bigint>,"
         f"tin:struct<type:string,value:string>>>,negotiated_prices:array<{PRICE}>>>, received_at timestamp")


def _price(rate, service):
    return ("negotiated", rate, None, service, "professional", [])


def _entry(groups, prices):
    return [(groups, prices)]


@pytest.fixture(scope="module")
def small(spark):
    at = dt.datetime(2025, 1, 1)
    tin_a = ("ein", "01-2345678")
    items = [
        (1, 0, "99213", "CPT", None, "ffs", "visit",
         _entry([([1, 2], tin_a)], [_price(10.0, ["01"]), _price(12.0, ["CSTM-00"])]), at),
        (1, 1, "00100", "CPT", None, "ffs", "other",
         _entry([([3], ("ein", "3")), ([4], ("ein", "99-9999999"))], [_price(5.0, None)]), at),
        (1, 2, "450", "CPT", None, "ffs", "short code", _entry([([1], tin_a)], [_price(7.0, [" 11"])]), at),
        (1, 3, "", "CPT", None, "ffs", "blank code", _entry([([1], tin_a)], [_price(8.0, None)]), at),
        (1, 4, "99214", "CPT", None, "ffs", "no providers", _entry([([], tin_a)], [_price(9.0, None)]), at),
    ]
    files = spark.createDataFrame([(1, "made-up.json.gz")], "doc_id bigint, file_name string")
    items = spark.createDataFrame(items, ITEMS)
    slots = ["provider_name_prefix_text", "provider_first_name", "provider_middle_name", "provider_last_name",
             "prv_type_desc", "prv_street_1", "prv_city", "prv_state", "prv_zip", "prv_phone", "prv_fax",
             "prv_taxonomy_2_code", "prv_taxonomy_3_code", "prv_specialty_1_desc", "prv_specialty_2_desc",
             "prv_specialty_3_desc"]
    directory = spark.createDataFrame([(1, 12345678, "P", "T1"), (3, 3, "F", "T3"), (4, 111111111, "P", "T3")],
                                      "npi bigint, tin bigint, prv_type_code string, prv_taxonomy_1_code string")
    for c in slots:
        directory = directory.withColumn(c, F.lit(None).cast("string"))
    directory = directory.withColumn("loc", F.lit(None).cast("struct<lat:string,lon:string>"))
    codes = spark.createDataFrame([("99213", "CPT", "a", "{T1,T2}"), ("100", "CPT", "b", "{T3}"),
                                   ("450", "CPT", "c", "{T1}"), ("", "CPT", "d", "{T1}")],
                                  "billing_code string, billing_code_type string, billing_description string, "
                                  "taxonomy_list string")
    return items, files, directory, codes


def test_counts_through_the_pipeline(small):
    items, files, directory, codes = small
    flat = rates.flatten_rates_df(items, files)
    keyed = rates.key_providers_df(flat)
    refs = rates.provider_refs_df(keyed)
    network = rates.network_rates_df(keyed)
    clean_codes = rates.clean_billing_codes_df(codes)
    clean_dir = rates.clean_provider_directory_df(directory)
    listed = rates.listed_rates_df(network, clean_codes)
    enriched = rates.enrich_providers_df(refs, clean_dir)
    assert flat.count() == 8          # 2 NPIs x 2 prices + 2 groups + 1 + 1; the empty NPI array gives none
    assert refs.count() == 8
    assert network.count() == 7       # the blank code is dropped
    assert clean_codes.count() == 3
    assert listed.count() == 6        # '450' does not equal the padded '00450'
    assert enriched.count() == 5      # NPI 1 (4 rows) and NPI 3 match on (npi, tin)
    assert rates.unmatched_providers_df(refs, directory).count() == 2      # NPI 2
    assert rates.tin_mismatch_providers_df(refs, directory).count() == 1   # NPI 4 under another TIN
    assert rates.specialty_matched_rates_df(listed, enriched).count() == 1  # only the single-code list
    pairs = rates.billing_code_taxonomy_pairs_df(codes)
    assert rates.specialty_matched_rates_distinct_df(flat, pairs, clean_dir).count() == 3


def test_values_of_the_small_case(small):
    items, files, directory, codes = small
    keyed = rates.key_providers_df(rates.flatten_rates_df(items, files))
    refs = {(r.npi, r.tin) for r in rates.provider_refs_df(keyed).collect()}
    assert (1, 12345678) in refs and (4, 999999999) in refs
    services = sorted((tuple(r.service_code or []) for r in rates.network_rates_df(keyed).collect()), key=repr)
    assert (1,) in services and (None,) in services and (11,) in services
    listed_codes = sorted(r.billing_code for r in rates.clean_billing_codes_df(codes).collect())
    assert listed_codes == ["00100", "00450", "99213"]
