"""Rate pipeline jobs against their reference SQL (sf0.01 and odd rows)."""

from __future__ import annotations

import os

import pytest

from ratelens.plans import rates
from tests.oracle import assert_same, duck_connection

CASES = [
    (rates.flatten_rates, rates.FLATTEN_RATES_SQL),
    (rates.key_providers, rates.KEY_PROVIDERS_SQL),
    (rates.provider_refs, rates.PROVIDER_REFS_SQL),
    (rates.network_rates, rates.NETWORK_RATES_SQL),
    (rates.clean_provider_directory, rates.CLEAN_PROVIDER_DIRECTORY_SQL),
    (rates.clean_billing_codes, rates.CLEAN_BILLING_CODES_SQL),
    (rates.billing_code_taxonomy_pairs, rates.BILLING_CODE_TAXONOMY_PAIRS_SQL),
    (rates.listed_rates, rates.LISTED_RATES_SQL),
    (rates.listed_rates_padded, rates.LISTED_RATES_PADDED_SQL),
    (rates.enrich_providers, rates.ENRICH_PROVIDERS_SQL),
    (rates.specialty_matched_rates, rates.SPECIALTY_MATCHED_RATES_SQL),
    (rates.specialty_matched_rates_distinct, rates.SPECIALTY_MATCHED_RATES_DISTINCT_SQL),
    (rates.unmatched_providers, rates.UNMATCHED_PROVIDERS_SQL),
    (rates.tin_mismatch_providers, rates.TIN_MISMATCH_PROVIDERS_SQL),
    (rates.provider_table_with_geom, rates.PROVIDER_TABLE_WITH_GEOM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_job_matches_reference_sql(spark, data_root, odd_dir, job, sql, folder):
    data_dir = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck_connection(data_dir), sql)


def test_matched_sample_rows_come_from_the_match(spark, sf001):
    sample = rates.matched_rate_sample(spark, sf001).collect()
    full = set(map(tuple, (tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r))
                           for r in rates.specialty_matched_rates_distinct(spark, sf001).collect())))
    assert len(sample) == min(5, len(full))
    assert all(tuple(tuple(v) if isinstance(v, list) else v for v in r) in full for r in sample)
