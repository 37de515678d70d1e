"""The price cube and the stored network summaries against reference SQL."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ratelens.plans import network_growth, price_cube
from ratelens.sources.tables import read_table
from tests.oracle import assert_same, duck_connection, rows_of


@pytest.mark.parametrize("odd", [False, True])
def test_summaries_equal_reference_sql(spark, sf001, odd_dir, odd):
    folder = odd_dir if odd else sf001
    assert_same(price_cube.price_cube(spark, folder), duck_connection(folder), price_cube.PRICE_CUBE_SQL)
    assert_same(network_growth.network_sketches(spark, folder), duck_connection(folder), network_growth.NETWORK_GROWTH_SQL)


def test_cube_keeps_null_classes_apart_and_may_be_empty(spark):
    rows = [("p", "c", None, "S", 1, 2.0), ("p", "c", "x", "S", 1, 4.0), ("q", "c", None, "S", 2, 9.0)]
    prices = spark.createDataFrame(rows, "plan_id string, billing_code string, billing_class string, prv_state string, npi long, low_rate double")
    found = price_cube.price_cube_df(prices).collect()
    by_class = {r.billing_class: (r.prices, r.providers, r.median_rate) for r in found if r.level == "billing_class"}
    assert by_class == {None: (2, 2, 5.5), "x": (1, 1, 4.0)}
    assert [(r.prices, r.providers, r.avg_rate, r.median_rate) for r in found if r.level == ""] == [(3, 2, 5.0, 4.0)]
    assert price_cube.price_cube_df(prices.limit(0)).count() == 0


def test_new_documents_add_only_their_summaries(spark, sf001):
    path = tempfile.mkdtemp(prefix="summaries-") + "/stored"
    items, files = read_table(spark, sf001, "rate_items"), read_table(spark, sf001, "rate_files")
    early = F.col("doc_id") % 3 == 0
    first = network_growth.add_network_summaries(spark, path, items, files.where(early)).count()
    everything = network_growth.add_network_summaries(spark, path, items, files)
    want = rows_of(network_growth.network_growth_df(network_growth.network_summaries_df(items, files)))
    assert rows_of(network_growth.network_growth_df(everything)) == want and 0 < first < everything.count()
    # Once a document is stored, its items are not read again.
    assert network_growth.add_network_summaries(spark, path, items.limit(0), files).count() == everything.count()


def test_large_networks_stay_within_the_error(spark):
    # made-up networks of 200,000 providers, of which 150,000 stay
    sketches = [spark.range(at, at + 200_000).agg(F.theta_sketch_agg("id", network_growth.SKETCH_SIZE).alias("providers"))
                .select(F.lit("insurer").alias("reporting_entity_name"), F.lit(month).cast("date").alias("month"), "providers")
                for at, month in ((0, "2024-01-01"), (50_000, "2024-03-01"))]
    first, second = network_growth.network_growth_df(sketches[0].union(sketches[1])).orderBy("month").collect()
    assert first.kept == 0 and abs(first.providers - 200_000) < 10_000
    assert abs(second.providers_to_date - 250_000) < 12_500 and abs(second.kept - 150_000) < 12_500
