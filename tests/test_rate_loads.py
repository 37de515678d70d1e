"""Loading deliveries one after another gives what loading all at once gives."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ratelens.plans import rate_loads
from ratelens.plans.rates import flatten_rates_df
from ratelens.sources.tables import read_table
from tests.oracle import assert_same, duck_connection, rows_of


@pytest.mark.parametrize("odd", [False, True])
def test_statuses_equal_reference_sql(spark, sf001, odd_dir, odd):
    folder = odd_dir if odd else sf001
    assert_same(rate_loads.rate_incremental_load(spark, folder), duck_connection(folder), rate_loads.RATE_INCREMENTAL_LOAD_SQL)


def test_table_equals_a_full_load_at_any_cut_off(spark, odd_dir):
    items, files = read_table(spark, odd_dir, "rate_items"), read_table(spark, odd_dir, "rate_files")
    newest = items.groupBy("doc_id", "item_seq").agg(F.max_by(F.struct(*items.columns), "received_at").alias("i")).select("i.*")
    want = rows_of(flatten_rates_df(newest, files))
    for year, month in ((2000, 1), (2025, 3)):
        path = tempfile.mkdtemp(prefix="loads-")
        rate_loads.rate_incremental_load(spark, odd_dir, dt.datetime(year, month, 1, tzinfo=dt.timezone.utc), path)
        assert rows_of(rate_loads.loaded_rates(spark, path)) == want


def _delivery(spark, items, headers):
    # made-up items: (document, position, day of receipt, code), each with one price of one provider
    at = lambda day: dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    rows = [(doc, seq, code, at(day)) for doc, seq, day, code in items]
    prices = F.expr("array(named_struct('provider_groups', array(named_struct('npi', array(1L), 'tin', named_struct('type', 'ein', 'value', '1'))), "
                    "'negotiated_prices', array(named_struct('negotiated_type', 'x', 'negotiated_rate', 1D, 'service_code', array('1'), "
                    "'billing_class', 'y', 'billing_code_modifier', array('')))))")
    table = spark.createDataFrame(rows, "doc_id long, item_seq int, billing_code string, received_at timestamp")
    return (table.select("*", F.lit("CPT").alias("billing_code_type"), F.lit("ffs").alias("negotiation_arrangement"),
                         prices.alias("negotiated_rates")),
            spark.createDataFrame(headers, "doc_id long, file_name string"))


def test_each_kind_of_delivery(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="loads-")

    def load(items, headers=()):
        report = rate_loads.load_delivery(spark, path, *_delivery(spark, items, list(headers))).collect()
        return {r.doc_id: (r.status, r.items, r.flat_rows) for r in report}

    def codes():
        return sorted((r.doc_id, r.billing_code) for r in rate_loads.loaded_rates(spark, path).collect())

    assert load([]) == {} and codes() == []
    first = [(1, 0, 5, "a"), (1, 1, 5, "b"), (2, 0, 5, "c"), (3, 0, 5, None), (4, 0, 5, "d")]
    names = [(1, "1.json.gz"), (2, "2.json.gz"), (4, "4.txt"), (5, "5.json.gz"), (6, None)]
    assert load(first, names) == {1: ("new", 2, 2), 2: ("new", 1, 1), 5: ("new", 0, 0)}
    again = load(first, names)
    assert again == {1: ("repeated", 2, 2), 2: ("repeated", 1, 1), 5: ("untouched", 0, 0)}
    assert codes() == [(1, "a"), (1, "b"), (2, "c")]

    # Document 3 gets its header late; of document 1, one item changes, and an older row of the other comes late.
    second = [(1, 0, 7, "A"), (1, 1, 3, "old"), (2, 0, 8, "c")], [(3, "3.json.gz")]
    write, calls = type(spark.range(1).write).parquet, []

    def failing(writer, target, *args, **kwargs):
        if target.endswith("/documents"):
            raise OSError("disk is gone")
        calls.append(target)
        return write(writer, target, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(1).write), "parquet", failing)
        with pytest.raises(OSError):
            load(*second)
    assert calls and codes() == [(1, "a"), (1, "b"), (2, "c")]
    assert load(*second) == {1: ("changed", 2, 2), 2: ("repeated", 1, 1), 3: ("new", 1, 1), 5: ("untouched", 0, 0)}
    assert codes() == [(1, "A"), (1, "b"), (2, "c"), (3, None)]
    # The same content received on day 8 outranks another that was received on day 7.
    assert load([(2, 0, 7, "late")])[2] == ("repeated", 1, 1)
