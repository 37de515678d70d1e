"""Flattening of nested price documents.

A rate item nests four arrays: ``negotiated_rates`` -> ``provider_groups`` ->
``npi`` and, beside the groups, ``negotiated_prices``. Within one rate entry
every NPI of every group pairs with every price. Each level is one generator
(``inline`` for arrays of structs, ``explode`` for the NPI array), so the whole
flatten is a single narrow stage: no shuffle, and the fan-out happens inside
the task that read the item. Only the nested fields used downstream are read
from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_COLUMNS = ["doc_id", "billing_code", "billing_code_type", "negotiation_arrangement"]
PRICE_COLUMNS = ["billing_class", "billing_code_modifier", "negotiated_rate", "negotiated_type",
                 "service_code"]


def priced_npis(items: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, npi and tin (raw tin.value) of flattened rows,
    without forming a row per price: ``prices`` says how many rows there are."""
    entries = items.select(*keep, F.explode("negotiated_rates").alias("r")).select(
        *keep, F.size("r.negotiated_prices").alias("prices"), F.col("r.provider_groups").alias("groups"))
    groups = entries.where(F.col("prices") > 0).select(*keep, "prices", F.explode("groups").alias("g"))
    return groups.select(*keep, F.explode("g.npi").alias("npi"), F.col("g.tin.value").alias("tin"), "prices")


def provider_groups(items: DataFrame, keep: list[str]) -> DataFrame:
    """One row per item x rate entry x provider group: the ``keep`` columns,
    tin_type, tin, and the arrays ``npis`` and ``prices``. Many times smaller than
    the flattened rows, so this is the form in which prices are best shuffled."""
    entries = items.select(*keep, F.explode("negotiated_rates").alias("r"))
    groups = entries.select(*keep, F.col("r.negotiated_prices").alias("prices"), F.explode("r.provider_groups").alias("g"))
    return groups.select(*keep, F.col("g.tin.type").alias("tin_type"), F.col("g.tin.value").alias("tin"),
                         F.col("g.npi").alias("npis"), "prices")


def flatten_items(items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per item x rate entry x provider group x NPI x price.

    ``items`` needs ``negotiated_rates`` plus the ``keep`` columns (default: doc_id,
    billing_code, billing_code_type, negotiation_arrangement). Null or empty
    arrays at any level give no rows; a null NPI element gives a row with null
    npi. Output: ``keep`` columns, npi, tin_type (raw tin.type), tin (raw
    tin.value), then the price fields.
    """
    keep = list(ITEM_COLUMNS if keep is None else keep)
    npis = provider_groups(items, keep).select(*keep, F.explode("npis").alias("npi"), "tin_type", "tin", "prices")
    return npis.select(*keep, "npi", "tin_type", "tin", F.explode("prices").alias("p")).select(
        *keep, "npi", "tin_type", "tin", *[F.col(f"p.{c}").alias(c) for c in PRICE_COLUMNS])
