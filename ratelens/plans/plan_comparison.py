"""Plans side by side: their current prices against the median of the state,
and the overlap of their provider networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import compact_array, digits_to_long, priced_code, strip_hyphens
from ratelens.operators.flatten import flatten_items, priced_npis
from ratelens.operators.stats import exact_median, join_null_safe
from ratelens.plans.rate_versions import dated_documents_df
from ratelens.plans.rates import (BILLING_CODE_TAXONOMY_PAIRS_SQL, FLATTEN_SQL, allowed_taxonomies_df,
                                  billing_code_taxonomy_pairs_df)
from ratelens.session import new_work_dir
from ratelens.sources.sinks import publish_tables, stage
from ratelens.sources.tables import read_table


def current_documents_df(files: DataFrame) -> DataFrame:
    """(plan_id, doc_id) of each plan's newest document: the latest date, then
    the larger doc_id. Documents without a plan are left out."""
    return (dated_documents_df(files).where(F.col("plan_id").isNotNull()).groupBy("plan_id")
            .agg(F.max(F.struct("last_updated", "doc_id"))["doc_id"].alias("doc_id")))


def plan_network_overlap_df(items: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs of plans that share providers, with both networks' sizes.

    Providers found in the same plans are counted together first, so pairs of
    plans are formed once for each such combination, not once per provider.
    """
    current = items.join(current_documents_df(files), "doc_id")
    held = (priced_npis(current, ["plan_id"]).where(F.col("npi").isNotNull()).groupBy("npi")
            .agg(F.array_sort(F.collect_set("plan_id")).alias("plans")))
    combinations = stage(held.groupBy("plans").agg(F.count(F.lit(1)).alias("n")),
                         new_work_dir(items.sparkSession, "plan_combinations"))
    sizes = combinations.select(F.explode("plans").alias("plan"), "n").groupBy("plan").agg(F.sum("n").alias("size"))
    later = F.expr("slice(plans, _at + 2, size(plans))")
    pairs = (combinations.select("plans", "n", F.posexplode("plans").alias("_at", "plan_a"))
             .select("plan_a", F.explode(later).alias("plan_b"), "n")
             .groupBy("plan_a", "plan_b").agg(F.sum("n").alias("shared")))
    a = sizes.select(F.col("plan").alias("plan_a"), F.col("size").alias("providers_a"))
    b = sizes.select(F.col("plan").alias("plan_b"), F.col("size").alias("providers_b"))
    return pairs.join(a, "plan_a").join(b, "plan_b").select(
        "plan_a", "plan_b", "providers_a", "providers_b", "shared",
        (F.col("shared") / (F.col("providers_a") + F.col("providers_b") - F.col("shared"))).alias("similarity"))


def compared_prices_df(items: DataFrame, files: DataFrame, directory: DataFrame, raw_codes: DataFrame) -> DataFrame:
    """Each plan's current least and greatest price per billing code, class and
    provider whose specialty may bill the code, in each state where the provider
    is listed. The rows are staged.

    Prices are reduced to one row per plan, code, class and provider before
    they meet the directory.
    """
    rate, kind = F.col("negotiated_rate"), F.lower("negotiated_type")
    prices = flatten_items(items.join(current_documents_df(files), "doc_id"), keep=["plan_id", "billing_code"])
    prices = (prices.where((rate > 0) & (rate < float("inf")) & F.coalesce(kind != "percentage", F.lit(True)))
              .groupBy("plan_id", priced_code("billing_code").alias("billing_code"), "billing_class", "npi",
                       digits_to_long(strip_hyphens("tin")).alias("tin"))
              .agg(F.min(rate).alias("low_rate"), F.max(rate).alias("high_rate")))
    taxonomies = compact_array(*[f"prv_taxonomy_{slot}_code" for slot in (1, 2, 3)])
    listed = (directory.where(F.col("prv_state").isNotNull())
              .select("npi", "tin", "prv_state", F.explode(taxonomies).alias("_taxonomy"))
              .groupBy("npi", "tin", "prv_state").agg(F.collect_set("_taxonomy").alias("_held")))
    return stage(
        prices.join(allowed_taxonomies_df(billing_code_taxonomy_pairs_df(raw_codes)), "billing_code")
        .join(listed, ["npi", "tin"]).where(F.arrays_overlap("allowed_taxonomy", "_held"))
        .select("plan_id", "billing_code", "billing_class", "npi", "tin", "prv_state", "low_rate", "high_rate"),
        new_work_dir(items.sparkSession, "price_comparison"))


def price_comparison_df(items: DataFrame, files: DataFrame, directory: DataFrame, raw_codes: DataFrame) -> DataFrame:
    """The compared prices, each beside the median of the least prices for its
    billing code, class and state."""
    compared = compared_prices_df(items, files, directory, raw_codes)
    peers = ["billing_code", "billing_class", "prv_state"]
    return join_null_safe(compared, exact_median(compared, peers, "low_rate", "state_median"), peers)


# ---------------------------------------------------------------- jobs over a data folder

def plan_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the provider networks of any two plans overlap."""
    return plan_network_overlap_df(read_table(spark, data_dir, "rate_items"), read_table(spark, data_dir, "rate_files"))


def price_comparison_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comparison of current prices as the table ``price_comparison``;
    a failed run leaves the table published before."""
    publish_tables({"price_comparison": price_comparison_df(*[read_table(spark, data_dir, name) for name in (
        "rate_items", "rate_files", "provider_directory", "billing_code_list")])})
    return spark.table("price_comparison")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_CURRENT_SQL = FLATTEN_SQL + """,
dated AS (SELECT plan_id, doc_id, coalesce(try_strptime(last_updated_on, '%Y-%m-%d'),
                                           try_strptime(last_updated_on, '%m/%d/%Y')) AS d
          FROM rate_files WHERE ends_with(file_name, '.json.gz') AND plan_id IS NOT NULL),
newest AS (SELECT plan_id, doc_id FROM dated WHERE d IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY d DESC, doc_id DESC) = 1),
"""

PLAN_NETWORK_OVERLAP_SQL = _CURRENT_SQL + """
held AS (SELECT DISTINCT plan_id, npi FROM flat JOIN newest USING (doc_id) WHERE npi IS NOT NULL),
sizes AS (SELECT plan_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.plan_id AS plan_a, b.plan_id AS plan_b, count(*) AS shared
          FROM held a JOIN held b ON a.npi = b.npi AND a.plan_id < b.plan_id GROUP BY ALL)
SELECT plan_a, plan_b, x.n AS providers_a, y.n AS providers_b, shared, shared / (x.n + y.n - shared) AS similarity
FROM pairs JOIN sizes x ON x.plan_id = plan_a JOIN sizes y ON y.plan_id = plan_b
"""

PRICE_COMPARISON_SQL = _CURRENT_SQL + """
pairs AS (""" + BILLING_CODE_TAXONOMY_PAIRS_SQL + """),
prices AS (SELECT plan_id, CASE WHEN length(trim(billing_code)) < 5 THEN lpad(trim(billing_code), 5, '0')
                                ELSE trim(billing_code) END AS billing_code, billing_class, npi,
                  try_cast(CASE WHEN regexp_full_match(replace(tin, '-', ''), '[0-9]+')
                                THEN replace(tin, '-', '') END AS BIGINT) AS tin, negotiated_rate AS rate
           FROM flat JOIN newest USING (doc_id)
           WHERE billing_code <> '' AND negotiated_rate > 0 AND isfinite(negotiated_rate)
             AND coalesce(lower(negotiated_type), '') <> 'percentage'),
fit AS (SELECT DISTINCT npi, tin, prv_state, billing_code
        FROM provider_directory JOIN pairs
          ON taxonomy_code IN (prv_taxonomy_1_code, prv_taxonomy_2_code, prv_taxonomy_3_code)
        WHERE prv_state IS NOT NULL),
shown AS (SELECT plan_id, billing_code, billing_class, npi, tin, prv_state, min(rate) AS low_rate,
                 max(rate) AS high_rate
          FROM prices JOIN fit USING (npi, tin, billing_code) GROUP BY ALL)
SELECT *, median(low_rate) OVER (PARTITION BY billing_code, billing_class, prv_state) AS state_median FROM shown
"""
