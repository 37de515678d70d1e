"""Predict specialty (taxonomy) codes for directory providers that list none,
from the billing codes they are priced for.

Model (a weighted vote, learned with joins and aggregations only):

* Known providers are directory (npi, tin) pairs holding at least one
  taxonomy code. For each billing code, ``share(code, t)`` is the fraction of
  known providers priced for the code that hold ``t``.
* The code list's allowed specialties act as a prior: a taxonomy the list
  allows for a code gets ``ALLOWED_BONUS`` added to its share for that code.
* A provider's score for ``t`` is the sum of ``share(code, t)`` over the
  codes it is priced for. The top ``k`` taxonomies are returned with a
  confidence (score over the provider's total score).

``specialty_inference_accuracy`` measures the model on billed services, where
providers are told apart by NPI alone.

Every step is a partially aggregated ``groupBy`` or an equi-join on the
billing code or the provider, so nothing is gathered per provider or code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.text import compact_array, digits_to_long, priced_code, strip_hyphens
from ratelens.operators.flatten import priced_npis
from ratelens.plans.rate_analytics import priced_rows_df
from ratelens.plans.rates import billing_code_taxonomy_pairs_df, readable_items
from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage
from ratelens.sources.tables import read_table

PROVIDER = ["npi", "tin"]
ALLOWED_BONUS = 0.5
TOP_K = 3
SLOTS = ["prv_taxonomy_1_code", "prv_taxonomy_2_code", "prv_taxonomy_3_code"]


def provider_taxonomies_df(raw_directory: DataFrame) -> DataFrame:
    """Distinct (npi, tin, taxonomy_code) held by directory providers."""
    return (raw_directory.where(F.col("npi").isNotNull() & F.col("tin").isNotNull())
            .select("npi", "tin", F.explode(compact_array(*SLOTS)).alias("taxonomy_code")).distinct())


def providers_without_taxonomy_df(raw_directory: DataFrame) -> DataFrame:
    """Directory (npi, tin) pairs none of whose rows lists a taxonomy code."""
    pairs = raw_directory.where(F.col("npi").isNotNull() & F.col("tin").isNotNull()).select("npi", "tin")
    return pairs.distinct().join(provider_taxonomies_df(raw_directory), ["npi", "tin"], "left_anti")


def provider_codes_df(flat: DataFrame) -> DataFrame:
    """Distinct (npi, tin, billing_code) of flat rows or of ``priced_npis``."""
    return (priced_rows_df(flat).where(F.col("npi").isNotNull())
            .select("npi", digits_to_long(strip_hyphens("tin")).alias("tin"), "billing_code")
            .where(F.col("tin").isNotNull()).distinct())


def fit_code_shares(known: DataFrame, codes: DataFrame, pairs: DataFrame | None = None,
                    provider: list[str] = PROVIDER) -> DataFrame:
    """``share(code, t)`` from known providers' (provider, taxonomy_code) and
    priced (provider, billing_code), plus the allowed-list bonus."""
    billed_by_known = codes.join(known.select(*provider).distinct(), provider, "left_semi")
    per_code = billed_by_known.groupBy("billing_code").agg(F.count(F.lit(1)).alias("_providers"))
    votes = (billed_by_known.join(known, provider)
             .groupBy("billing_code", "taxonomy_code").agg(F.count(F.lit(1)).alias("_votes")))
    shares = votes.join(per_code, "billing_code").select(
        "billing_code", "taxonomy_code", (F.col("_votes") / F.col("_providers")).alias("share"))
    if pairs is None:
        return shares
    bonus = pairs.select("billing_code", "taxonomy_code", F.lit(ALLOWED_BONUS).alias("_bonus"))
    return (shares.join(bonus, ["billing_code", "taxonomy_code"], "full")
            .select("billing_code", "taxonomy_code",
                    (F.coalesce("share", F.lit(0.0)) + F.coalesce("_bonus", F.lit(0.0))).alias("share")))


def predict_taxonomies(targets: DataFrame, codes: DataFrame, shares: DataFrame, k: int = TOP_K,
                       provider: list[str] = PROVIDER) -> DataFrame:
    """Top ``k`` taxonomy predictions per target provider."""
    scored = (codes.join(targets, provider, "left_semi").join(shares, "billing_code")
              .groupBy(*provider, "taxonomy_code")
              .agg(F.sum("share").alias("score"), F.count(F.lit(1)).alias("codes_used")))
    w = Window.partitionBy(*provider)
    ranked = scored.select(
        "*", (F.col("score") / F.sum("score").over(w)).alias("confidence"),
        F.row_number().over(w.orderBy(F.col("score").desc(), F.col("taxonomy_code"))).alias("prediction_rank"))
    return ranked.where(F.col("prediction_rank") <= k).select(
        *provider, F.col("taxonomy_code").alias("predicted_taxonomy"), "prediction_rank", "score",
        "confidence", "codes_used")


def specialty_inference_df(raw_directory: DataFrame, codes: DataFrame, raw_codes: DataFrame,
                           k: int = TOP_K) -> DataFrame:
    """Predictions for every directory provider without a taxonomy code, from
    the distinct (npi, tin, billing_code) rows ``codes``, which are read thrice."""
    known = provider_taxonomies_df(raw_directory)
    shares = fit_code_shares(known, codes, billing_code_taxonomy_pairs_df(raw_codes))
    return predict_taxonomies(providers_without_taxonomy_df(raw_directory), codes, shares, k)


def holdout_accuracy(raw_directory: DataFrame, flat: DataFrame, raw_codes: DataFrame,
                     holdout_buckets: int = 5) -> DataFrame:
    """Evaluate on known providers: providers whose hash falls in bucket 0 of
    ``holdout_buckets`` are hidden from training, predicted, and scored. One
    row: evaluated providers and the share whose held taxonomies include the
    top prediction."""
    known = provider_taxonomies_df(raw_directory)
    held_out = F.pmod(F.xxhash64("npi", "tin"), F.lit(holdout_buckets)) == 0
    train, test = known.where(~held_out), known.where(held_out)
    codes = provider_codes_df(flat)
    shares = fit_code_shares(train, codes, billing_code_taxonomy_pairs_df(raw_codes))
    top = predict_taxonomies(test.select("npi", "tin").distinct(), codes, shares, 1)
    truth = test.select("npi", "tin", F.col("taxonomy_code").alias("predicted_taxonomy"),
                        F.lit(1).alias("_hit"))
    flagged = top.join(truth, ["npi", "tin", "predicted_taxonomy"], "left")
    return flagged.agg(F.count(F.lit(1)).alias("evaluated"),
                       F.coalesce(F.sum("_hit"), F.lit(0)).alias("correct")).select(
        "evaluated", "correct", (F.col("correct") / F.col("evaluated")).alias("accuracy"))


def specialty_accuracy_df(raw_directory: DataFrame, services: DataFrame, raw_codes: DataFrame,
                          holdout: int = 5) -> DataFrame:
    """Per taxonomy code, how many held-out providers have it and how many of
    them are predicted to. Providers are known by the only first-slot code of
    their directory rows; those whose NPI is divisible by ``holdout`` are held
    out, and the others' billed services are learned from."""
    slot = F.col("prv_taxonomy_1_code")
    work = new_work_dir(services.sparkSession, "specialty_accuracy")
    codes = stage(services.where(F.trim("billing_code") != "")
                  .select("npi", priced_code("billing_code").alias("billing_code")).distinct(), f"{work}/codes")
    listed = (raw_directory.where(F.trim(slot) != "").groupBy("npi")
              .agg(F.min(slot).alias("taxonomy_code"), F.max(slot).alias("_last"))
              .where(F.col("taxonomy_code") == F.col("_last")).drop("_last"))
    known = stage(listed.join(codes.select("npi").distinct(), "npi", "left_semi"), f"{work}/known")
    held_out = F.col("npi") % holdout == 0
    test = known.where(held_out)
    shares = fit_code_shares(known.where(~held_out), codes, billing_code_taxonomy_pairs_df(raw_codes), ["npi"])
    top = predict_taxonomies(test.select("npi"), codes, shares, 1, ["npi"])
    hit = (F.col("predicted_taxonomy") == F.col("taxonomy_code")).cast("bigint")
    return (test.join(top, "npi", "left").groupBy("taxonomy_code")
            .agg(F.count(F.lit(1)).alias("providers"), F.sum(F.coalesce(hit, F.lit(0))).alias("hits"))
            .withColumn("accuracy", F.col("hits") / F.col("providers")))


def provider_specialty_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three predicted taxonomy codes for providers listing none."""
    items = readable_items(read_table(spark, data_dir, "rate_items"), read_table(spark, data_dir, "rate_files"))
    codes = stage(provider_codes_df(priced_npis(items, ["billing_code"])), new_work_dir(spark, "provider_codes"))
    return specialty_inference_df(read_table(spark, data_dir, "provider_directory"), codes,
                                  read_table(spark, data_dir, "billing_code_list"))


def specialty_inference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of predicted specialties per taxonomy code."""
    return specialty_accuracy_df(read_table(spark, data_dir, "provider_directory"),
                                 read_table(spark, data_dir, "provider_services"),
                                 read_table(spark, data_dir, "billing_code_list"))
