"""What became of the delivered prices: outliers set aside, and an account of
every document after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import digits_to_long, priced_code, strip_hyphens
from ratelens.operators.flatten import priced_npis
from ratelens.operators.stats import exact_median, join_null_safe
from ratelens.plans.rates import FLATTEN_SQL, READABLE_SUFFIX, clean_billing_codes_df, flatten_rates, readable_items
from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage, write_parquet
from ratelens.sources.tables import read_table

OUTLIER_FACTOR = 10
PEERS = ["_code", "billing_class", "negotiated_type"]


def judged_rates_df(flat: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Flat rows with ``peer_median``, the exact median of the positive rates of
    the same code, billing class and type, and ``reason``: why the rate can't be
    a real price, or null. ``_code`` is the normalised billing code."""
    rate = F.col("negotiated_rate")
    coded = flat.withColumn("_code", F.when(F.trim("billing_code") != "", priced_code("billing_code")))
    peers = coded.where(F.col("_code").isNotNull() & (rate > 0) & ~F.isnan(rate))
    median = F.col("peer_median")
    reason = (F.when(F.col("_code").isNull(), "no_code")
              .when(rate.isNull() | F.isnan(rate), "no_rate")
              .when(rate <= 0, "not_positive")
              .when(rate < median / factor, "too_low")
              .when(rate > median * factor, "too_high"))
    # Staged, so that Spark knows how few medians there are before it would shuffle every price for the join.
    medians = stage(exact_median(peers, PEERS, "negotiated_rate", "peer_median"), new_work_dir(flat.sparkSession, "medians"))
    return join_null_safe(coded, medians, PEERS, "left").select(
        *flat.columns, "_code", F.when(F.col("_code").isNotNull(), median).alias("peer_median"),
        reason.alias("reason"))


def quarantine_outliers(flat: DataFrame, clean_path: str, quarantine_path: str,
                        factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Write flat rows whose rate can't be a real price, or lies more than
    ``factor`` times from its peers' median, to ``quarantine_path`` with the
    reason, and all others unchanged to ``clean_path``. Returns the former."""
    judged = stage(judged_rates_df(flat, factor), new_work_dir(flat.sparkSession, "judged_rates"))
    write_parquet(judged.where(F.col("reason").isNull()).select(*flat.columns), clean_path)
    write_parquet(judged.where(F.col("reason").isNotNull()).select(
        "doc_id", F.col("_code").alias("billing_code"), "billing_class", "negotiated_type", "npi",
        strip_hyphens("tin").alias("tin"), "negotiated_rate", "peer_median", "reason"), quarantine_path)
    return flat.sparkSession.read.parquet(quarantine_path)


def rate_load_report_df(items: DataFrame, files: DataFrame, directory: DataFrame, raw_codes: DataFrame) -> DataFrame:
    """One row per document that was announced or has items: its status, its
    items, and how many of its flattened rows are on the code list and matched,
    unmatched or mismatched with the provider directory.

    Flattened rows are counted, not formed: equal providers of a document and
    code are first summed up, each with its number of prices.
    """
    rows = (priced_npis(readable_items(items, files), ["doc_id", "billing_code"])
            .groupBy("doc_id", "billing_code", "npi", digits_to_long(strip_hyphens("tin")).alias("tin"))
            .agg(F.sum("prices").alias("rows")))
    listed = clean_billing_codes_df(raw_codes).select("billing_code", F.lit(True).alias("_listed")).distinct()
    providers = (directory.where(F.col("npi").isNotNull()).groupBy("npi")
                 .agg(F.collect_set("tin").alias("_tins")))
    known = F.col("_tins").isNotNull()
    matched = known & F.coalesce(F.array_contains("_tins", F.col("tin")), F.lit(False))

    def count(condition, name):
        return F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)

    counts = (rows.join(listed, "billing_code", "left").join(providers, "npi", "left").groupBy("doc_id").agg(
        F.sum("rows").alias("flat_rows"), count(F.col("_listed"), "listed_rows"), count(matched, "matched_rows"),
        count(~known, "unmatched_rows"), count(known & ~matched, "mismatch_rows")))
    delivered = items.groupBy("doc_id").agg(F.count(F.lit(1)).alias("items"))
    status = (F.when(F.col("file_name").isNull(), "no_header")
              .when(~F.col("file_name").endswith(READABLE_SUFFIX), "not_json_gz")
              .when(F.col("items").isNull(), "no_items").otherwise("read"))
    numbers = ["items", "flat_rows", "listed_rows", "matched_rows", "unmatched_rows", "mismatch_rows"]
    return (files.select("doc_id", "file_name").join(delivered, "doc_id", "full").join(counts, "doc_id", "left")
            .select("doc_id", status.alias("status"), *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers]))


# ---------------------------------------------------------------- jobs over a data folder

def rate_outlier_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside rates that cannot be real prices or lie far from their peers."""
    return quarantine_outliers(flatten_rates(spark, data_dir), new_work_dir(spark, "clean_rates"),
                               new_work_dir(spark, "quarantined_rates"))


def rate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every delivered document after a load."""
    return rate_load_report_df(*[read_table(spark, data_dir, name) for name in (
        "rate_items", "rate_files", "provider_directory", "billing_code_list")])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

RATE_OUTLIER_QUARANTINE_SQL = FLATTEN_SQL + """,
coded AS (SELECT *, CASE WHEN trim(billing_code) = '' THEN NULL
                         WHEN length(trim(billing_code)) < 5 THEN lpad(trim(billing_code), 5, '0')
                         ELSE trim(billing_code) END AS code FROM flat),
peers AS (SELECT code, billing_class, negotiated_type, median(negotiated_rate) AS m FROM coded
          WHERE code IS NOT NULL AND negotiated_rate > 0 AND NOT isnan(negotiated_rate) GROUP BY ALL),
judged AS (SELECT c.*, p.m, CASE WHEN c.code IS NULL THEN 'no_code'
                                 WHEN negotiated_rate IS NULL OR isnan(negotiated_rate) THEN 'no_rate'
                                 WHEN negotiated_rate <= 0 THEN 'not_positive'
                                 WHEN negotiated_rate < m / 10 THEN 'too_low'
                                 WHEN negotiated_rate > m * 10 THEN 'too_high' END AS reason
           FROM coded c LEFT JOIN peers p ON p.code = c.code
            AND p.billing_class IS NOT DISTINCT FROM c.billing_class
            AND p.negotiated_type IS NOT DISTINCT FROM c.negotiated_type)
SELECT doc_id, code AS billing_code, billing_class, negotiated_type, npi, replace(tin, '-', '') AS tin,
       negotiated_rate, m AS peer_median, reason
FROM judged WHERE reason IS NOT NULL
"""

RATE_LOAD_REPORT_SQL = FLATTEN_SQL + """,
judged AS (
  SELECT doc_id, billing_code IN (SELECT lpad(billing_code, 5, '0') FROM billing_code_list
                                  WHERE billing_code <> '') AS listed,
         npi IN (SELECT npi FROM provider_directory) AS known,
         EXISTS (SELECT 1 FROM provider_directory p WHERE p.npi = flat.npi AND p.tin = try_cast(
                   CASE WHEN regexp_full_match(replace(flat.tin, '-', ''), '[0-9]+')
                        THEN replace(flat.tin, '-', '') END AS BIGINT)) AS matched
  FROM flat),
n AS (SELECT doc_id, count(*) AS flat_rows, count(*) FILTER (listed) AS listed_rows,
             count(*) FILTER (matched) AS matched_rows,
             count(*) FILTER (NOT coalesce(known, false)) AS unmatched_rows,
             count(*) FILTER (known AND NOT matched) AS mismatch_rows FROM judged GROUP BY 1),
i AS (SELECT doc_id, count(*) AS items FROM rate_items GROUP BY 1)
SELECT doc_id, CASE WHEN file_name IS NULL THEN 'no_header' WHEN NOT ends_with(file_name, '.json.gz') THEN 'not_json_gz'
                    WHEN items IS NULL THEN 'no_items' ELSE 'read' END AS status,
       coalesce(items, 0) AS items, coalesce(flat_rows, 0) AS flat_rows, coalesce(listed_rows, 0) AS listed_rows,
       coalesce(matched_rows, 0) AS matched_rows, coalesce(unmatched_rows, 0) AS unmatched_rows,
       coalesce(mismatch_rows, 0) AS mismatch_rows
FROM rate_files FULL JOIN i USING (doc_id) LEFT JOIN n USING (doc_id)
"""
