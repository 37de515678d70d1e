"""The whole negotiated-rate job: documents to published tables.

Steps:

1. Validate the delivered items. Items of documents that never arrived make
   the run fail unless a quarantine folder is given, in which case every
   failing item is written there with its reasons.
2. Flatten and key the readable items once and stage them as Parquet, so the
   three outputs reuse the flatten instead of recomputing it (this also cuts
   the lineage: a lost executor recomputes from the staged files).
3. Write the datasets ``nr`` (listed rates), ``pr`` (enriched providers) and
   ``left_npi`` (unmatched providers), replacing earlier runs.
4. Audit the staged datasets: none of the served ones may be empty.
5. Publish ``nr_table``, ``pr_table`` (with ``geom``) and
   ``taxonomy.bill_table``. All are written to new locations first and their
   catalog entries are switched together, so a failed run leaves the previously
   published tables as they were.

The single steps are jobs of their own as well; each writes or publishes its
rows once and returns them from there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.plans.rate_quality import quarantine_items, rate_document_validation_df, validate_items_df
from ratelens.plans import rates
from ratelens.plans.rates import (clean_billing_codes_df, clean_provider_directory_df, enrich_providers_df,
                                  flatten_rates_df, key_providers_df, listed_rates_df, network_rates_df,
                                  provider_refs_df, provider_table_with_geom_df, unmatched_providers_df)
from ratelens.session import work_root
from ratelens.sources.large_documents import read_large_documents
from ratelens.sources.sinks import publish_tables, stage, write_parquet
from ratelens.sources.tables import read_csv_text, read_table


class UnreadableDocumentsError(RuntimeError):
    """Raised when items reference documents that never arrived and no
    quarantine was requested."""


def run_rate_etl(spark: SparkSession, items: DataFrame, files: DataFrame, directory: DataFrame,
                 codes: DataFrame, out_dir: str, quarantine_dir: str | None = None,
                 tables: dict[str, str] | None = None) -> DataFrame:
    """Run the job and return one row per output with its row count."""
    names = {"nr_table": "nr_table", "pr_table": "pr_table", "bill_table": "taxonomy.bill_table",
             **(tables or {})}
    checked = validate_items_df(items, files)
    if quarantine_dir:
        write_parquet(checked.where(F.size("failed_rules") > 0), quarantine_dir)
    else:
        orphans = checked.where(F.array_contains("failed_rules", "no_document")).limit(1).count()
        if orphans:
            raise UnreadableDocumentsError(
                "rate items reference documents that never arrived; pass quarantine_dir to set them aside")

    staged = f"{out_dir}/_staging/keyed"
    write_parquet(key_providers_df(flatten_rates_df(items, files)), staged)
    keyed = spark.read.parquet(staged)

    clean_dir = clean_provider_directory_df(directory)
    clean_codes = clean_billing_codes_df(codes)
    refs = provider_refs_df(keyed)
    write_parquet(listed_rates_df(network_rates_df(keyed), clean_codes).drop("taxonomy_list"), f"{out_dir}/nr")
    write_parquet(enrich_providers_df(refs, clean_dir), f"{out_dir}/pr")
    write_parquet(unmatched_providers_df(refs, directory), f"{out_dir}/left_npi")

    nr = spark.read.parquet(f"{out_dir}/nr")
    pr = spark.read.parquet(f"{out_dir}/pr")
    left = spark.read.parquet(f"{out_dir}/left_npi")
    counts = {"nr": nr.count(), "pr": pr.count(), "left_npi": left.count()}
    bill = clean_codes
    bill_rows = bill.count()
    empty = [name for name, n in [("nr", counts["nr"]), ("pr", counts["pr"]), ("bill_table", bill_rows)]
             if n == 0]
    if empty:
        raise RuntimeError(f"refusing to publish empty outputs: {', '.join(empty)}")

    publish_tables({names["nr_table"]: nr, names["pr_table"]: provider_table_with_geom_df(pr),
                    names["bill_table"]: bill})
    counts.update({"nr_table": counts["nr"], "pr_table": counts["pr"], "bill_table": bill_rows})
    return spark.createDataFrame(sorted(counts.items()), "output string, rows bigint")


def rate_pipeline(spark: SparkSession, rate_dir: str, directory_path: str, codes_path: str, out_dir: str,
                  quarantine_dir: str | None = None, tables: dict[str, str] | None = None) -> DataFrame:
    """The job over delivered inputs: a folder of ``*.json.gz`` price
    documents, the provider directory (Parquet) and the billing-code list (CSV
    with a header, read as text). With ``quarantine_dir`` unreadable documents
    and failing items are written there instead of failing the run."""
    files, items, damaged = read_large_documents(spark, rate_dir, quarantine=quarantine_dir is not None)
    if quarantine_dir:
        write_parquet(damaged, f"{quarantine_dir}/documents")
    return run_rate_etl(spark, items, files, spark.read.parquet(directory_path),
                        read_csv_text(spark, codes_path), out_dir,
                        quarantine_dir=f"{quarantine_dir}/items" if quarantine_dir else None, tables=tables)


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder of the datasets written from ``data_dir``: ``rate_etl`` in the
    session's work folder, then a name made from the input's. A rerun replaces
    them there."""
    return f"{work_root(spark)}/rate_etl/{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"


def rate_etl_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over a data folder. Datasets go to its ``dataset_dir``;
    failing items are quarantined beside them; tables are published in the
    session catalog."""
    out_dir = dataset_dir(spark, data_dir)
    return run_rate_etl(
        spark, read_table(spark, data_dir, "rate_items"), read_table(spark, data_dir, "rate_files"),
        read_table(spark, data_dir, "provider_directory"), read_table(spark, data_dir, "billing_code_list"),
        out_dir, quarantine_dir=f"{out_dir}/quarantine")


def publish_billing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned billing-code list as ``taxonomy.bill_table``."""
    publish_tables({"taxonomy.bill_table": rates.clean_billing_codes(spark, data_dir)})
    return spark.table("taxonomy.bill_table")


def publish_provider_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched providers with their point as ``pr_table``."""
    publish_tables({"pr_table": rates.provider_table_with_geom(spark, data_dir)})
    return spark.table("pr_table")


def write_listed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listed rates as the dataset ``nr`` of ``dataset_dir``, which
    leaves out ``taxonomy_list``, and return them with it."""
    rows = rates.listed_rates(spark, data_dir)
    write_parquet(rows.drop("taxonomy_list"), f"{dataset_dir(spark, data_dir)}/nr")
    return rows


def write_enriched_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write provider references with directory details as the dataset ``pr``
    of ``dataset_dir``."""
    return stage(rates.enrich_providers(spark, data_dir), f"{dataset_dir(spark, data_dir)}/pr")


def write_unmatched_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write references whose NPI the directory lacks as the dataset
    ``left_npi`` of ``dataset_dir``."""
    return stage(rates.unmatched_providers(spark, data_dir), f"{dataset_dir(spark, data_dir)}/left_npi")


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set failing items aside with their reasons (``quarantined_items`` of
    ``dataset_dir``), write the others for the load (``valid_items``), and
    return the rules that each failing item breaks."""
    items, files = read_table(spark, data_dir, "rate_items"), read_table(spark, data_dir, "rate_files")
    passed = quarantine_items(items, files, f"{dataset_dir(spark, data_dir)}/quarantined_items")
    write_parquet(passed, f"{dataset_dir(spark, data_dir)}/valid_items")
    return rate_document_validation_df(items, files)
