"""Price documents as delivered: one JSON document per ``*.json.gz`` file.

``read_rate_documents`` reads every ``*.json.gz`` directly in a folder (other
files are ignored) with an explicit schema, one document per row; the files
are decompressed and parsed by many tasks in parallel. ``document_tables``
turns the documents into the two tables every rate job starts from: document
headers (``rate_files``) and one row per ``in_network`` element
(``rate_items``), so a folder of delivered files runs through the same jobs
as the staged tables.

A gzip file cannot be split, so one document must fit one task; many files
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage

PROVIDER_GROUP = "struct<npi: array<bigint>, tin: struct<type: string, value: string>>"
PRICE = ("struct<negotiated_type: string, negotiated_rate: double, expiration_date: string, "
         "service_code: array<string>, billing_class: string, billing_code_modifier: array<string>>")
ITEM = (f"struct<billing_code: string, billing_code_type: string, billing_code_type_version: string, "
        f"negotiation_arrangement: string, name: string, negotiated_rates: array<struct<"
        f"provider_groups: array<{PROVIDER_GROUP}>, negotiated_prices: array<{PRICE}>>>>")
DOCUMENT_SCHEMA = (f"reporting_entity_name string, reporting_entity_type string, plan_name string, "
                   f"plan_id_type string, plan_id string, plan_market_type string, last_updated_on string, "
                   f"version string, in_network array<{ITEM}>, _corrupt_record string")
HEADER_COLUMNS = ["reporting_entity_name", "reporting_entity_type", "plan_name", "plan_id_type", "plan_id",
                  "plan_market_type", "last_updated_on", "version"]


def read_rate_documents(spark: SparkSession, folder: str, quarantine: bool = False,
                        skip_corrupt_files: bool = False) -> DataFrame:
    """One row per ``*.json.gz`` file directly in ``folder``: its header
    fields, ``in_network``, ``file_name``, ``doc_id`` (a 64-bit hash of the
    file path, stable across runs) and ``received_at`` (file modification
    time).

    The parsed documents are staged as Parquet in the work folder, so the
    files are decompressed and parsed once. By default a document that is
    not valid JSON fails the read. With
    ``quarantine`` it is kept with ``_corrupt_record`` set (and null fields),
    for the caller to set aside. A damaged gzip stream fails the read unless
    ``skip_corrupt_files``.
    """
    reader = (spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", True)
              .option("pathGlobFilter", "*.json.gz").option("recursiveFileLookup", False)
              .option("mode", "PERMISSIVE" if quarantine else "FAILFAST")
              .option("columnNameOfCorruptRecord", "_corrupt_record"))
    if skip_corrupt_files:
        reader = reader.option("ignoreCorruptFiles", True)
    docs = reader.json(folder).select(
        F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        *HEADER_COLUMNS, "in_network", "_corrupt_record")
    # Parsed once and staged: headers and items both read the staged rows,
    # and quarantined rows can be selected on their corrupt-record column.
    return stage(docs, new_work_dir(spark, "rate_documents"))


def document_tables(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rate_files, rate_items) from documents: headers, and one item row per
    ``in_network`` element with its 0-based position as ``item_seq``.
    Documents flagged as corrupt are left out of both."""
    readable = docs.where(F.col("_corrupt_record").isNull())
    files = readable.select("doc_id", "file_name", *HEADER_COLUMNS, "received_at")
    items = readable.select("doc_id", "received_at", F.posexplode("in_network").alias("item_seq", "i")).select(
        "doc_id", F.col("item_seq").cast("int"), "i.billing_code", "i.billing_code_type",
        "i.billing_code_type_version", "i.negotiation_arrangement", "i.name", "i.negotiated_rates",
        "received_at")
    return files, items


def read_json_lines(spark: SparkSession, path: str, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Scan line-delimited JSON (one document per line, e.g. an export of
    ``rate_documents_to_json_lines``) with an explicit schema."""
    return spark.read.schema(schema).json(path)
