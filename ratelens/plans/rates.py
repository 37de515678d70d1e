"""Negotiated-rate pipeline: flatten price documents, clean the provider
directory and the billing-code list, and match prices to providers whose
specialty may bill the code.

Each step is a pure DataFrame function; ``<name>(spark, data_dir)`` runs the
step over the tables of ``data_dir``. Scale notes:

* Readable items are picked with a semi join against the document headers
  (one row per file, small), which Spark broadcasts when its measured size is
  under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
* The flatten is narrow (generators only); the first shuffle is the join that
  needs it, on the join key.
* The billing-code list is bounded by the code universe (a few thousand
  codes), so joins against it plan as broadcast hash joins by size.
* Provider joins shuffle on (npi, tin); adaptive execution splits the
  partitions of very large providers. They ask for a merge join: the directory
  grows with the country, and its Parquet files are many times smaller than its
  rows in memory, so a broadcast chosen by file size can exhaust the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import (compact_array, decimal_number, digits_to_long, encode_enum,
                                     geo_point, is_blank, join_words, pad_code, split_braced_list,
                                     strip_hyphens, unwrap_braces, whole_number)
from ratelens.operators.flatten import flatten_items
from ratelens.sources.tables import read_table

READABLE_SUFFIX = ".json.gz"

# TIN type codes of the provider table: 'ein' 1, 'npi' 2 (case-sensitive).
TIN_TYPE_CODES = {"ein": 1, "npi": 2}
# Provider type codes: 'P' person 1, 'F' facility 2 (case-sensitive).
PROVIDER_TYPE_CODES = {"P": 1, "F": 2}

DIRECTORY_COLUMNS = ["prv_city", "prv_phone", "prv_state", "prv_street_1", "prv_type_code", "prv_zip",
                     "lat", "lon", "provider_full_name", "prv_taxonomy", "prv_specialty"]
NETWORK_COLUMNS = ["billing_code", "billing_code_type", "negotiation_arrangement", "provider_group_id",
                   "billing_class", "billing_code_modifier", "negotiated_rate", "negotiated_type",
                   "service_code"]


# ---------------------------------------------------------------- documents

def readable_documents(files: DataFrame) -> DataFrame:
    """Document headers whose file name ends '.json.gz'; other deliveries
    ('.json', '.txt', partial uploads) are not read."""
    return files.where(F.col("file_name").endswith(READABLE_SUFFIX))


def readable_items(items: DataFrame, files: DataFrame) -> DataFrame:
    """Items of readable documents, repeats kept."""
    return items.join(readable_documents(files).select("doc_id"), "doc_id", "left_semi")


def flatten_rates_df(items: DataFrame, files: DataFrame) -> DataFrame:
    """One row per readable item x rate entry x provider group x NPI x price."""
    return flatten_items(readable_items(items, files))


def key_providers_df(flat: DataFrame) -> DataFrame:
    """Strip TIN hyphens and add ``provider_group_id``: Spark's 32-bit Murmur3
    hash of the NPI digits followed by the stripped TIN (42 when either is
    null). Equal pairs share a key; distinct pairs can collide."""
    tin = strip_hyphens("tin")
    return flat.withColumn("tin", tin).withColumn(
        "provider_group_id", F.hash(F.concat(F.col("npi").cast("string"), F.col("tin"))))


def provider_refs_df(keyed: DataFrame) -> DataFrame:
    """Provider reference per keyed row: key, npi, coded TIN type and the TIN
    as a number (null unless all digits)."""
    return keyed.select(
        "provider_group_id", "npi",
        encode_enum("tin_type", TIN_TYPE_CODES).alias("tin_type"),
        digits_to_long("tin").alias("tin"))


def network_rates_df(keyed: DataFrame) -> DataFrame:
    """Keyed prices with a billing code; service codes become integers."""
    return keyed.where(~is_blank("billing_code")).select(
        "billing_code", "billing_code_type", "negotiation_arrangement", "provider_group_id",
        "billing_class", "billing_code_modifier", "negotiated_rate", "negotiated_type",
        F.transform("service_code", lambda x: whole_number(x, "int")).alias("service_code"))


# ---------------------------------------------------------------- reference data

def clean_provider_directory_df(raw: DataFrame) -> DataFrame:
    """Typed location, full name, packed taxonomy and specialty arrays and a
    coded provider type; one row per directory row."""
    return raw.select(
        "npi", "tin", "prv_city", "prv_phone", "prv_state", "prv_street_1",
        encode_enum("prv_type_code", PROVIDER_TYPE_CODES).alias("prv_type_code"),
        "prv_zip",
        decimal_number(F.col("loc.lat")).alias("lat"),
        decimal_number(F.col("loc.lon")).alias("lon"),
        join_words("provider_first_name", "provider_middle_name", "provider_last_name")
        .alias("provider_full_name"),
        compact_array("prv_taxonomy_1_code", "prv_taxonomy_2_code", "prv_taxonomy_3_code")
        .alias("prv_taxonomy"),
        compact_array("prv_specialty_1_desc", "prv_specialty_2_desc", "prv_specialty_3_desc")
        .alias("prv_specialty"))


def clean_billing_codes_df(raw: DataFrame) -> DataFrame:
    """Code list as the serving table holds it: blank codes dropped, codes
    padded (or cut) to 5, the braced taxonomy text unwrapped into a
    one-element array ('{A,B}' gives ['A,B'], null gives [null])."""
    return raw.where(~is_blank("billing_code")).select(
        pad_code("billing_code").alias("billing_code"),
        "billing_code_type", "billing_description",
        F.array(unwrap_braces("taxonomy_list")).alias("taxonomy_list"))


def billing_code_taxonomy_pairs_df(raw: DataFrame) -> DataFrame:
    """One row per (billing code, specialty code allowed to bill it), the braced
    list split and trimmed; a code listed twice gets the union."""
    return (raw.where(~is_blank("billing_code"))
            .select(pad_code("billing_code").alias("billing_code"),
                    F.explode(split_braced_list("taxonomy_list")).alias("taxonomy_code"))
            .distinct())


def allowed_taxonomies_df(pairs: DataFrame) -> DataFrame:
    """Per billing code, the sorted array of specialty codes allowed to bill it.
    One row per code, so it stays as small as the code list."""
    return pairs.groupBy("billing_code").agg(
        F.array_sort(F.collect_set("taxonomy_code")).alias("allowed_taxonomy"))


# ---------------------------------------------------------------- matching

def listed_rates_df(network: DataFrame, codes: DataFrame) -> DataFrame:
    """Network rates whose code text equals a listed code, with the code's
    taxonomy list. A code listed twice doubles its rates (an inner join, not a
    semi join)."""
    return network.join(codes.select("billing_code", "taxonomy_list"), "billing_code")


def listed_rates_padded_df(network: DataFrame, codes: DataFrame) -> DataFrame:
    """Listed rates with the rate code trimmed and padded to 5 (never cut) and
    the code type required to agree ignoring case."""
    rates = network.withColumn(
        "billing_code", F.when(F.length(F.trim("billing_code")) < 5,
                               F.lpad(F.trim("billing_code"), 5, "0"))
        .otherwise(F.trim("billing_code"))).withColumn(
        "_type", F.upper("billing_code_type"))
    listed = codes.select("billing_code", F.upper("billing_code_type").alias("_type"), "taxonomy_list")
    return rates.join(listed, ["billing_code", "_type"]).select(*NETWORK_COLUMNS, "taxonomy_list")


def enrich_providers_df(refs: DataFrame, directory: DataFrame) -> DataFrame:
    """Provider references with directory details where npi and tin both match;
    repeats on either side multiply."""
    return refs.join(directory.hint("merge"), ["npi", "tin"]).select(
        "provider_group_id", "npi", "tin_type", "tin", *DIRECTORY_COLUMNS)


def specialty_matched_rates_df(listed: DataFrame, providers: DataFrame) -> DataFrame:
    """Listed rates joined to enriched providers on the 32-bit key, kept when
    the code's taxonomy list shares an element with the provider's taxonomy.

    A code's list holds one element, its unsplit text, so key and taxonomy are
    joined on together and pairs that do not match are never formed. Every
    matching pair still gives a row (quadratic per provider key); prefer
    :func:`specialty_matched_rates_distinct_df` on real volumes."""
    held = providers.withColumn("_taxonomy", F.explode(F.array_distinct("prv_taxonomy")))
    return (listed.withColumn("_taxonomy", F.get("taxonomy_list", F.lit(0)))
            .join(held.hint("merge"), ["provider_group_id", "_taxonomy"])
            .select(*NETWORK_COLUMNS, "taxonomy_list", "npi", "tin_type", "tin", *DIRECTORY_COLUMNS))


def specialty_matched_rates_distinct_df(flat: DataFrame, pairs: DataFrame,
                                        directory: DataFrame) -> DataFrame:
    """Which negotiated prices belong to providers whose specialty fits the code.

    Flat rows with a listed code join the distinct (npi, tin, prv_taxonomy)
    directory rows on the natural provider key (npi, tin) rather than the
    colliding 32-bit hash. The codes' allowed specialties (small, one row per
    code) come after that, so that the lists are not shuffled with every price.
    A row is kept once per matching directory row, however many specialties
    overlap, so no deduplication of the price rows is needed.
    """
    rates = flat.where(~is_blank("billing_code")).select(
        "doc_id", "billing_code", "npi",
        digits_to_long(strip_hyphens("tin")).alias("tin"),
        "billing_class", "negotiated_rate", "negotiated_type")
    providers = (directory.where(F.col("npi").isNotNull() & F.col("tin").isNotNull())
                 .select("npi", "tin", F.col("prv_taxonomy").alias("provider_taxonomy"))
                 .distinct())
    return (rates.join(pairs.select("billing_code"), "billing_code", "left_semi")
            .join(providers.hint("merge"), ["npi", "tin"])
            .join(allowed_taxonomies_df(pairs), "billing_code")
            .where(F.arrays_overlap("allowed_taxonomy", "provider_taxonomy"))
            .select("doc_id", "billing_code", "npi", "tin", "billing_class", "negotiated_rate",
                    "negotiated_type", "provider_taxonomy"))


def unmatched_providers_df(refs: DataFrame, raw_directory: DataFrame) -> DataFrame:
    """References whose NPI is in no directory row (null NPIs included)."""
    return refs.join(raw_directory.select("npi"), "npi", "left_anti").select(
        "npi", "provider_group_id", "tin_type", "tin")


def tin_mismatch_providers_df(refs: DataFrame, raw_directory: DataFrame) -> DataFrame:
    """References whose NPI is listed but never with their TIN. These fall out
    of both the matched and the unmatched outputs. ``directory_tins`` lists the
    directory's distinct non-null TINs for the NPI, ascending."""
    tins = raw_directory.groupBy("npi").agg(F.array_sort(F.collect_set("tin")).alias("directory_tins"))
    return (refs.join(tins.hint("merge"), "npi")
            .where(F.col("tin").isNull() | ~F.array_contains("directory_tins", F.col("tin")))
            .select("npi", "provider_group_id", "tin_type", "tin", "directory_tins"))


def provider_table_with_geom_df(providers: DataFrame) -> DataFrame:
    """Enriched providers plus ``geom``, an EWKT WGS 84 point for mapping."""
    return providers.withColumn("geom", geo_point("lon", "lat"))


# ---------------------------------------------------------------- jobs over a data folder

def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_items")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_files")


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_providers_df(flatten_rates(spark, data_dir))


def flatten_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened price rows of every readable document."""
    return flatten_rates_df(_items(spark, data_dir), _files(spark, data_dir))


def key_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened rows with hyphen-free TINs and the 32-bit provider key."""
    return _keyed(spark, data_dir)


def provider_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One provider reference per flattened row."""
    return provider_refs_df(_keyed(spark, data_dir))


def network_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed prices with a billing code and integer service codes."""
    return network_rates_df(_keyed(spark, data_dir))


def clean_provider_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned provider directory."""
    return clean_provider_directory_df(read_table(spark, data_dir, "provider_directory"))


def clean_billing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned billing-code list (the ``taxonomy.bill_table`` rows)."""
    return clean_billing_codes_df(read_table(spark, data_dir, "billing_code_list"))


def billing_code_taxonomy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing code and allowed specialty code pairs."""
    return billing_code_taxonomy_pairs_df(read_table(spark, data_dir, "billing_code_list"))


def listed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network rates on the code list, with the code's taxonomy list."""
    return listed_rates_df(network_rates(spark, data_dir), clean_billing_codes(spark, data_dir))


def listed_rates_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed rates with normalised codes and agreeing code types."""
    return listed_rates_padded_df(network_rates(spark, data_dir), clean_billing_codes(spark, data_dir))


def enrich_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider references with directory details (the ``pr`` rows)."""
    return enrich_providers_df(provider_refs(spark, data_dir), clean_provider_directory(spark, data_dir))


def specialty_matched_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed rates matched to enriched providers by the 32-bit key."""
    return specialty_matched_rates_df(listed_rates(spark, data_dir), enrich_providers(spark, data_dir))


def specialty_matched_rates_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of providers whose specialty may bill the code, on natural keys."""
    return specialty_matched_rates_distinct_df(
        flatten_rates(spark, data_dir), billing_code_taxonomy_pairs(spark, data_dir),
        clean_provider_directory(spark, data_dir))


def matched_rate_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A preview of ``n`` specialty-matched prices (any ``n`` rows)."""
    return specialty_matched_rates_distinct(spark, data_dir).limit(n)


def unmatched_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """References whose NPI the directory lacks (the ``left_npi`` rows)."""
    return unmatched_providers_df(provider_refs(spark, data_dir),
                                  read_table(spark, data_dir, "provider_directory"))


def tin_mismatch_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """References whose NPI is listed only under other TINs."""
    return tin_mismatch_providers_df(provider_refs(spark, data_dir),
                                     read_table(spark, data_dir, "provider_directory"))


def provider_table_with_geom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published provider table: enriched providers plus ``geom``."""
    return provider_table_with_geom_df(enrich_providers(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Statements over the tables registered as views under their own names. Those
# that carry provider_group_id call spark_hash(text): Spark's 32-bit Murmur3
# hash of a string (seed 42, 42 for null), which the caller must register.

FLATTEN_SQL = """
WITH readable AS (
  SELECT * FROM rate_items
  WHERE doc_id IN (SELECT doc_id FROM rate_files WHERE ends_with(file_name, '.json.gz'))),
flat AS (
  SELECT i.doc_id, i.billing_code, i.billing_code_type, i.negotiation_arrangement,
         n.npi, g.g.tin.type AS tin_type, g.g.tin.value AS tin,
         p.p.billing_class AS billing_class, p.p.billing_code_modifier AS billing_code_modifier,
         p.p.negotiated_rate AS negotiated_rate, p.p.negotiated_type AS negotiated_type,
         p.p.service_code AS service_code
  FROM readable i, unnest(i.negotiated_rates) AS r(r), unnest(r.r.provider_groups) AS g(g),
       unnest(g.g.npi) AS n(npi), unnest(r.r.negotiated_prices) AS p(p))
"""

FLATTEN_RATES_SQL = FLATTEN_SQL + "SELECT * FROM flat"

_KEYED_TEMPLATE = FLATTEN_SQL + """,
keyed AS (
  SELECT doc_id, billing_code, billing_code_type, negotiation_arrangement, npi, tin_type,
         replace(tin, '-', '') AS tin, billing_class, billing_code_modifier, negotiated_rate,
         negotiated_type, service_code,
         spark_hash(CAST(npi AS VARCHAR) || replace(tin, '-', '')) AS provider_group_id
  FROM flat),
refs AS (
  SELECT provider_group_id, npi,
         CAST(CASE tin_type WHEN 'ein' THEN 1 WHEN 'npi' THEN 2 END AS SMALLINT) AS tin_type,
         CASE WHEN regexp_full_match(tin, '[0-9]+') THEN TRY_CAST(tin AS BIGINT) END AS tin
  FROM keyed),
network AS (
  SELECT billing_code, billing_code_type, negotiation_arrangement, provider_group_id, billing_class,
         billing_code_modifier, negotiated_rate, negotiated_type,
         list_transform(service_code, lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+')
                                                THEN TRY_CAST(trim(x) AS INTEGER) END) AS service_code
  FROM keyed WHERE billing_code IS NOT NULL AND billing_code <> ''),
{directory_and_codes}listed AS (
  SELECT n.*, c.taxonomy_list FROM network n JOIN codes c ON c.billing_code = n.billing_code),
enriched AS (
  SELECT r.provider_group_id, r.npi, r.tin_type, r.tin, d.prv_city, d.prv_phone, d.prv_state,
         d.prv_street_1, d.prv_type_code, d.prv_zip, d.lat, d.lon, d.provider_full_name, d.prv_taxonomy,
         d.prv_specialty
  FROM refs r JOIN directory d ON d.npi = r.npi AND d.tin = r.tin)
"""

_DIRECTORY_AND_CODES = """directory AS (
  SELECT npi, tin, prv_city, prv_phone, prv_state, prv_street_1,
         CAST(CASE prv_type_code WHEN 'P' THEN 1 WHEN 'F' THEN 2 END AS SMALLINT) AS prv_type_code,
         prv_zip,
         CASE WHEN regexp_full_match(loc.lat, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
              THEN TRY_CAST(trim(loc.lat) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(loc.lon, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
              THEN TRY_CAST(trim(loc.lon) AS DOUBLE) END AS lon,
         concat_ws(' ', provider_first_name, provider_middle_name, provider_last_name) AS provider_full_name,
         list_filter([prv_taxonomy_1_code, prv_taxonomy_2_code, prv_taxonomy_3_code],
                     lambda x: x IS NOT NULL AND x <> '') AS prv_taxonomy,
         list_filter([prv_specialty_1_desc, prv_specialty_2_desc, prv_specialty_3_desc],
                     lambda x: x IS NOT NULL AND x <> '') AS prv_specialty
  FROM provider_directory),
codes AS (
  SELECT lpad(billing_code, 5, '0') AS billing_code, billing_code_type, billing_description,
         [regexp_replace(regexp_replace(taxonomy_list, '^\\{', ''), '\\}$', '')] AS taxonomy_list
  FROM billing_code_list WHERE billing_code IS NOT NULL AND billing_code <> ''),
"""
KEYED_SQL = _KEYED_TEMPLATE.replace("{directory_and_codes}", _DIRECTORY_AND_CODES)
_REFERENCE_CTES = "WITH " + _DIRECTORY_AND_CODES.rstrip().rstrip(",") + "\n"

KEY_PROVIDERS_SQL = KEYED_SQL + "SELECT * FROM keyed"
PROVIDER_REFS_SQL = KEYED_SQL + "SELECT * FROM refs"
NETWORK_RATES_SQL = KEYED_SQL + "SELECT * FROM network"
CLEAN_PROVIDER_DIRECTORY_SQL = _REFERENCE_CTES + "SELECT * FROM directory"
CLEAN_BILLING_CODES_SQL = _REFERENCE_CTES + "SELECT * FROM codes"
LISTED_RATES_SQL = KEYED_SQL + "SELECT * FROM listed"
ENRICH_PROVIDERS_SQL = KEYED_SQL + "SELECT * FROM enriched"

LISTED_RATES_PADDED_SQL = KEYED_SQL + """
SELECT CASE WHEN length(trim(n.billing_code)) < 5 THEN lpad(trim(n.billing_code), 5, '0')
            ELSE trim(n.billing_code) END AS billing_code,
       n.billing_code_type, n.negotiation_arrangement, n.provider_group_id, n.billing_class,
       n.billing_code_modifier, n.negotiated_rate, n.negotiated_type, n.service_code, c.taxonomy_list
FROM network n JOIN codes c
  ON c.billing_code = CASE WHEN length(trim(n.billing_code)) < 5 THEN lpad(trim(n.billing_code), 5, '0')
                           ELSE trim(n.billing_code) END
 AND upper(c.billing_code_type) = upper(n.billing_code_type)
"""

SPECIALTY_MATCHED_RATES_SQL = KEYED_SQL + """
SELECT l.*, e.npi, e.tin_type, e.tin, e.prv_city, e.prv_phone, e.prv_state, e.prv_street_1,
       e.prv_type_code, e.prv_zip, e.lat, e.lon, e.provider_full_name, e.prv_taxonomy, e.prv_specialty
FROM listed l JOIN enriched e ON e.provider_group_id = l.provider_group_id
WHERE len(list_intersect(list_filter(l.taxonomy_list, lambda x: x IS NOT NULL), e.prv_taxonomy)) > 0
"""

UNMATCHED_PROVIDERS_SQL = KEYED_SQL + """
SELECT npi, provider_group_id, tin_type, tin FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM provider_directory d WHERE d.npi = r.npi)
"""

TIN_MISMATCH_PROVIDERS_SQL = KEYED_SQL + """,
tins AS (SELECT npi, list_sort(list_distinct(list(tin))) AS directory_tins
         FROM provider_directory GROUP BY npi)
SELECT r.npi, r.provider_group_id, r.tin_type, r.tin, coalesce(t.directory_tins, []) AS directory_tins
FROM refs r JOIN tins t ON t.npi = r.npi
WHERE r.tin IS NULL OR NOT EXISTS (
  SELECT 1 FROM provider_directory d WHERE d.npi = r.npi AND d.tin = r.tin)
"""

PROVIDER_TABLE_WITH_GEOM_SQL = KEYED_SQL + """
SELECT *, CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN
  'SRID=4326;POINT(' || CAST(round(CAST(lon AS DECIMAL(38,10)), 6) AS DECIMAL(24,6)) || ' '
  || CAST(round(CAST(lat AS DECIMAL(38,10)), 6) AS DECIMAL(24,6)) || ')' END AS geom
FROM enriched
"""

BILLING_CODE_TAXONOMY_PAIRS_SQL = """
SELECT DISTINCT lpad(billing_code, 5, '0') AS billing_code, t.taxonomy_code
FROM billing_code_list,
     unnest(list_filter(list_transform(string_split(
         regexp_replace(regexp_replace(taxonomy_list, '^\\{', ''), '\\}$', ''), ','), lambda x: trim(x)),
         lambda x: x <> '')) AS t(taxonomy_code)
WHERE billing_code IS NOT NULL AND billing_code <> ''
"""

SPECIALTY_MATCHED_RATES_DISTINCT_SQL = FLATTEN_SQL + """,
pairs AS (""" + BILLING_CODE_TAXONOMY_PAIRS_SQL + """),
rates AS (
  SELECT row_number() OVER () AS rid, doc_id, billing_code, npi,
         CASE WHEN regexp_full_match(replace(tin, '-', ''), '[0-9]+')
              THEN TRY_CAST(replace(tin, '-', '') AS BIGINT) END AS tin,
         billing_class, negotiated_rate, negotiated_type
  FROM flat WHERE billing_code IS NOT NULL AND billing_code <> ''),
providers AS (
  SELECT DISTINCT npi, tin,
         list_filter([prv_taxonomy_1_code, prv_taxonomy_2_code, prv_taxonomy_3_code],
                     lambda x: x IS NOT NULL AND x <> '') AS provider_taxonomy
  FROM provider_directory WHERE npi IS NOT NULL AND tin IS NOT NULL)
SELECT doc_id, billing_code, npi, tin, billing_class, negotiated_rate, negotiated_type, provider_taxonomy
FROM (
  SELECT DISTINCT r.rid, r.doc_id, r.billing_code, r.npi, r.tin, r.billing_class, r.negotiated_rate,
         r.negotiated_type, p.provider_taxonomy
  FROM rates r JOIN pairs c ON c.billing_code = r.billing_code
  JOIN providers p ON p.npi = r.npi AND p.tin = r.tin
  WHERE list_contains(p.provider_taxonomy, c.taxonomy_code))
"""
