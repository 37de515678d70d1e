"""Data-quality jobs for the rate inputs: item validation with quarantine,
duplicate deliveries, provider-key collisions and audits of the provider
directory and the billing-code list.

Every rule is a Column predicate evaluated in one pass; a row's failed rules
are gathered in an array, so quarantined and clean rows come from the same
scan without a join on row identity (items have none: repeats are allowed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import DECIMAL_NUMBER, WHOLE_NUMBER, is_blank, pad_code
from ratelens.operators.audits import failed_rules
from ratelens.plans.rates import KEYED_SQL, READABLE_SUFFIX, key_providers
from ratelens.sources.sinks import write_parquet
from ratelens.sources.tables import read_table


def _groups() -> Column:
    return F.flatten(F.transform(F.coalesce(F.col("negotiated_rates"), F.array()),
                                 lambda r: F.coalesce(r["provider_groups"], F.array())))


def item_rules() -> list[tuple[str, Column]]:
    """Validation rules of a rate item joined to its document's file name
    (``_file_name``, null when the document never arrived)."""
    groups = _groups()
    prices = F.flatten(F.transform(F.coalesce(F.col("negotiated_rates"), F.array()),
                                   lambda r: F.coalesce(r["negotiated_prices"], F.array())))
    codes = F.flatten(F.transform(prices, lambda p: F.coalesce(p["service_code"], F.array())))
    return [
        ("not_json_gz", F.col("_file_name").isNotNull() & ~F.col("_file_name").endswith(READABLE_SUFFIX)),
        ("no_document", F.col("_file_name").isNull()),
        ("blank_code", is_blank("billing_code")),
        ("no_rates", F.col("negotiated_rates").isNull() | (F.size("negotiated_rates") == 0)),
        ("empty_npi", F.exists(groups, lambda g: g["npi"].isNull() | (F.size(g["npi"]) == 0))),
        ("bad_tin", F.exists(groups, lambda g: ~F.coalesce(
            F.regexp_replace(g["tin"]["value"], "-", "").rlike(r"^[0-9]+$"), F.lit(False)))),
        ("bad_service_code", F.exists(codes, lambda s: ~F.coalesce(F.trim(s).rlike(WHOLE_NUMBER),
                                                                   F.lit(False)))),
    ]


def validate_items_df(items: DataFrame, files: DataFrame) -> DataFrame:
    """Items with ``failed_rules``: the names of every rule they fail."""
    names = files.select("doc_id", F.col("file_name").alias("_file_name"))
    return items.join(names, "doc_id", "left").withColumn("failed_rules", failed_rules(item_rules()))


def rate_document_validation_df(items: DataFrame, files: DataFrame) -> DataFrame:
    """One row per item and failed rule: doc_id, item_seq, received_at, rule."""
    return validate_items_df(items, files).select(
        "doc_id", "item_seq", "received_at", F.explode("failed_rules").alias("rule"))


def quarantine_items(items: DataFrame, files: DataFrame, quarantine_path: str) -> DataFrame:
    """Write failing items with their reasons to ``quarantine_path`` and return
    the items that pass every rule (original columns), for the load."""
    checked = validate_items_df(items, files)
    write_parquet(checked.where(F.size("failed_rules") > 0), quarantine_path)
    return checked.where(F.size("failed_rules") == 0).select(*items.columns)


def duplicate_rate_items_df(items: DataFrame) -> DataFrame:
    """(doc_id, item_seq) delivered more than once: copies, distinct contents
    (ignoring received_at) and first and last arrival.

    Contents are compared through two independent hashes (96 bits) of the
    row written as JSON text, which keeps null array elements and their
    positions (Spark's hash of an array skips nulls), so only the hashes, not
    the nested rows, are shuffled.
    """
    content = F.to_json(F.struct(*[c for c in items.columns if c not in ("received_at",)]))
    fingerprint = F.struct(F.xxhash64(content).alias("h1"), F.hash(content).alias("h2"))
    return (items.groupBy("doc_id", "item_seq")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(fingerprint).alias("distinct_contents"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
            .where(F.col("copies") >= 2))


def provider_key_audit_df(keyed: DataFrame) -> DataFrame:
    """One row: distinct provider keys, distinct (npi, tin) pairs (nulls count
    as values) and keys shared by two or more pairs."""
    pairs = keyed.select("provider_group_id", "npi", "tin").distinct()
    per_key = pairs.groupBy("provider_group_id").agg(F.count(F.lit(1)).alias("_pairs"))
    return per_key.agg(
        F.count(F.lit(1)).cast("bigint").alias("key_count"),
        F.coalesce(F.sum("_pairs"), F.lit(0)).cast("bigint").alias("pair_count"),
        F.coalesce(F.sum(F.when(F.col("_pairs") > 1, 1).otherwise(0)), F.lit(0)).cast("bigint")
        .alias("collided_keys"))


def rate_hash_collisions_df(keyed: DataFrame) -> DataFrame:
    """Provider keys naming two or more (npi, tin) pairs, with their row count."""
    per_pair = keyed.groupBy("provider_group_id", "npi", "tin").agg(F.count(F.lit(1)).alias("_rows"))
    return (per_pair.groupBy("provider_group_id")
            .agg(F.count(F.lit(1)).alias("pair_count"), F.sum("_rows").cast("bigint").alias("flat_rows"))
            .where(F.col("pair_count") > 1))


def _not_number(c: Column) -> Column:
    return ~F.coalesce(c.rlike(DECIMAL_NUMBER), F.lit(False))


def provider_directory_audit_df(raw: DataFrame) -> DataFrame:
    """One row per directory row and broken rule: null_tin, bad_type,
    bad_loc, no_taxonomy, duplicate (each copy beyond the first) and
    multi_tin (its NPI listed under two or more TINs)."""
    slots = ["prv_taxonomy_1_code", "prv_taxonomy_2_code", "prv_taxonomy_3_code"]
    rules = [
        ("null_tin", F.col("tin").isNull()),
        ("bad_type", ~F.coalesce(F.col("prv_type_code").isin("P", "F"), F.lit(False))),
        ("bad_loc", F.col("loc").isNull() | _not_number(F.col("loc.lat")) | _not_number(F.col("loc.lon"))),
        ("no_taxonomy", F.size(F.filter(F.array(*[F.col(c) for c in slots]),
                                        lambda x: x.isNotNull() & (x != F.lit("")))) == 0),
    ]
    per_row = raw.select("npi", "tin", F.explode(failed_rules(rules)).alias("rule"))
    copies = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
              .select("npi", "tin", F.explode(F.array_repeat(F.lit("duplicate"), (F.col("_n") - 1).cast("int")))
                      .alias("rule")))
    multi = (raw.where(F.col("tin").isNotNull()).groupBy("npi")
             .agg(F.count_distinct("tin").alias("_tins")).where(F.col("_tins") >= 2).select("npi"))
    multi_rows = raw.join(multi, "npi", "left_semi").select("npi", "tin", F.lit("multi_tin").alias("rule"))
    return per_row.unionByName(copies).unionByName(multi_rows)


def billing_code_audit_df(raw: DataFrame) -> DataFrame:
    """One row per code-list row and rule it fails: blank_code, long_code,
    short_code, bad_list and repeated_code (the code as loaded, padded or cut to 5
    characters, is that of two or more rows; blank codes are never loaded)."""
    code, tax = F.col("billing_code"), F.col("taxonomy_list")
    inner = F.substring(tax, F.lit(2), F.length(tax) - 2)
    well_formed = (tax.startswith("{") & tax.endswith("}") & (F.length(tax) >= 2)
                   & ~F.exists(F.split(inner, ","), lambda p: F.trim(p) == F.lit("")))
    rules = [
        ("blank_code", is_blank(code)),
        ("long_code", F.length(code) > 5),
        ("short_code", F.length(code).between(1, 4)),
        ("bad_list", tax.isNull() | ~F.coalesce(well_formed, F.lit(False))),
    ]
    per_row = raw.select("billing_code", F.explode(failed_rules(rules)).alias("rule"))
    padded = raw.where(~is_blank(code)).withColumn("_padded", pad_code(code))
    repeated = (padded.groupBy("_padded")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_padded"))
    repeated_rows = padded.join(repeated, "_padded", "left_semi").select(
        "billing_code", F.lit("repeated_code").alias("rule"))
    return per_row.unionByName(repeated_rows)


# ---------------------------------------------------------------- jobs over a data folder

def rate_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed validation rules of every delivered rate item."""
    return rate_document_validation_df(read_table(spark, data_dir, "rate_items"),
                                       read_table(spark, data_dir, "rate_files"))


def duplicate_rate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate items delivered more than once."""
    return duplicate_rate_items_df(read_table(spark, data_dir, "rate_items"))


def provider_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct provider keys against distinct NPI/TIN pairs."""
    return provider_key_audit_df(key_providers(spark, data_dir))


def rate_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider keys shared by several NPI/TIN pairs."""
    return rate_hash_collisions_df(key_providers(spark, data_dir))


def provider_directory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory rows breaking the directory's expected shape."""
    return provider_directory_audit_df(read_table(spark, data_dir, "provider_directory"))


def billing_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-list rows the load would drop, cut, mismatch or double."""
    return billing_code_audit_df(read_table(spark, data_dir, "billing_code_list"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

RATE_DOCUMENT_VALIDATION_SQL = """
WITH x AS (
  SELECT i.*, f.file_name AS fname, f.doc_id IS NOT NULL AS has_doc,
         flatten(list_transform(coalesce(i.negotiated_rates, []),
                                lambda r: coalesce(r.provider_groups, []))) AS groups,
         flatten(list_transform(flatten(list_transform(coalesce(i.negotiated_rates, []),
                                                       lambda r: coalesce(r.negotiated_prices, []))),
                                lambda p: coalesce(p.service_code, []))) AS codes
  FROM rate_items i LEFT JOIN rate_files f ON f.doc_id = i.doc_id)
SELECT doc_id, item_seq, received_at, 'not_json_gz' AS rule FROM x WHERE has_doc AND NOT ends_with(fname, '.json.gz')
UNION ALL SELECT doc_id, item_seq, received_at, 'no_document' FROM x WHERE NOT has_doc
UNION ALL SELECT doc_id, item_seq, received_at, 'blank_code' FROM x WHERE billing_code IS NULL OR billing_code = ''
UNION ALL SELECT doc_id, item_seq, received_at, 'no_rates' FROM x
 WHERE negotiated_rates IS NULL OR len(negotiated_rates) = 0
UNION ALL SELECT doc_id, item_seq, received_at, 'empty_npi' FROM x
 WHERE len(list_filter(groups, lambda g: g.npi IS NULL OR len(g.npi) = 0)) > 0
UNION ALL SELECT doc_id, item_seq, received_at, 'bad_tin' FROM x
 WHERE len(list_filter(groups, lambda g: NOT coalesce(regexp_full_match(replace(g.tin.value, '-', ''), '[0-9]+'),
                                                     false))) > 0
UNION ALL SELECT doc_id, item_seq, received_at, 'bad_service_code' FROM x
 WHERE len(list_filter(codes, lambda s: NOT coalesce(regexp_full_match(trim(s), '[+-]?[0-9]+'), false))) > 0
"""

DUPLICATE_RATE_ITEMS_SQL = """
SELECT doc_id, item_seq, count(*) AS copies,
       count(DISTINCT struct_pack(a := billing_code, b := billing_code_type, c := billing_code_type_version,
                                  d := negotiation_arrangement, e := name, f := negotiated_rates))
         AS distinct_contents,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM rate_items GROUP BY doc_id, item_seq HAVING count(*) >= 2
"""

PROVIDER_DIRECTORY_AUDIT_SQL = """
WITH d AS (SELECT *, row_number() OVER (
             PARTITION BY npi, tin, provider_name_prefix_text, provider_first_name, provider_middle_name,
                          provider_last_name, prv_type_code, prv_type_desc, prv_street_1, prv_city, prv_state,
                          prv_zip, prv_phone, prv_fax, prv_taxonomy_1_code, prv_taxonomy_2_code,
                          prv_taxonomy_3_code, prv_specialty_1_desc, prv_specialty_2_desc,
                          prv_specialty_3_desc, loc) AS copy
           FROM provider_directory)
SELECT npi, tin, 'null_tin' AS rule FROM d WHERE tin IS NULL
UNION ALL SELECT npi, tin, 'bad_type' FROM d WHERE prv_type_code IS NULL OR prv_type_code NOT IN ('P', 'F')
UNION ALL SELECT npi, tin, 'bad_loc' FROM d
 WHERE loc IS NULL
    OR NOT coalesce(regexp_full_match(loc.lat, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'), false)
    OR NOT coalesce(regexp_full_match(loc.lon, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'), false)
UNION ALL SELECT npi, tin, 'no_taxonomy' FROM d
 WHERE coalesce(prv_taxonomy_1_code, '') = '' AND coalesce(prv_taxonomy_2_code, '') = ''
   AND coalesce(prv_taxonomy_3_code, '') = ''
UNION ALL SELECT npi, tin, 'duplicate' FROM d WHERE copy > 1
UNION ALL SELECT npi, tin, 'multi_tin' FROM d WHERE npi IN (
  SELECT npi FROM provider_directory WHERE tin IS NOT NULL GROUP BY npi HAVING count(DISTINCT tin) >= 2)
"""

BILLING_CODE_AUDIT_SQL = """
SELECT billing_code, 'blank_code' AS rule FROM billing_code_list WHERE billing_code IS NULL OR billing_code = ''
UNION ALL SELECT billing_code, 'long_code' FROM billing_code_list WHERE length(billing_code) > 5
UNION ALL SELECT billing_code, 'short_code' FROM billing_code_list WHERE length(billing_code) BETWEEN 1 AND 4
UNION ALL SELECT billing_code, 'bad_list' FROM billing_code_list
 WHERE taxonomy_list IS NULL OR NOT (
   starts_with(taxonomy_list, '{') AND ends_with(taxonomy_list, '}') AND length(taxonomy_list) >= 2
   AND len(list_filter(string_split(substr(taxonomy_list, 2, length(taxonomy_list) - 2), ','),
                       lambda p: trim(p) = '')) = 0)
UNION ALL SELECT billing_code, 'repeated_code' FROM billing_code_list
 WHERE billing_code <> '' AND lpad(billing_code, 5, '0') IN (
   SELECT lpad(billing_code, 5, '0') FROM billing_code_list WHERE billing_code <> ''
   GROUP BY 1 HAVING count(*) >= 2)
"""

PROVIDER_KEY_AUDIT_SQL = KEYED_SQL + """,
pairs AS (SELECT DISTINCT provider_group_id, npi, tin FROM keyed),
per_key AS (SELECT provider_group_id, count(*) AS n FROM pairs GROUP BY 1)
SELECT count(*) AS key_count, coalesce(sum(n), 0) AS pair_count,
       coalesce(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END), 0) AS collided_keys
FROM per_key
"""

RATE_HASH_COLLISIONS_SQL = KEYED_SQL + """,
per_pair AS (SELECT provider_group_id, npi, tin, count(*) AS r FROM keyed GROUP BY ALL)
SELECT provider_group_id, count(*) AS pair_count, sum(r) AS flat_rows
FROM per_pair GROUP BY provider_group_id HAVING count(*) > 1
"""
