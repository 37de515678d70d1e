"""How each insurer's provider network grows and turns over by month.

The providers of a document are kept as a small theta sketch: a stored set that
merges and intersects with others. A new document adds only its own sketch, and
every report is made from the stored ones, so prices are read once. Sketches
hold up to 2^14 providers exactly; beyond that their standard error is 0.8 %.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.operators.flatten import priced_npis
from ratelens.plans.rate_versions import document_date
from ratelens.plans.rates import FLATTEN_SQL, readable_documents
from ratelens.session import work_root
from ratelens.sources.tables import read_if_written, read_table

#: Logarithm of the number of entries in a sketch.
SKETCH_SIZE = 14


def network_summaries_df(items: DataFrame, files: DataFrame) -> DataFrame:
    """One row per readable document with a readable date: doc_id,
    reporting_entity_name, month (its first day) and ``providers``, the sketch
    of its priced NPIs (null if it has none)."""
    documents = (readable_documents(files)
                 .select("doc_id", "reporting_entity_name", F.trunc(document_date(F.col("last_updated_on")), "month").alias("month"))
                 .where(F.col("month").isNotNull()))
    priced = priced_npis(items.join(documents, "doc_id", "left_semi"), ["doc_id"]).where(F.col("npi").isNotNull())
    sketches = priced.groupBy("doc_id").agg(F.theta_sketch_agg("npi", SKETCH_SIZE).alias("providers"))
    return documents.join(sketches, "doc_id", "left")


def add_network_summaries(spark: SparkSession, path: str, items: DataFrame, files: DataFrame) -> DataFrame:
    """Add the summaries of documents that ``path`` lacks and return all. Only
    the items of these documents are read into sketches."""
    stored = read_if_written(spark, path)
    if stored is not None:
        files = files.join(stored.select("doc_id"), "doc_id", "left_anti")
    network_summaries_df(items, files).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def network_growth_df(summaries: DataFrame) -> DataFrame:
    """Per insurer (null is one of its own) and month with documents: their
    number, the providers of the month, those of all months so far, and those
    kept from the insurer's previous month with documents."""
    months = summaries.groupBy("reporting_entity_name", "month").agg(
        F.count(F.lit(1)).alias("documents"), F.theta_union_agg("providers", SKETCH_SIZE).alias("_now"))
    in_order = Window.partitionBy("reporting_entity_name").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    compared = months.withColumn("_all", F.theta_union_agg("_now", SKETCH_SIZE).over(so_far)).withColumn("_before", F.lag("_now").over(in_order))

    def size(sketch) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return compared.select("reporting_entity_name", "month", "documents", size("_now").alias("providers"),
                           size("_all").alias("providers_to_date"), size(F.theta_intersection("_now", "_before")).alias("kept"))


def network_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks by insurer and month. The summaries stay in the work folder
    (``network_summaries``, one table per data folder) for the next run."""
    path = f"{work_root(spark)}/network_summaries/{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"
    return network_growth_df(add_network_summaries(
        spark, path, read_table(spark, data_dir, "rate_items"), read_table(spark, data_dir, "rate_files")))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Exact numbers, which sketches reach while no set holds more than 2^14 providers.

NETWORK_GROWTH_SQL = FLATTEN_SQL + """,
docs AS (SELECT doc_id, reporting_entity_name AS entity,
                CAST(date_trunc('month', coalesce(try_strptime(last_updated_on, '%Y-%m-%d'),
                                                  try_strptime(last_updated_on, '%m/%d/%Y'))) AS DATE) AS month
         FROM rate_files WHERE ends_with(file_name, '.json.gz')),
months AS (SELECT entity, month, count(*) AS documents, lag(month) OVER (PARTITION BY entity ORDER BY month) AS prior
           FROM docs WHERE month IS NOT NULL GROUP BY entity, month),
held AS (SELECT DISTINCT entity, month, npi FROM flat JOIN docs USING (doc_id) WHERE npi IS NOT NULL)
SELECT entity AS reporting_entity_name, month, documents,
       (SELECT count(*) FROM held h WHERE h.entity IS NOT DISTINCT FROM m.entity AND h.month = m.month) AS providers,
       (SELECT count(DISTINCT npi) FROM held h WHERE h.entity IS NOT DISTINCT FROM m.entity AND h.month <= m.month) AS providers_to_date,
       (SELECT count(*) FROM held h JOIN held b ON b.npi = h.npi AND b.entity IS NOT DISTINCT FROM h.entity
        WHERE h.entity IS NOT DISTINCT FROM m.entity AND h.month = m.month AND b.month = m.prior) AS kept
FROM months m
"""
