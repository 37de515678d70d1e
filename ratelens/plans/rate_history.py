"""The full price history: what any provider and service cost under a plan on
any day.

A plan's documents replace each other as a whole, so a price holds from its
document's date until the date of the plan's next one. Documents in a row that
give an identity the same price make one interval.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.text import is_blank
from ratelens.plans.rate_analytics import has_flat_rows
from ratelens.plans.rate_versions import IDENTITY, dated_documents_df, dated_rate_rows_df, identity_hash
from ratelens.plans.rate_versions import DATED_ROWS_SQL
from ratelens.session import new_work_dir, work_root
from ratelens.sources.sinks import stage, write_parquet
from ratelens.sources.tables import read_table


def rate_history_df(rows: DataFrame, files: DataFrame, priced: DataFrame | None = None) -> DataFrame:
    """One row per identity and longest run of days with one price:
    ``valid_from``, ``valid_to`` (the first day after it; null if it still
    holds) and ``negotiated_rate``, from dated rate rows.

    Rows that ``dated_rate_rows_df`` has dealt out are not shuffled again.
    ``priced`` has the doc_id of every document in ``rows``, where there is a
    cheaper way to find them than to form the rows once more.
    """
    rate = F.when(~F.isnan("negotiated_rate"), F.col("negotiated_rate"))
    prices = rows.groupBy(identity_hash(), *IDENTITY, "doc_id").agg(F.min(rate).alias("rate"))
    # Of a plan's documents with prices, the largest id of each date is in force until the next date.
    in_order = Window.partitionBy("plan_id").orderBy("last_updated")
    in_force = (dated_documents_df(files).join((rows if priced is None else priced).select("doc_id").distinct(), "doc_id")
                .groupBy("plan_id", "last_updated").agg(F.max("doc_id").alias("doc_id"))
                .select("doc_id", F.col("last_updated").alias("_from"), F.lead("last_updated").over(in_order).alias("_to"),
                        F.row_number().over(in_order).alias("_no")))
    # Staged, so that its true size decides how the prices are joined with it.
    in_force = stage(in_force, new_work_dir(rows.sparkSession, "documents_in_force"))
    own = Window.partitionBy("_h", *IDENTITY).orderBy("_no")
    goes_on = (F.lag("_no").over(own) == F.col("_no") - 1) & (F.lag("rate").over(own) == F.col("rate"))
    runs = (prices.where(F.col("rate").isNotNull()).join(in_force, "doc_id")
            .withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("_run", F.sum("_starts").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return runs.groupBy("_h", *IDENTITY, "_run").agg(
        F.min("_from").alias("valid_from"), F.max_by("_to", "_no").alias("valid_to"), F.first("rate").alias("negotiated_rate")
    ).select(*IDENTITY, "valid_from", "valid_to", "negotiated_rate")


def look_up_rates(history: DataFrame, asked: DataFrame, day: str = "day") -> DataFrame:
    """``asked`` (the identity's columns, a date column ``day``, and any others)
    with ``negotiated_rate``, the price on that day, or null if there is none.
    Nulls in an identity match nulls."""
    theirs = history.select(identity_hash(), *[F.col(c).alias(f"_{c}") for c in IDENTITY],
                            F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), "negotiated_rate")
    match = F.col("_asked") == F.col("_h")
    for column in IDENTITY:
        match = match & F.col(column).eqNullSafe(F.col(f"_{column}"))
    match = match & (F.col(day) >= F.col("_from")) & (F.col("_to").isNull() | (F.col(day) < F.col("_to")))
    kept = [c for c in asked.columns if c != "negotiated_rate"]
    return (asked.select(*kept, identity_hash().alias("_asked")).join(theirs, match, "left").select(*kept, "negotiated_rate"))


def rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price history of a folder's documents as a table (one per data
    folder, ``rate_history`` in the work folder) and return it."""
    files = read_table(spark, data_dir, "rate_files")
    path = f"{work_root(spark)}/rate_history/{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"
    items = read_table(spark, data_dir, "rate_items")
    priced = items.where(~is_blank("billing_code") & has_flat_rows())
    write_parquet(rate_history_df(dated_rate_rows_df(items, files), files, priced), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

RATE_AS_OF_SQL = DATED_ROWS_SQL + """,
prices AS (SELECT plan_id, billing_code, npi, tin, billing_class, negotiated_type, billing_code_modifier, doc_id,
                  min(negotiated_rate) FILTER (NOT isnan(negotiated_rate)) AS rate FROM dated GROUP BY ALL),
force AS (SELECT max(doc_id) AS doc_id, plan_id, d, lead(d) OVER w AS until, row_number() OVER w AS no
          FROM docs WHERE d IS NOT NULL AND doc_id IN (SELECT doc_id FROM dated) GROUP BY plan_id, d
          WINDOW w AS (PARTITION BY plan_id ORDER BY d)),
steps AS (SELECT p.*, d, until, no, no - row_number() OVER (
            PARTITION BY p.plan_id, billing_code, npi, tin, billing_class, negotiated_type, billing_code_modifier, rate
            ORDER BY no) AS island
          FROM prices p JOIN force USING (doc_id) WHERE rate IS NOT NULL)
SELECT plan_id, billing_code, npi, tin, billing_class, negotiated_type, billing_code_modifier, min(d) AS valid_from,
       CASE WHEN count(until) = count(*) THEN max(until) END AS valid_to, rate AS negotiated_rate
FROM steps GROUP BY plan_id, billing_code, npi, tin, billing_class, negotiated_type, billing_code_modifier, rate, island
"""
