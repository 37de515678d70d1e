"""Load deliveries of price documents one after another, each at the cost of
what it brings.

Every load writes a folder of its own and touches no older one:

* ``headers``: documents whose header came with it;
* ``items``: position, time and fingerprint of every item that it brought anew;
* ``waiting``: items whose document has no header yet, for a later load;
* ``rates``: the flat rows of every document that is new or changed;
* ``documents``: the ledger, one row per such document.

A record in ``commits``, one small file written last, makes the folder count.
So a load that fails on the way leaves table and ledger as they were, and can
simply be run again. A document's rows are those of the last load that has it
in its ledger; the rows of all other documents stay where they are.

Loads of one table must not run at the same time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators.copies import one_of_copies, rows_with_keys
from ratelens.operators.flatten import ITEM_COLUMNS, flatten_items
from ratelens.plans.rates import READABLE_SUFFIX
from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage, write_parquet
from ratelens.sources.tables import read_if_written, read_table

ITEM = ["doc_id", "item_seq"]
HEADERS = "doc_id bigint, readable boolean"
ITEMS = "doc_id bigint, item_seq int, received_at timestamp, fingerprint string, changed boolean"
DOCUMENTS = "doc_id bigint, status string, items bigint, flat_rows bigint, load int"
CUT_OFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _completed_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders of the completed loads, one per delivery, in order."""
    commits = read_if_written(spark, f"{path}/commits")
    return [] if commits is None else [r["folder"] for r in commits.orderBy("load").collect()]


def _stored(spark: SparkSession, path: str, name: str, schema) -> DataFrame:
    """What all completed loads have written as ``name``."""
    folders = [f"{path}/loads/{folder}/{name}" for folder in _completed_loads(spark, path)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def document_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per readable document of the table at ``path``: its numbers of
    items and of flat rows, and the load that wrote them."""
    rows = _stored(spark, path, "documents", DOCUMENTS)
    return rows.groupBy("doc_id").agg(F.max_by(F.struct("status", "items", "flat_rows", "load"), "load").alias("d")).select("doc_id", "d.*")


def _rates_by_item(spark: SparkSession, path: str, schema) -> DataFrame:
    rows = _stored(spark, path, "rates", schema)
    return rows.join(document_ledger(spark, path).select("doc_id", "load"), ["doc_id", "load"], "left_semi")


def loaded_rates(spark: SparkSession, path: str) -> DataFrame:
    """The rates table at ``path``, which at least one load has written: the
    flat rows of all readable documents."""
    last = _completed_loads(spark, path)[-1]
    schema = spark.read.parquet(f"{path}/loads/{last}/rates").schema
    return _rates_by_item(spark, path, schema).drop("item_seq", "load")


def load_delivery(spark: SparkSession, path: str, items: DataFrame, files: DataFrame) -> DataFrame:
    """Load a delivery of rate items and document headers into the table at
    ``path`` and return the ledger with what this load did to each document:
    'new' (its header came), 'changed' (items came that changed its content),
    'repeated' (items came, but its content is the same) or 'untouched'.

    An item's content is its newest received row, ``received_at`` aside; nulls
    equal nulls. Rows may come late, repeatedly, or before their document's
    header. Headers whose file name does not end '.json.gz', or is null, name
    documents that are not read.
    """
    number = len(_completed_loads(spark, path)) + 1
    folder = uuid.uuid4().hex
    new = f"{path}/loads/{folder}"

    headers = _stored(spark, path, "headers", HEADERS)
    readable = F.coalesce(F.col("file_name").endswith(READABLE_SUFFIX), F.lit(False))
    arrived = stage(files.groupBy("doc_id").agg(F.max(readable).alias("readable")).join(headers, "doc_id", "left_anti"),
                    f"{new}/headers")

    # The newest row of each item, from the delivery and from items that waited for a header of this delivery.
    waited = _stored(spark, path, "waiting", items.schema).join(arrived, "doc_id", "left_semi")
    rows = items.unionByName(waited)
    copied = stage(rows.groupBy(*ITEM).count().where("count > 1").select(*ITEM), new_work_dir(spark, "copied_items"))
    newest = one_of_copies(rows, copied, lambda item: F.max_by(item, "received_at"))
    # Staged, as are other small tables that meet the items: knowing their size, Spark need not shuffle the items.
    known = stage(headers.unionByName(arrived), new_work_dir(spark, "known_headers"))
    content = F.to_json(F.struct(*[c for c in items.columns if c != "received_at"]), {"ignoreNullFields": "false"})
    newest = stage(newest.withColumn("fingerprint", F.sha2(content, 256)).join(known, "doc_id", "left"),
                   new_work_dir(spark, "delivered_items"))
    write_parquet(newest.where(F.col("readable").isNull()).select(*items.columns), f"{new}/waiting")
    delivered = newest.where("readable")

    # Only positions, times and fingerprints are compared with earlier loads.
    earlier = _stored(spark, path, "items", ITEMS)
    before = (earlier.join(delivered.select("doc_id").distinct(), "doc_id", "left_semi")
              .groupBy(*ITEM).agg(F.max(F.struct("received_at", "fingerprint")).alias("before")))
    seen = stage(delivered.select(*ITEM, "received_at", "fingerprint").join(before, ITEM, "left")
                 .where(F.col("before").isNull() | (F.col("received_at") > F.col("before.received_at")))
                 .select(*ITEM, "received_at", "fingerprint",
                         (~F.col("fingerprint").eqNullSafe(F.col("before.fingerprint"))).alias("changed")), f"{new}/items")
    changed = seen.where("changed").select(*ITEM)

    # A changed document keeps the rows of its other items.
    same = stage(delivered.select(*ITEM).join(changed, ITEM, "left_anti"), new_work_dir(spark, "unchanged_items"))
    flat = (flatten_items(rows_with_keys(delivered, same, "left_anti"), keep=[*ITEM_COLUMNS, "item_seq"])
            .withColumn("load", F.lit(number)))
    kept = (_rates_by_item(spark, path, flat.schema).join(changed.select("doc_id").distinct(), "doc_id", "left_semi")
            .join(changed, ITEM, "left_anti").withColumn("load", F.lit(number)))
    rates = stage(flat.unionByName(kept), f"{new}/rates")

    written = (arrived.where("readable").select("doc_id", F.lit("new").alias("status"))
               .unionByName(changed.select("doc_id", F.lit("changed").alias("status")))
               .groupBy("doc_id").agg(F.max("status").alias("status")))  # 'new' comes after 'changed'
    item_counts = (earlier.unionByName(seen).join(written, "doc_id", "left_semi")
                   .groupBy("doc_id").agg(F.count_distinct("item_seq").alias("items")))
    row_counts = rates.groupBy("doc_id").agg(F.count(F.lit(1)).alias("flat_rows"))
    write_parquet(written.join(item_counts, "doc_id", "left").join(row_counts, "doc_id", "left")
                  .select("doc_id", "status", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("items", "flat_rows")],
                          F.lit(number).alias("load")), f"{new}/documents")
    (spark.createDataFrame([(number, folder)], "load int, folder string").coalesce(1)
     .write.mode("append").parquet(f"{path}/commits"))

    brought = delivered.select("doc_id", F.lit(True).alias("brought")).distinct()
    status = (F.when(F.col("load") == number, F.col("status")).when(F.col("brought"), "repeated").otherwise("untouched"))
    return (document_ledger(spark, path).join(brought, "doc_id", "left")
            .select("doc_id", status.alias("status"), "items", "flat_rows"))


def rate_incremental_load(spark: SparkSession, data_dir: str, cut_off: dt.datetime = CUT_OFF,
                          path: str | None = None) -> DataFrame:
    """Load what a folder's tables had received before ``cut_off``, then the
    rest, and return what the second load did to each document. The table goes
    to ``path``, by default a fresh scratch folder."""
    path = path or new_work_dir(spark, "rate_loads")
    tables = [read_table(spark, data_dir, name) for name in ("rate_items", "rate_files")]
    early = F.col("received_at") < F.lit(cut_off)
    load_delivery(spark, path, *[table.where(early) for table in tables])
    return load_delivery(spark, path, *[table.where(~early) for table in tables])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

RATE_INCREMENTAL_LOAD_SQL = """
WITH content AS (SELECT doc_id, item_seq, received_at, negotiated_rates,
                        row(billing_code, billing_code_type, billing_code_type_version, negotiation_arrangement, name,
                            negotiated_rates) AS body,
                        received_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AS late FROM rate_items),
latest AS (SELECT * FROM content QUALIFY row_number() OVER (PARTITION BY doc_id, item_seq ORDER BY received_at DESC) = 1),
early AS (SELECT * FROM content WHERE NOT late
          QUALIFY row_number() OVER (PARTITION BY doc_id, item_seq ORDER BY received_at DESC) = 1),
came AS (SELECT l.doc_id, count(*) AS items, bool_or(l.late) AS brought,
                bool_or(l.late AND (e.doc_id IS NULL OR l.body IS DISTINCT FROM e.body)) AS changed
         FROM latest l LEFT JOIN early e ON e.doc_id = l.doc_id AND e.item_seq = l.item_seq GROUP BY 1),
flat AS (SELECT doc_id, count(*) AS flat_rows
         FROM latest i, unnest(i.negotiated_rates) AS r(r), unnest(r.r.provider_groups) AS g(g),
              unnest(g.g.npi) AS n(npi), unnest(r.r.negotiated_prices) AS p(p) GROUP BY 1)
SELECT f.doc_id, CASE WHEN f.received_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'new' WHEN changed THEN 'changed'
                      WHEN brought THEN 'repeated' ELSE 'untouched' END AS status,
       coalesce(items, 0) AS items, coalesce(flat_rows, 0) AS flat_rows
FROM rate_files f LEFT JOIN came ON came.doc_id = f.doc_id LEFT JOIN flat ON flat.doc_id = f.doc_id
WHERE ends_with(file_name, '.json.gz')
"""
