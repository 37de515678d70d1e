"""Writers: Parquet datasets, CSV reports, JSON lines, catalog tables, JDBC.

Every writer is a distributed write: each task writes its own part file and
Spark's commit protocol makes the output appear only when the job succeeds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (replacing) a Parquet dataset."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header and no index column, quoting only
    fields that need it (a quote inside a field is doubled). Decimals keep
    their scale (30.00 stays 30.00) and texts their leading and trailing blanks. A sorted report is written as part files
    whose name order is the report order, each with its header line."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("quoteAll", False).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row (e.g. one JSON document per line), as gzip files."""
    df.select(column).write.mode("overwrite").text(path, compression="gzip")


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def _point_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Create the catalog table at ``location``, or point it there."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    else:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING parquet LOCATION '{location}'")


def publish_tables(tables: dict[str, DataFrame], location_root: str | None = None) -> None:
    """Publish all ``tables`` (by catalog name, 'namespace.table') or none.

    The rows of every table are first written to new, never reused locations.
    Only when all writes have committed are the catalog entries switched, which
    moves no data. If a switch fails, the entries switched before it go back to
    where they were, and the failure is raised.
    """
    if not tables:
        return
    spark = next(iter(tables.values())).sparkSession
    root = (location_root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    new = {name: f"{root}/_published/{name.replace('.', '/')}/{uuid.uuid4().hex}" for name in tables}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(new[name])
    for namespace in {name.split(".")[0] for name in tables if "." in name}:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    before = {name: _table_location(spark, name) for name in tables}
    switched: list[str] = []
    try:
        for name, df in tables.items():
            switched.append(name)
            _point_table(spark, name, df.schema, new[name])
    except Exception:
        for name in reversed(switched):
            if before[name]:
                _point_table(spark, name, tables[name].schema, before[name])
            else:  # the entry is new; its files stay where they are
                spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        raise


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               replace: bool = True, num_partitions: int | None = None) -> None:
    """Load ``df`` into a relational table over JDBC.

    ``replace=True`` empties the target with TRUNCATE and refills it, keeping
    the target's own table definition (types, geography columns, grants);
    ``replace=False`` appends. ``num_partitions`` caps concurrent connections.
    Credentials come from the caller's ``properties``.
    """
    props = dict(properties)
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    if replace:
        props["truncate"] = "true"
    df.write.jdbc(url, table, mode="overwrite" if replace else "append", properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a relational table or query, split into ``num_partitions`` range
    reads on ``partition_column`` when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a folder of the shared work area)
    and read it back. Computes ``df`` once, cuts its lineage (a lost executor
    re-reads the files instead of recomputing) and gives later joins exact
    file sizes to plan with."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
