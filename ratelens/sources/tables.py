"""Parquet tables of a data folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``.

    Nothing is selected here: each job projects the columns it needs, and
    Catalyst narrows the Parquet ``ReadSchema`` to those, nested fields included.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet dataset such as a staged job output."""
    return spark.read.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``; None if there is none, or no file in it yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_csv_text(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Scan a CSV file with a header, every column as text (no inference pass)."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def register_views(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Expose tables as temporary views for SQL users."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
