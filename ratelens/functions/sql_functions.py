"""The report scores as SQL functions, for users who write Spark SQL.

``register_sql_functions`` creates temporary SQL functions whose bodies are
plain SQL expressions, so Catalyst inlines them like any other expression
(no Python runs per row). They compute what the Column functions in
``ratelens.functions.scores`` compute.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameters, return type, SQL body)
SQL_FUNCTIONS = {
    "seniority": (
        "enrollment_date DATE, as_of DATE", "INT",
        "CAST(((year(as_of) * 10000 + month(as_of) * 100 + day(as_of))"
        " - (year(enrollment_date) * 10000 + month(enrollment_date) * 100 + day(enrollment_date)))"
        " DIV 10000 AS INT)"),
    "impact_score": (
        "rating DECIMAL(3,1), air_date DATE, as_of DATE", "DECIMAL(12,2)",
        "CAST(round(coalesce(rating, 0) * 5 + CAST((year(as_of) * 12 + month(as_of))"
        " - (year(air_date) * 12 + month(air_date)) AS DECIMAL(10,0)) / 12, 2) AS DECIMAL(12,2))"),
    "longevity_score": (
        "rating DECIMAL(3,1), season INT", "DECIMAL(12,2)",
        "CAST(coalesce(rating, 0) * 3 + season * 2 AS DECIMAL(12,2))"),
    "consistency_score": (
        "rating DECIMAL(3,1), mean DECIMAL(20,10)", "DECIMAL(12,2)",
        "CAST(round(abs(coalesce(rating, 0) - coalesce(mean, 0)) * 10, 2) AS DECIMAL(12,2))"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
