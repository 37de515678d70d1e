"""ratelens: negotiated-rate price analytics and ranked reports on Apache Spark.

Every job is a DataFrame transformation built from Spark's own functions, so
Catalyst prunes columns, pushes filters to the Parquet scan and plans joins
and aggregations for the cluster it runs on.

Layout:

* ``sources``   -- readers and writers (Parquet tables, JSON lines, CSV, JDBC).
* ``functions`` -- Column expressions: code normalisation, scores, bands, lists.
* ``operators`` -- reusable DataFrame operators: flattening, ranking, audits,
  exact medians, connected components.
* ``plans``     -- the jobs and reports, each as ``name(spark, data_dir)``.
* ``streaming`` -- Structured Streaming ingestion of arriving rate items.
"""

__version__ = "0.1.0"
