"""Session settings and the shared work folder.

The library uses the caller's ``SparkSession``. ``build_session`` is a
convenience with the settings the jobs are tuned for; on a cluster, pass the
same settings to ``spark-submit`` instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from runtime
# sizes (broadcast only when the measured side is small) and splits skewed
# partitions of hot billing codes and providers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "ratelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staged tables and stream state.

    Uses ``spark.checkpoint.dir`` when the cluster names one, otherwise a
    folder inside the session's warehouse directory (shared storage on a
    cluster). Also makes it the SparkContext checkpoint folder when none is
    set, so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_ratelens_work"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder for one run. All such folders of an
    application lie in one, ``work_root``/scratch/<application id>, which may be
    removed once the application has ended; lasting tables lie elsewhere."""
    return f"{work_root(spark)}/scratch/{spark.sparkContext.applicationId}/{purpose}/{uuid.uuid4().hex}"
