"""Connected components of a bipartite graph, as iterated DataFrame joins.

Nodes of the left kind (e.g. NPIs) start labelled with their own id. Each
round has two steps:

* hook: every right node (e.g. a TIN) takes the least label of its left
  neighbours, and every left node the least label among its right neighbours
  and itself;
* shortcut: every left node whose label is another left node takes that
  node's label when smaller (pointer jumping), so label chains halve. In the
  next round the node named by the old label learns of the smaller one too.

Labels stop changing after a number of rounds that grows with the logarithm
of the component diameter, and every node ends with the least left id of its
component. A round is a few joins and partially aggregated group-bys; the
labels are staged as Parquet in the work folder every round, which keeps the
lineage (and the cost of recomputing after a lost executor) constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label both node kinds with the least ``left`` id of their component.

    ``edges`` holds (left, right) pairs without nulls. Returns (left labels:
    left, label) and (right labels: right, label). Runs until no label
    changes. Intermediate labels go to a fresh folder of the work area.
    """
    work = new_work_dir(edges.sparkSession, "components")
    edges = stage(edges.select(left, right).distinct(), f"{work}/edges")
    labels = edges.select(left).distinct().withColumn("label", F.col(left))
    told = labels.limit(0)
    rounds = 0
    while True:
        rounds += 1
        right_labels = edges.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
        proposed = (edges.join(right_labels, right).select(left, "label").unionByName(told)
                    .groupBy(left).agg(F.min("label").alias("_proposed")))
        hooked = labels.join(proposed, left, "left").select(
            left, F.least("label", F.coalesce("_proposed", "label")).alias("label"), F.col("label").alias("_prev"))
        roots = hooked.select(F.col(left).alias("_root"), F.col("label").alias("_root_label"))
        jumped = stage(hooked.join(roots, F.col("label") == F.col("_root"))
                       .select(left, F.least("label", "_root_label").alias("label"), "_prev"),
                       f"{work}/labels_{rounds}")
        changed = jumped.where(F.col("label") != F.col("_prev")).limit(1).count()
        labels = jumped.drop("_prev")
        told = jumped.where(F.col("label") < F.col("_prev")).select(F.col("_prev").alias(left), "label")
        if not changed:
            break
    right_labels = edges.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
    return labels, right_labels
