"""Provider organisations: NPIs linked through shared TINs.

The graph's edges are the (npi, tin) pairs of the provider directory and of
the flattened price documents (TINs without '-', digits only). A connected
component is an organisation, identified by its smallest NPI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import digits_to_long, strip_hyphens
from ratelens.operators.components import bipartite_components
from ratelens.operators.flatten import priced_npis
from ratelens.plans.rates import readable_items
from ratelens.sources.tables import read_table


def provider_edges_df(raw_directory: DataFrame, flat: DataFrame) -> DataFrame:
    """Distinct (npi, tin) links from the directory and the price rows."""
    listed = raw_directory.where(F.col("npi").isNotNull() & F.col("tin").isNotNull()).select("npi", "tin")
    priced = (flat.where(F.col("npi").isNotNull())
              .select("npi", digits_to_long(strip_hyphens("tin")).alias("tin"))
              .where(F.col("tin").isNotNull()))
    return listed.unionByName(priced).distinct()


def priced_provider_pairs_df(items: DataFrame) -> DataFrame:
    """The (npi, tin) pairs of the flattened price rows, without the NPI x
    price fan-out."""
    return (priced_npis(items, []).select("npi", digits_to_long(strip_hyphens("tin")).alias("tin"))
            .where(F.col("npi").isNotNull() & F.col("tin").isNotNull()))


def provider_entity_components_df(edges: DataFrame) -> DataFrame:
    """Per NPI: its component (smallest NPI) and the component's NPI and TIN counts."""
    npi_labels, tin_labels = bipartite_components(edges, "npi", "tin")
    sizes = (npi_labels.groupBy("label").agg(F.count(F.lit(1)).alias("npis"))
             .join(tin_labels.groupBy("label").agg(F.count(F.lit(1)).alias("tins")), "label", "left"))
    return (npi_labels.join(sizes, "label")
            .select("npi", F.col("label").alias("component_id"), "npis",
                    F.coalesce("tins", F.lit(0)).cast("bigint").alias("tins")))


def entity_sizes_df(components: DataFrame) -> DataFrame:
    """How many organisations there are of each size in NPIs and TINs. An
    organisation is counted at its smallest NPI, which names it."""
    return (components.where(F.col("npi") == F.col("component_id")).groupBy("npis", "tins")
            .agg(F.count(F.lit(1)).alias("components")))


def provider_entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations of NPIs linked through shared TINs."""
    directory = read_table(spark, data_dir, "provider_directory")
    listed = directory.where(F.col("npi").isNotNull() & F.col("tin").isNotNull()).select("npi", "tin")
    items = readable_items(read_table(spark, data_dir, "rate_items"), read_table(spark, data_dir, "rate_files"))
    edges = listed.unionByName(priced_provider_pairs_df(items)).distinct()
    return provider_entity_components_df(edges)


def provider_entity_components_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of organisation sizes: a wrong TIN that merges unrelated
    organisations shows as an unusually large one."""
    return entity_sizes_df(provider_entity_components(spark, data_dir))
