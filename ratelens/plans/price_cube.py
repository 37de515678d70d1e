"""Current prices summarised at every level of plan, billing code, billing
class and state, for dashboards that drill down and up."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators.stats import join_null_safe, median_of_counts
from ratelens.plans.plan_comparison import PRICE_COMPARISON_SQL, compared_prices_df
from ratelens.sources.tables import read_table

DIMENSIONS = ["plan_id", "billing_code", "billing_class", "prv_state"]
#: Every choice of dimensions, from all to none.
LEVELS = [list(chosen) for size in range(len(DIMENSIONS), -1, -1) for chosen in combinations(DIMENSIONS, size)]


def price_cube_df(prices: DataFrame) -> DataFrame:
    """One row per level and combination of values in it, from rows with the
    four dimensions, ``npi`` and ``low_rate``. ``level`` names the dimensions
    that the row tells apart; a null in one of these is a value of its own.

    Prices are first summed up at the finest level, per provider and per rate,
    so that what is repeated for each level is as small as it can be.
    """
    rate, level = F.col("low_rate"), F.grouping_id().alias("_level")
    per_provider = prices.groupBy(*DIMENSIONS, "npi").agg(
        F.count(rate).alias("n"), F.min(rate).alias("least"), F.max(rate).alias("most"), F.sum(rate).alias("total"))
    summary = per_provider.cube(*DIMENSIONS).agg(
        level, F.sum("n").alias("prices"), F.count_distinct("npi").alias("providers"), F.min("least").alias("min_rate"),
        F.max("most").alias("max_rate"), (F.sum("total") / F.sum("n")).alias("avg_rate"))
    # The rate comes first and is in every level, so level numbers are those of the cube above.
    per_rate = (prices.groupBy(*DIMENSIONS, "low_rate").agg(F.count(rate).alias("n"))
                .groupingSets([["low_rate", *chosen] for chosen in LEVELS], "low_rate", *DIMENSIONS)
                .agg(level, F.sum("n").alias("_c")))
    keys = ["_level", *DIMENSIONS]
    medians = median_of_counts(per_rate.select(*keys, "low_rate", "_c"), keys, "low_rate", "median_rate")
    names = [F.when(F.col("_level").bitwiseAND(F.lit(1 << place)) == 0, name) for place, name in zip((3, 2, 1, 0), DIMENSIONS)]
    return join_null_safe(summary, medians, keys).select(
        F.concat_ws(",", *names).alias("level"), *DIMENSIONS, "prices", "providers", "min_rate", "max_rate", "avg_rate", "median_rate")


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of the folder's current prices at all 16 levels."""
    return price_cube_df(compared_prices_df(*[read_table(spark, data_dir, name) for name in (
        "rate_items", "rate_files", "provider_directory", "billing_code_list")]))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

PRICE_CUBE_SQL = "WITH prices AS (" + PRICE_COMPARISON_SQL + """)
SELECT concat_ws(',', CASE WHEN grouping(plan_id) = 0 THEN 'plan_id' END,
                 CASE WHEN grouping(billing_code) = 0 THEN 'billing_code' END,
                 CASE WHEN grouping(billing_class) = 0 THEN 'billing_class' END,
                 CASE WHEN grouping(prv_state) = 0 THEN 'prv_state' END) AS level,
       plan_id, billing_code, billing_class, prv_state, count(*) AS prices, count(DISTINCT npi) AS providers,
       min(low_rate) AS min_rate, max(low_rate) AS max_rate, avg(low_rate) AS avg_rate, median(low_rate) AS median_rate
FROM prices GROUP BY CUBE (plan_id, billing_code, billing_class, prv_state) HAVING count(*) > 0
"""
