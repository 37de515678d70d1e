"""Exact order statistics and null-safe joins for grouped data.

Values are first reduced to distinct (group, value, count) rows with a
map-side partial aggregate, so duplicates never travel. Positions of the
distinct values within their group are then computed without ordering a
whole group in one task: a mergeable quantile sketch gives each group
``buckets`` value ranges, exact per-bucket counts give every bucket its
offset, and each task orders only one bucket of one group. A group holding a
third of all rows is thus split ``buckets`` ways, and the results stay exact
(the sketch only decides where the cuts fall).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as equal to null (a null billing class is
    a group of its own). Output keeps the left side's key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_counts(df: DataFrame, keys: list[str], value: str, count: str = "_c") -> DataFrame:
    """(keys, value, count) of the non-null values, partially aggregated."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias(count)))


DEFAULT_BUCKETS = 64


def _bucket_bounds(counts: DataFrame, keys: list[str], value: str, buckets: int) -> DataFrame:
    """``_bounds`` per group: rising values that cut it into ``buckets`` of about as many distinct values."""
    cuts = [i / buckets for i in range(1, buckets)]
    return counts.groupBy(*keys).agg(F.percentile_approx(value, cuts, buckets * 10).alias("_bounds"))


def value_positions(counts: DataFrame, keys: list[str], value: str, count: str = "_c",
                    buckets: int = DEFAULT_BUCKETS, staged: bool = False) -> DataFrame:
    """Add ``_lo``, ``_hi`` (1-based positions that the value's ``count``
    copies occupy in ascending order within the group) and ``_n`` (the group's
    total) to (keys, value, count) rows of non-null values. The counts are
    staged once in the work folder (unless ``staged``) because three branches
    read them."""
    if not staged:
        counts = stage(counts, new_work_dir(counts.sparkSession, "value_counts"))
    bucketed = join_null_safe(counts, _bucket_bounds(counts, keys, value, buckets), keys).select(
        *keys, value, count, F.size(F.filter("_bounds", lambda b: b < F.col(value))).alias("_bucket"))
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(F.sum(count).alias("_bucket_n"))
    w = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = per_bucket.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bucket_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_bucket_n").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_n"))
    placed = join_null_safe(bucketed, offsets, [*keys, "_bucket"])
    within = Window.partitionBy(*keys, "_bucket").orderBy(F.col(value).asc())
    hi = F.col("_offset") + F.sum(count).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.select(*keys, value, count, hi.alias("_hi"), "_n").withColumn(
        "_lo", F.col("_hi") - F.col(count) + 1)


def median_of_counts(counts: DataFrame, keys: list[str], value: str, name: str = "median",
                     count: str = "_c", total: str | None = None,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact median per group from (keys, value, count) rows: the middle
    value, or the mean of the two middle values for an even total. With
    ``total``, the group's number of values is returned too.

    Only values in the group's middle bucket (two, if the middle values lie
    apart) are ordered; the others are just counted. Tables with a row per
    group are staged, so that Spark knows their size when it plans the joins
    and need not shuffle the counts where they are small."""
    spark = counts.sparkSession
    counts = stage(counts, new_work_dir(spark, "value_counts"))
    bounds = stage(_bucket_bounds(counts, keys, value, buckets), new_work_dir(spark, "value_bounds"))
    bucket = F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    per_bucket = (join_null_safe(counts, bounds, keys).groupBy(*keys, bucket.alias("_bucket"))
                  .agg(F.sum(count).alias("_bucket_n"), F.min(value).alias("_least"), F.max(value).alias("_most")))
    w = Window.partitionBy(*keys).orderBy("_bucket")
    first, second = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = stage(per_bucket.select(
        *keys, "_bucket_n", "_least", "_most", F.sum("_bucket_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_bucket_n").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"))
        .where((F.col("_upto") >= first) & (F.col("_upto") - F.col("_bucket_n") < second))
        .groupBy(*keys).agg(F.min("_least").alias("_least"), F.max("_most").alias("_most"), F.max("_n").alias("_n"),
                            F.min(F.col("_upto") - F.col("_bucket_n")).alias("_offset")),
        new_work_dir(spark, "middle_values"))
    hi = F.col("_offset") + F.sum(count).over(
        Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (join_null_safe(counts, middle, keys).where(F.col(value).between(F.col("_least"), F.col("_most")))
              .withColumn("_hi", hi))

    def at(position):
        return F.max(F.when((position <= F.col("_hi")) & (position > F.col("_hi") - F.col(count)), F.col(value)))

    extra = [F.max("_n").cast("bigint").alias(total)] if total else []
    return placed.groupBy(*keys).agg(((at(first) + at(second)) / 2).cast("double").alias(name), *extra)


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """One row per group of ``keys`` (nulls are a group): the middle non-null
    value, or the mean of the two middle values for an even count."""
    return median_of_counts(value_counts(df, keys, value), keys, value, name)
