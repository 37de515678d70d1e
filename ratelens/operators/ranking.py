"""Ranking, running totals, top-k and sequential ids.

Two ways to rank within a group:

* ``rank_within`` -- a window over the group's rows. One task sorts a whole
  group, which is right when groups are bounded (teachers of a school).
* ``rank_by_value`` -- for groups that may be very large (a genre, a
  school). Rows are first reduced to (group, value, count) with a map-side
  partial aggregate; the distinct values are then placed in bucketed order
  (``value_positions``), so even a group holding a third of all rows is
  ranked by many tasks, and the rank is joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.stats import join_null_safe, value_positions
from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage


def _order(col: str, descending: bool, nulls_first: bool) -> Column:
    c = F.col(col)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str,
                dense: bool = False) -> DataFrame:
    """Add ``name``: rank (with gaps) or dense rank within ``keys`` by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, (F.dense_rank() if dense else F.rank()).over(w))


def rank_by_value(df: DataFrame, keys: list[str], value: str, name: str, descending: bool = True,
                  nulls_first: bool = True, dense: bool = False, small_domain: bool = False) -> DataFrame:
    """Add ``name``: the rank of ``value`` within ``keys``, computed on distinct
    values. Equal values share a rank; with ``dense`` there are no gaps.
    Null keys form one group and null values rank as ``nulls_first`` says.

    The distinct values are placed with ``value_positions``, so a group with
    many distinct values is ordered in buckets by many tasks, never whole in
    one task. With ``small_domain`` (values from a small fixed set, such as
    grades 1-12 or one-decimal ratings) a group has few distinct values
    whatever its size, and one window over them suffices.
    """
    if small_domain:
        return _rank_small_domain(df, keys, value, name, descending, nulls_first, dense)
    counts = stage(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")),
                   new_work_dir(df.sparkSession, "rank_counts"))
    weight = F.lit(1).cast("bigint") if dense else F.col("_c")
    placed = value_positions(counts.where(F.col(value).isNotNull()).select(*keys, value, weight.alias("_w")),
                             keys, value, count="_w", staged=True)
    nulls = counts.where(F.col(value).isNull()).select(*keys, weight.alias("_nulls"))
    placed = join_null_safe(placed, nulls, keys, "left")
    before = (F.col("_n") - F.col("_hi")) if descending else (F.col("_lo") - 1)
    shift = F.coalesce(F.col("_nulls"), F.lit(0)) if nulls_first else F.lit(0)
    ranked_values = placed.select(*keys, value, (before + shift + 1).cast("int").alias(name))
    totals = placed.groupBy(*keys).agg(F.max("_n").alias("_n"))
    null_rank = F.lit(1) if nulls_first else F.coalesce(F.col("_n"), F.lit(0)) + 1
    ranked_nulls = join_null_safe(nulls, totals, keys, "left").select(
        *keys, F.lit(None).cast(df.schema[value].dataType).alias(value), null_rank.cast("int").alias(name))
    ranked = ranked_values.unionByName(ranked_nulls)
    # Fresh names on the ranked side keep the self-join unambiguous; the
    # null-safe equality ranks null keys and null values as groups too.
    match = [f"_match{i}" for i in range(len(keys) + 1)]
    ranked = ranked.select(*[F.col(c).alias(m) for c, m in zip([*keys, value], match)], name)
    cond = [F.col(c).eqNullSafe(F.col(m)) for c, m in zip([*keys, value], match)]
    return df.join(ranked, cond, "inner").drop(*match)


def _rank_small_domain(df: DataFrame, keys: list[str], value: str, name: str, descending: bool,
                       nulls_first: bool, dense: bool) -> DataFrame:
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(_order(value, descending, nulls_first))
    if dense:
        rank = F.row_number().over(w)
    else:
        rank = F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1
    match = [f"_match{i}" for i in range(len(keys) + 1)]
    ranked = counts.select(*[F.col(c).alias(m) for c, m in zip([*keys, value], match)],
                           rank.cast("int").alias(name))
    cond = [F.col(c).eqNullSafe(F.col(m)) for c, m in zip([*keys, value], match)]
    return df.join(ranked, cond, "inner").drop(*match)


def running_sum(df: DataFrame, keys: list[str], order: list[Column], col: str, name: str) -> DataFrame:
    """Add ``name``: the sum of non-null ``col`` over this row and all rows
    before it within ``keys`` in ``order`` (null while none is non-null).
    ``order`` should be total, so ties cannot make the total ambiguous."""
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(col).over(w))


def bucketed_running_sum(df: DataFrame, keys: list[str], order_day: str, tie_break: str, col: str,
                         name: str, buckets: int = 64) -> DataFrame:
    """Add ``name``: the running sum of non-null ``col`` within ``keys`` in
    order of the date ``order_day`` (nulls last), then ``tie_break`` (null
    while no value is non-null).

    Each group is cut into date ranges by a mergeable quantile sketch; a
    window runs within each (group, range) only, and the exact sums of the
    earlier ranges are added, so a very large group is summed by many tasks.
    Rows of one date always share a range.
    """
    day = F.coalesce(F.datediff(F.col(order_day), F.lit("1970-01-01")), F.lit(2 ** 31 - 1))
    dated = df.withColumn("_day", day)
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = dated.groupBy(*keys).agg(F.percentile_approx("_day", cuts, buckets * 10).alias("_bounds"))
    bucketed = join_null_safe(dated, bounds, keys).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_day")))).drop("_bounds")
    sums = bucketed.groupBy(*keys, "_bucket").agg(F.sum(col).alias("_bucket_sum"))
    before = F.sum("_bucket_sum").over(Window.partitionBy(*keys).orderBy("_bucket")
                                       .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select(*keys, "_bucket", before.alias("_offset"))
    placed = join_null_safe(bucketed, offsets, [*keys, "_bucket"])
    within = F.sum(col).over(Window.partitionBy(*keys, "_bucket")
                             .orderBy(F.col(order_day).asc_nulls_last(), F.col(tie_break))
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = placed.withColumn("_within", within)
    total = F.when(F.col("_offset").isNull() & F.col("_within").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0)))
    return placed.withColumn(name, total).drop("_day", "_bucket", "_offset", "_within")


def group_total(df: DataFrame, keys: list[str], col: str, name: str) -> DataFrame:
    """Add ``name``: the sum of non-null ``col`` of the row's whole group. The
    sum is a partial aggregate joined back on the keys (null keys included),
    so no task has to hold a whole group."""
    totals = df.groupBy(*keys).agg(F.sum(col).alias(name))
    match = [f"_match{i}" for i in range(len(keys))]
    totals = totals.select(*[F.col(k).alias(m) for k, m in zip(keys, match)], name)
    cond = [F.col(k).eqNullSafe(F.col(m)) for k, m in zip(keys, match)]
    return df.join(totals, cond, "inner").drop(*match)


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranking ``k`` or better within ``keys`` (ties can give more than k).
    Spark plans the rank filter as a window group limit, applied before the
    shuffle as well, so a hot group ships at most its top rows."""
    return rank_within(df, keys, order, name).where(F.col(name) <= k)


def assign_ids(df: DataFrame, order: str | list[str], name: str = "new_id") -> DataFrame:
    """Number rows 1..n by the ``order`` columns ascending (nulls first; unique
    together), without a single global window.

    Rows are range-partitioned, sorted and staged once with their partition and
    their place in it. Each partition's offset is the total size of those
    before it, from a table with one row per partition (broadcast, bounded by
    the partition count). Sizes and rows come from the same staged files: cut
    points of a second range shuffle could differ.
    """
    order = [order] if isinstance(order, str) else order
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    located = stage(ranged.select(
        *df.columns, F.shiftright("_mid", 33).alias("_part"),
        (F.col("_mid").bitwiseAND((1 << 33) - 1) + 1).alias("_local")), new_work_dir(df.sparkSession, "numbered_rows"))
    sizes = located.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (located.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
