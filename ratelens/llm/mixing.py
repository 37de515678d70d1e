"""Mix sources to target weights by capped water-filling.

Each source gets a share of the total in proportion to its weight, but no more
than ``max_epochs`` times its own size. What capped sources leave is shared
among the others, again by weight, until no source is above its cap. With
``level`` the words each unit of weight gets, a source's target is then
``min(cap, level * weight)``.

A source's target is met by whole passes over it and a part of one more: its
documents, in a seeded random order, are taken once more as long as they fit
into the words left, and one that nearly fits the rest ends the pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.operators.ranking import assign_ids
from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage
from ratelens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 17
#: Documents of a source are ordered within so many ranges of their random number.
RANGES = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def water_level(sources: DataFrame) -> float:
    """Words per unit of weight, from a table with ``weight`` and ``size`` per
    source. Each round finds the sources above their cap at the current level
    and shares what they leave; only two sums reach the caller."""
    cap = F.col("size") * MAX_EPOCHS
    total = sources.agg(F.sum("size")).first()[0] or 0
    level = 0.0
    while True:
        capped = cap <= F.col("weight") * level
        held, weight = sources.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))).first()
        higher = (total - (held or 0)) / weight if weight else level
        if higher <= level:
            return level
        level = higher


def source_targets(documents: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and ``size``
    per document. Sources in code-point order, null last, weigh 5, 2, 1,
    repeating. A source without words has target 0."""
    sources = documents.groupBy("source").agg(F.sum("size").alias("size"))
    # Numbering needs an order without nulls: a mark before each name, a later one for null.
    named = sources.withColumn("_order", F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")))
    place = (F.col("_place") - 1) % len(WEIGHTS)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place + 1).cast("int"))
    weighed = stage(assign_ids(named, "_order", "_place").select("source", "size", weight.alias("weight")),
                    new_work_dir(documents.sparkSession, "mixing"))
    level = water_level(weighed)
    return weighed.select("source", F.col("size").alias("source_size"),
                          F.least(F.col("size") * F.lit(float(MAX_EPOCHS)), F.col("weight") * level).alias("target"))


def last_pass(places: DataFrame, left: DataFrame) -> DataFrame:
    """The places (``source``, ``_random``, ``size``) that the last pass takes,
    given the words left to take (``_left``) per ``_source``.

    Places are taken in order as long as they fit. Where one doesn't, all that
    are larger than the words left then are out for good, and the others go on.
    """
    spark = places.sparkSession
    source = F.col("source").eqNullSafe(F.col("_source"))
    places = open_places = stage(places.where(F.col("size") > 0), new_work_dir(spark, "mixing"))
    taken = places.limit(0).select("source", "_random")
    while True:
        fitting = open_places.join(left, source).where(F.col("size") <= F.col("_left"))
        # Words before a place in its source's random order: those of earlier ranges, then of its own range.
        ranged = fitting.withColumn("_range", F.shiftright("_random", 64 - (RANGES.bit_length() - 1)))
        sums = ranged.groupBy(F.col("source").alias("_of"), F.col("_range").alias("_own")).agg(F.sum("size").alias("_sum"))
        earlier = F.coalesce(F.sum("_sum").over(Window.partitionBy("_of").orderBy("_own").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
        placed = ranged.join(sums.withColumn("_earlier", earlier),
                             F.col("source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_own")))
        # The order within a range matters only in the one range where the words run out.
        until = F.col("_earlier") + F.col("_sum")
        ends_here = (F.col("_earlier") < F.col("_left")) & (until > F.col("_left"))
        within = F.sum("size").over(Window.partitionBy("source", "_range").orderBy("_random"))
        columns = ["source", "_random", "size"]
        decided = stage(
            placed.where(~ends_here).select(*columns, (until <= F.col("_left")).alias("_again"))
            .unionByName(placed.where(ends_here).select(
                *columns, (F.col("_earlier") + within <= F.col("_left")).alias("_again"))),
            new_work_dir(spark, "mixing"))
        now = decided.where("_again")
        if now.isEmpty():
            break
        taken = taken.unionByName(now.select("source", "_random"))
        words = now.groupBy("source").agg(F.sum("size").alias("_words"))
        left = stage(left.join(words, source, "left").select(
            "_source", (F.col("_left") - F.coalesce("_words", F.lit(0))).alias("_left")), new_work_dir(spark, "mixing"))
        open_places = decided.where(~F.col("_again"))

    # One more place, the one whose size is nearest to the words still missing, ends each source's pass.
    off = F.abs(F.col("size") - F.col("_left"))
    done = taken.select(F.col("source").alias("_of"), F.col("_random").alias("_place"))
    last = (places.join(left, source).where(off < F.col("_left"))
            .join(done, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_random") == F.col("_place")), "left_anti")
            .groupBy("source").agg(F.min_by("_random", F.struct(off, "_random")).alias("_random")))
    return taken.unionByName(last)


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source,
    text; other columns are ignored).

    Returns ``doc_id``, ``source``, ``size`` (words; 0 for a null or empty
    text), ``source_size``, ``target``, ``repetitions`` and ``taken`` (words
    with repeats). A document is taken at most ``MAX_EPOCHS`` times. The words
    taken from a source differ from its target by less than its largest
    document. The order in which documents are taken depends on ``doc_id`` and
    ``seed`` alone, so reruns agree; repeated rows share a place and are taken
    alike. An empty table gives no rows.
    """
    spark = docs.sparkSession
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id").alias("_random")),
                  new_work_dir(spark, "mixing"))
    source = F.col("source").eqNullSafe(F.col("_source"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    extra = F.when(F.col("source_size") > 0, F.col("target") % F.col("source_size")).otherwise(0.0)
    targets = stage(source_targets(sized).withColumnRenamed("source", "_source")
                    .withColumns({"_whole": whole, "_left": extra}), new_work_dir(spark, "mixing"))
    again = last_pass(sized.groupBy("source", "_random").agg(F.sum("size").alias("size")),
                      targets.select("_source", "_left")).select(
        F.col("source").alias("_of"), F.col("_random").alias("_place"), F.lit(1).alias("_again"))
    return (sized.join(targets, source)
            .join(again, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_random") == F.col("_place")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("_whole") + F.coalesce("_again", F.lit(0))).cast("int").alias("repetitions"))
            .withColumn("taken", F.col("size") * F.col("repetitions")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all documents."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repetitions")
