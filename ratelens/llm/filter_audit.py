"""Audit how text filters interact, for every order in which they can run.

A document's outcome depends only on the set of filters that it fails, so
documents are first counted by that set. All subsets of filters are then
visited in Gray-code order: each step switches one filter on or off. Every set
of failures keeps a counter of its filters that are on; its documents leave the
running total when the counter rises from 0 and return when it falls to 0. The
totals of all subsets are kept, and what a filter removes after others is the
difference of two of them.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
#: Limits of the text filters.
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 3
AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text (not null) fails each filter but that for copies: A few words, B repeated
    words, C capitals, D symbols."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left after each subset of filters (a bit per filter), from
    ``cells``: sums of documents by the set of filters that they fail."""
    failures, switched_on = np.arange(len(cells)), np.zeros(len(cells), int)
    left, subset = cells.sum(axis=0), 0
    states = np.zeros_like(cells)
    states[0] = left
    for i in range(1, len(cells)):
        bit = i & -i  # the filter that the Gray code switches now
        own = failures & bit > 0
        if subset & bit:
            switched_on[own] -= 1
            left = left + cells[own & (switched_on == 0)].sum(axis=0)
        else:
            left = left - cells[own & (switched_on == 0)].sum(axis=0)
            switched_on[own] += 1
        subset ^= bit
        states[subset] = left
    return states


def audit_part(part: str, cells: np.ndarray, names: str) -> pd.DataFrame:
    """The rows of one part; columns of ``cells``: documents, good and toxic ones."""
    states, all_on = survivors(cells), len(cells) - 1
    bits = {name: 1 << i for i, name in enumerate(names)}
    shapley = {}
    for name, bit in bits.items():
        # Orders in which exactly the filters of a subset come before this one.
        shapley[name] = sum(factorial(s.bit_count()) * factorial(len(names) - 1 - s.bit_count())
                            * int(states[s, 0] - states[s | bit, 0]) for s in range(all_on + 1) if not s & bit)
    rows = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            bit = bits[name]
            kept, (removed, good, toxic) = states[before | bit, 0], states[before] - states[before | bit]
            failing = states[0, 0] - states[bit, 0]
            unique = states[all_on ^ bit, 0] - states[all_on, 0]
            rows.append((part, "".join(order), step, kept, removed, failing - removed, unique, good, toxic, shapley[name]))
            before |= bit
    return pd.DataFrame(rows, columns=[column.split()[0] for column in AUDIT.split(", ")])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failures`` (a bit per filter, A first), and the numbers of
    documents, good and toxic ones.

    Copies are told by two 64-bit hashes of their text, so texts are not
    shuffled. Equal texts fail the same other filters; they are counted
    together and only the first one's place is looked up.
    """
    text = F.coalesce("text", F.lit(""))
    fails = text_failures(text)
    marks = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails.values())), F.lit(0))
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), marks.alias("marks"),
                         F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("text"), text).alias("h2"))
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    known = judged.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    kinds = ["h1", "h2", "part", "marks", "good", "toxic"]
    rows = known.groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
    place = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id")
    alike = rows.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
    # One row per text, part and kind of label is left of each group of copies, however large.
    first = alike.groupBy("h1", "h2").agg(F.min("first.place").alias("least"))
    originals = F.when(F.col("first.place") == F.col("least"), F.col("first.n")).otherwise(0)
    copy = 1 << len(fails)
    split = F.explode(F.array(F.struct(F.col("marks").alias("failures"), originals.alias("n")),
                              F.struct((F.col("marks") + copy).alias("failures"), (F.col("n") - originals).alias("n"))))
    return (alike.join(first, ["h1", "h2"]).select("part", "good", "toxic", split.alias("cell"))
            .groupBy("part", "cell.failures").agg(
                F.sum("cell.n").alias("documents"),
                F.sum(F.when(F.col("good"), F.col("cell.n")).otherwise(0)).alias("good"),
                F.sum(F.when(F.col("toxic"), F.col("cell.n")).otherwise(0)).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part of ``docs`` (doc_id, text, lang), order of the filters
    and step: what is kept and removed, what the filter would have removed had
    others not come first, what it alone fails, the good and toxic documents
    lost (``labels``: doc_id, quality, toxic), and its removals over all orders.

    Filters: A few words, B repeated words, C capitals, D symbols, E a copy of
    a document with a smaller id.

    * A null text is empty and a null language is the part ''. Other columns
      are ignored.
    * Repeated rows each count; none of them makes another a copy, but a row
      without an id counts as later than all others.
    * A document labelled more than once is good or toxic if one label says so.
    * An empty table gives no rows.
    """
    names = "ABCDE"

    def audit(key: tuple[str], cells: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), 3), np.int64)
        table[cells["failures"]] = cells[["documents", "good", "toxic"]]
        return audit_part(key[0], table, names)

    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit, AUDIT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over all documents, by language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
