"""Join documents whose word shingles overlap, and group what is linked.

Documents are linked when the Jaccard similarity of their shingle sets reaches
a threshold. The join is exact:

1. Documents with equal sets are one class; one of them stands for all.
2. ``equal_cells`` gives every set some keys, of which any two linked sets
   share one. The least document with a key is its pivot, and all documents
   with that key go to the pivot's block. So near copies meet in few blocks,
   and no pairs are formed to find them.
3. In each block, a T-occurrence search finds the sets that share the required
   number of shingles with each set (``DivideSkip``).
4. What is linked in any block is joined into components.

A block with many shingles is cut into parts, and each pair of parts is
searched by a task of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.shingles import equal_cells, shingle_sets
from ratelens.operators.components import bipartite_components
from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage
from ratelens.sources.tables import read_table

SETS = "doc_id bigint, n_shingles bigint, set_id bigint, cells array<bigint>"
#: Shingles of one part of a block.
PART_SHINGLES = 1_000_000
#: Cost of looking for a set in the long lists, against that of merging one entry of a short one.
PROBE_COST = 1000
#: Lists with up to so many entries together are merged with a heap.
HEAP_ENTRIES = 200


def in_chunks(texts: list[str | None], size: int = 400_000) -> Iterator[list[str | None]]:
    """Texts in runs of about ``size`` characters, so that arrays over them stay small."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text)
        held += len(text or "")
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def occurrences(lists: list, places: int):
    """Places found on any of the lists, and on how many: merged with a heap
    if the lists are short, or else counted in an array of all places."""
    import numpy as np

    if sum(map(len, lists)) <= HEAP_ENTRIES:
        found = [(place, sum(1 for _ in run)) for place, run in groupby(heapq.merge(*[x.tolist() for x in lists]))]
        return np.array(found, np.int64).reshape(-1, 2).T
    counts = np.bincount(np.concatenate(lists), minlength=places)
    found = np.flatnonzero(counts)
    return found, counts[found]


def linked_sets(sets: list, percent: int, apart=None) -> Iterator[tuple[int, int]]:
    """Positions (i, j) of all sets whose similarity is at least ``percent``,
    each pair once. ``apart`` has a row of bits for each set; sets that have a
    bit in common are not compared.

    For each set, the inverted lists of its shingles are divided: the longest
    are set aside and the others merged. Sets found there often enough to
    reach the required overlap are then looked for in the long lists, by binary
    search for the lists' shingles among their own.
    """
    import numpy as np

    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")  # places; lists hold places in rising order
    shingles = np.concatenate([sets[i] for i in order])
    by_shingle = np.argsort(shingles, kind="stable")
    places = np.repeat(np.arange(len(order)), sizes[order])[by_shingle]
    shingles, starts = np.unique(shingles[by_shingle], return_index=True)
    ends = np.append(starts[1:], len(places))
    for place, i in enumerate(order.tolist()):
        size = len(sets[i])
        needed = -(-percent * size // 100)  # of the smallest set that can be linked with this one
        at = np.searchsorted(shingles, sets[i])
        lengths = ends[at] - starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        # Merging the k shortest lists leaves needed - (size - k) occurrences to be found there, and so at most
        # merged / that many sets to look for in the others. Take the k for which this is least work.
        k = np.arange(size - needed + 1, size + 1)
        merged = np.cumsum(ends[at] - starts[at])[k - 1]
        short = int(k[np.argmin(merged * (1 + PROBE_COST * (k < size) / (k - size + needed)))])
        lists = [places[a:b] for a, b in zip(starts[at[:short]].tolist(), ends[at[:short]].tolist()) if b - a > 1]
        if not lists:
            continue
        others, counts = occurrences(lists, len(sets))
        keep = (others < place) & (counts >= short - size + needed)  # larger sets look for this one
        others, counts = order[others[keep]], counts[keep]
        if apart is not None and len(others):
            keep = ~(apart[others] & apart[i]).any(axis=1)
            others, counts = others[keep], counts[keep]
        long = shingles[at[short:]]
        enough = -(-percent * (size + sizes[others]) // (100 + percent))
        for j, count, least in zip(others.tolist(), counts.tolist(), enough.tolist()):
            if count < least <= count + len(long):
                own = sets[j]
                count += int((own[np.minimum(np.searchsorted(own, long), len(own) - 1)] == long).sum())
            if count >= least:
                yield i, j


def search_block(rows: list[tuple], words: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(document, least linked document, links) for the rows of a block or of
    two of its parts: (pivot, first part, second part, own part, document,
    copies, pivots, text). Documents that meet in several blocks are compared in
    that of their least common pivot. A link counts the copies behind it."""
    import numpy as np

    pivot, first, second = rows[0][:3]
    rows = list({row[4]: row for row in rows}.values())
    sets = list(chain.from_iterable(shingle_sets(texts, words) for texts in in_chunks([row[7] for row in rows])))
    lesser = {p: bit for bit, p in enumerate(sorted({p for row in rows for p in row[6] if p < pivot}))}
    apart = np.zeros((len(rows), len(lesser) + 2), bool)
    for i, row in enumerate(rows):
        apart[i, [lesser[p] for p in row[6] if p < pivot]] = True
        if first != second:  # sets of one part are compared elsewhere
            apart[i, len(lesser) + (row[3] == first)] = True
    apart = np.packbits(apart, axis=1)
    root, links = list(range(len(rows))), [0] * len(rows)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, j in linked_sets(sets, percent, apart):
        links[i] += rows[j][5]
        links[j] += rows[i][5]
        a, b = sorted((top(i), top(j)), key=lambda x: rows[x][4])
        root[b] = a
    for i, row in enumerate(rows):
        if links[i]:
            yield row[4], rows[top(i)][4], links[i]


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text; other columns are ignored) by linked texts.

    A document's set holds its distinct shingles of ``words`` words, as in
    ``shingle_sets``. Returns per row ``doc_id``, ``n_shingles``,
    ``component_id`` (the least ``doc_id`` that can be reached by links, its
    own included) and ``links`` (documents linked with it directly). A null
    text, or one without words, is linked with nothing. Repeated rows count as
    copies of each other. Rows without a ``doc_id`` are left out. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "similar_documents")
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())

    def describe(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids, done = batch.column(0), 0
            for texts in in_chunks(batch.column(1).to_pylist()):
                sets = shingle_sets(texts, words)
                owners, keys = equal_cells(sets, percent)
                order = np.argsort(owners, kind="stable")
                offsets = np.searchsorted(owners[order], np.arange(len(sets) + 1)).astype(np.int32)
                cells = pa.ListArray.from_arrays(offsets, pa.array(keys[order].view(np.int64)))
                sizes = np.array([len(x) for x in sets], np.int64)
                # Shingles are spread evenly already, so their sum tells sets apart.
                names = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(done, len(sets)), pa.array(sizes), pa.array(names), cells],
                    names=["doc_id", "n_shingles", "set_id", "cells"])
                done += len(sets)

    described = stage(docs.mapInArrow(describe, SETS), f"{work}/sets")
    filled = described.where(F.col("n_shingles") > 0)
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"),
                                           F.first("n_shingles").alias("size"))

    # Sets that share a cell go to the block of the least of them.
    cells = filled.select("set_id", F.explode("cells").alias("cell"))
    shared = (cells.groupBy("cell").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("_last"))
              .where(F.col("pivot") != F.col("_last")).drop("_last"))
    members = stage(cells.join(shared, "cell").select("set_id", "pivot").distinct().join(classes, "set_id"),
                    f"{work}/members")
    parts = members.groupBy("pivot").agg(
        F.ceil(F.sum("size") / PART_SHINGLES).alias("parts"), F.count("*").alias("_members"))
    pivots = members.groupBy("set_id").agg(F.collect_set("pivot").alias("pivots"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("_other")
    placed = (members.join(parts.where(F.col("_members") > 1), "pivot").join(pivots, "set_id")
              .withColumn("_part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
              .select("pivot", "first", "copies", "pivots", "_part", other)
              .select("pivot", F.least("_part", "_other").alias("_low"), F.greatest("_part", "_other").alias("_high"),
                      "_part", F.col("first").alias("doc_id"), "copies", "pivots"))
    block = ["pivot", "_low", "_high"]
    blocks = placed.join(docs, "doc_id").select(*block, "_part", "doc_id", "copies", "pivots", "text")

    def search(batches):
        import pyarrow as pa

        rows = (row for batch in batches for at in range(0, batch.num_rows, 100)
                for row in zip(*[column.to_pylist() for column in batch.slice(at, 100).columns]))
        for _, own in groupby(rows, key=lambda row: row[:3]):
            if found := list(search_block(list(own), words, percent)):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)],
                                                 names=["doc", "hub", "links"])

    found = stage(blocks.repartition(*block).sortWithinPartitions(*block)
                  .mapInArrow(search, "doc bigint, hub bigint, links bigint"), f"{work}/links")
    labels, _ = bipartite_components(found, "doc", "hub")
    linked = found.groupBy("doc").agg(F.sum("links").alias("_links")).join(labels, "doc")
    grouped = classes.join(linked, F.col("first") == F.col("doc"), "left").select(
        "set_id", F.coalesce("label", "first").alias("component_id"),
        (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    empty = described.where(F.col("n_shingles") == 0).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("bigint").alias("links"))
    return (filled.join(grouped, "set_id").select("doc_id", "n_shingles", "component_id", "links")
            .unionByName(empty))


def near_identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, grouped where 90 % of their 3-word shingles agree."""
    return link_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
