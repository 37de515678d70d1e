"""Exact top-k search over weighted terms with MaxScore.

A vector's dimensions are its terms. For a query, a term's contribution to a
candidate's score lies between two bounds taken from the shard's least and
greatest component there; the *gain* is what it adds above the lower bound.
Terms in rising order of their greatest gain are non-essential as long as all
their gains together stay below what the k-th best score so far needs: a
candidate that scores in none but these cannot enter. The essential terms'
postings are traversed for every candidate; the others are probed, largest
gains first, only for candidates that can still compete.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.vectors import search_cells, usable
from ratelens.sources.tables import read_table

SCALE = 64


def max_score(query_ids, queries, ids, matrix, k: int, window: int = 4096, probes: int = 8):
    """Yield (query position, candidate positions, scores): the ``k`` greatest
    integer inner products, ties to the smaller id (``ids`` rise). Candidates
    are traversed ``window`` at a time, and ``probes`` non-essential terms are
    probed between two checks."""
    import numpy as np

    # 64-bit floats hold the sums exactly, and multiply faster, up to 2**53.
    largest = max(abs(int(x)) for m in (queries, matrix) for x in (m.min(), m.max()))
    kind = np.float64 if largest ** 2 * matrix.shape[1] < 2 ** 53 else np.int64
    postings, queries = np.ascontiguousarray(matrix.T.astype(kind)), queries.astype(kind)
    low, high = postings.min(axis=1), postings.max(axis=1)
    for i, query in enumerate(queries):
        floor = np.minimum(query * low, query * high)
        gain = np.maximum(query * low, query * high) - floor
        terms = np.argsort(gain)[::-1]  # greatest gain first
        rest = np.concatenate([np.cumsum(gain[terms][::-1])[::-1], [0]])  # gains from each place on
        below, weights = floor.sum(), query[terms]
        heap: list[tuple] = []
        for start in range(0, len(ids), window):
            needed = heap[0][0] - below if len(heap) == k else -1
            essential = max(1, int(np.searchsorted(-rest, -needed, side="right")))
            essential = min(essential, len(terms))
            at = np.arange(start, min(start + window, len(ids)))
            score = (weights[:essential] @ postings[terms[:essential], start:start + window]
                     - floor[terms[:essential]].sum())
            place = essential
            while True:
                keep = score + rest[place] >= needed
                at, score = at[keep], score[keep]
                if place == len(terms) or not len(at):
                    break
                probed = terms[place:place + probes]
                score = score + query[probed] @ postings[np.ix_(probed, at)] - floor[probed].sum()
                place += len(probed)
            if len(at) > 2 * k:  # only the window's best can enter; the query itself may be one of them
                least = np.partition(score, -k - 1)[-k - 1]
                at, score = at[score >= least], score[score >= least]
            for position, value in zip(at.tolist(), score.tolist()):
                if ids[position] == query_ids[i]:
                    continue
                entry = (value + below, -position)
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
        best = sorted(heap, reverse=True)
        yield i, np.array([-x[1] for x in best], np.int64), np.array([x[0] for x in best])


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = SCALE) -> DataFrame:
    """Each query's ``k`` greatest inner products over ``floor(scale * x)``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, empty or hold null or non-finite components take no
    part. A query with fewer candidates gets all of them; ties go to the
    smaller ``vec_id``, and an empty table gives no rows.
    """
    whole = (vectors.where(usable(F.col("embedding")))
             .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))
    return search_cells(whole, is_query, k, "bigint", max_score)


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best candidates of every 20th embedding, among all embeddings."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
