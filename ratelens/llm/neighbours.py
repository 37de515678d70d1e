"""Nearest neighbours by a block matrix join over 8-bit vectors.

Vectors are rounded to whole multiples of 1/127 of their largest component. A
product of two such blocks is one matrix multiplication and estimates every
pair's inner product. With ``r`` the rounding remainder of a vector,

    |q.x - q'.x'|  <=  |r(q)| |x| + |q'| |r(x)|

bounds the error, so a pair whose upper bound lies below the k-th best lower
bound cannot be among the nearest. The surviving pairs are computed again from
the original vectors in double precision, and heaps keep the best of them.
Nothing is lost to rounding: the result is the exact one.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.vectors import search_cells, usable
from ratelens.sources.tables import read_table


def quantised(matrix):
    """8-bit rows, the factor of each, and the norms of the row, of the
    rounded row and of the remainder."""
    import numpy as np

    factor = np.abs(matrix).max(axis=1) / 127
    whole = np.rint(matrix / factor[:, None]).astype(np.int8)
    rounded = whole * factor[:, None]
    return whole, factor, *(np.sqrt((m * m).sum(axis=1)) for m in (matrix, rounded, matrix - rounded))


def tile_search(query_ids, queries, ids, matrix, k: int, tile: int = 4096):
    """Yield (query position, candidate positions, scores): the ``k`` greatest
    inner products, ties to the smaller id (``ids`` rise)."""
    import numpy as np

    queries, matrix = queries.astype(np.float64), matrix.astype(np.float64)
    # Sums of products of 8-bit integers are exact in 32-bit floats up to 2**24.
    kind = np.float32 if matrix.shape[1] * 127 ** 2 < 2 ** 24 else np.float64
    whole, factor, _, rounded, remainder = quantised(queries)
    whole, heaps = whole.astype(kind), [[] for _ in query_ids]
    for start in range(0, len(ids), tile):
        part, own = matrix[start:start + tile], ids[start:start + tile]
        c_whole, c_factor, c_norm, _, c_remainder = quantised(part)
        estimate = (whole @ c_whole.astype(kind).T) * factor[:, None] * c_factor
        error = remainder[:, None] * c_norm + rounded[:, None] * c_remainder
        error += 1e-12 * (1 + np.abs(estimate))  # for the rounding of these sums themselves
        # The query itself may be among the candidates, hence k + 1.
        enough = len(own) > k + 1
        least = np.partition(estimate - error, -k - 1, axis=1)[:, -k - 1] if enough else np.full(len(whole), -np.inf)
        for i, heap in enumerate(heaps):
            needed = max(least[i], heap[0][0] if len(heap) == k else -np.inf)
            at = np.flatnonzero(estimate[i] + error[i] >= needed)
            at = at[own[at] != query_ids[i]]
            scores = (part[at] * queries[i]).sum(axis=1)
            for entry in zip(scores.tolist(), (-(at + start)).tolist()):
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
    for i, heap in enumerate(heaps):
        best = sorted(heap, reverse=True)
        yield i, np.array([-x[1] for x in best], np.int64), np.array([x[0] for x in best])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Each query's ``k`` nearest vectors by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, empty, zero or hold null or non-finite components
    take no part. A query with fewer candidates gets all of them; ties go to
    the smaller ``vec_id``, and an empty table gives no rows.
    """
    return search_cells(vectors.where(usable(F.col("embedding"), nonzero=True))
                        .select("vec_id", F.col("embedding").alias("v")), is_query, k, "double", tile_search)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding, among all embeddings."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
