"""Search a set of query vectors against all vectors, cell by cell.

The candidates are dealt into shards and the queries into blocks, both of a
fixed number of rows; a cell is one query block against one shard. A cell is
the largest unit that a task holds, and its size does not grow with the data.
Each cell returns its best ``k`` for each query, and the cells' lists are merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id bigint, vec_id bigint"


def usable(vector: Column, nonzero: bool = False) -> Column:
    """Whether a vector is there and has only finite components (null
    components count as not finite) and, if asked, one other than 0."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    there = vector.isNotNull() & (F.size(vector) > 0) & finite
    return F.coalesce(there & F.exists(vector, lambda x: x != 0) if nonzero else there, F.lit(False))


def search_cells(vectors: DataFrame, is_query: Column, k: int, score_type: str, search: Callable,
                 shard_rows: int = 32_768, query_rows: int = 512) -> DataFrame:
    """The best ``k`` candidates of each query.

    ``vectors`` has ``vec_id`` and ``v``, an array of numbers without nulls;
    the rows where ``is_query`` holds are the queries, every row is a candidate
    of all queries but those with its own id. Rows that share an id are one
    vector: the shortest and then least of them. Vectors meet only others of
    their length. ``search(query_ids, queries, ids, matrix, k)`` yields
    (position of the query, candidates' positions, scores) and may use any
    order. Returns query_id, rank (from 1), vec_id and score, highest scores
    first, ties to the smaller vec_id.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull()).withColumn("_size", F.size("v"))
    rows, asked, ids = vectors.agg(F.count("*"), F.count_if(is_query), F.count_distinct("vec_id")).first()
    if ids < rows:  # only then are the vectors themselves worth a shuffle
        vectors = vectors.groupBy("vec_id").agg(F.min(F.struct("_size", "v")).alias("_least")).select("vec_id", "_least.*")
    shards, blocks = (max(1, -(-n // most)) for n, most in ((rows, shard_rows), (asked, query_rows)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        # Copies of the rows for the cells that need them; the ids' hash deals them out evenly.
        return df.select("_size", F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(parts)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias(other),
                         "vec_id", "v")

    def cell(queries, candidates):
        import numpy as np
        import pyarrow as pa

        def arrays(table):
            ids = table.column("vec_id").to_numpy()
            values = table.column("v").combine_chunks()
            values = values.flatten().to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")  # the same result whatever order the rows arrive in
            return ids[order], values.reshape(len(ids), -1)[order]

        found = [[], [], []]
        if queries.num_rows and candidates.num_rows:
            (asking, q), (ids, c) = arrays(queries), arrays(candidates)
            for i, at, scores in search(asking, q, ids, c, k):
                found[0].append(np.full(len(at), asking[i]))
                found[1].append(ids[at])
                found[2].append(scores)
        columns = [np.concatenate(x) if x else np.zeros(0) for x in found]
        kinds = [pa.int64(), pa.int64(), pa.int64() if score_type == "bigint" else pa.float64()]
        return pa.table([pa.array(x.astype(k.to_pandas_dtype())) for x, k in zip(columns, kinds)],
                        names=["query_id", "vec_id", "score"])

    keys = ["_size", "_shard", "_block"]
    found = (dealt(vectors.where(is_query), "_block", blocks, "_shard", shards).groupBy(*keys)
             .cogroup(dealt(vectors, "_shard", shards, "_block", blocks).groupBy(*keys))
             .applyInArrow(cell, f"{FOUND}, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
