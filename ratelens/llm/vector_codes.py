"""Compress vectors to short codes with one k-means codebook per part.

A vector is cut into equal parts, and each part is coded by the nearest entry
of the codebook for its place. The codebooks are learned by ball k-means. The
parts assigned to an entry lie in a ball around it:

* Only entries nearer than twice the ball's radius, its neighbours, can take a
  part from it. A ball without neighbours is left as it is.
* Parts nearer to their entry than half the way to the nearest neighbour form
  the stable core and are not compared with anything.
* The others lie in rings: a part is compared with just those neighbours that
  are nearer to its entry than twice its own distance.

Everything is integer arithmetic, so results are exact and the same on every
run. A round reads the vectors with their codes and writes them with new ones;
balls are those of the rows that a task holds at a time, and only the entries
(a few numbers) and their sums pass through the session.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.vectors import usable
from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage
from ratelens.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Larger components could overflow the sums of squares.
MOST_COMPONENT = 1 << 28


def nearest_entries(x: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``x`` (ties to the lower index) and its
    squared distance, starting from the entries ``own`` that rows belong to."""
    found, least = own.copy(), ((x - entries[own]) ** 2).sum(axis=1)
    between = ((entries[:, None] - entries) ** 2).sum(axis=2)
    for entry in range(len(entries)):
        ball = np.flatnonzero(own == entry)
        if not len(ball):
            continue
        reach = 4 * least[ball]  # squares of twice the distance
        others = np.argsort(between[entry], kind="stable")
        neighbours = others[(others != entry) & (between[entry, others] <= reach.max())]
        rings = np.searchsorted(between[entry, neighbours], reach, side="right")
        at, nearest = np.full(len(ball), entry), least[ball]
        for ring, other in enumerate(neighbours):
            outer = np.flatnonzero(rings > ring)
            distance = ((x[ball[outer]] - entries[other]) ** 2).sum(axis=1)
            nearer = (distance < nearest[outer]) | (distance == nearest[outer]) & (other < at[outer])
            at[outer[nearer]], nearest[outer[nearer]] = other, distance[nearer]
        found[ball], least[ball] = at, nearest
    return found, least


def assigned(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``rows`` (vec_id, label, v, code) with the codes and errors that the
    codebooks (part, entry, component) give. The first row of each batch
    carries the batch's number and sum of parts per entry as ``sums``."""
    parts, entries, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            x = batch.column("v").flatten().to_numpy().reshape(n, parts, width)
            own = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(n, parts)
            codes, error = np.empty_like(own), np.zeros(n, np.int64)
            sums = np.zeros((parts, entries, width + 1), np.int64)
            for part in range(parts):
                found, least = nearest_entries(x[:, part], codebooks[part], own[:, part].astype(np.intp))
                codes[:, part] = found
                error += least
                order = np.argsort(found, kind="stable")
                used, starts = np.unique(found[order], return_index=True)
                sums[part, used, 0] = np.diff([*starts, n])
                sums[part, used, 1:] = np.add.reduceat(x[order, part], starts)
            column = pa.array([sums.ravel(), *[None] * (n - 1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("v"),
                 pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error), column],
                names=["vec_id", "label", "v", "code", "error", "sums"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.select("vec_id", "label", "v", "code").mapInArrow(
        assign, f"vec_id bigint, label {label}, v array<bigint>, code binary, error bigint, sums array<bigint>")


def moved_entries(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; unused ones stay."""
    totals = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (codebooks.shape[2] + 1), np.int64)
    for at, total in (rows.where(F.col("sums").isNotNull()).select(F.posexplode("sums").alias("at", "x"))
                      .groupBy("at").agg(F.sum("x")).collect()):
        totals[at] = total
    totals = totals.reshape(codebooks.shape[0], codebooks.shape[1], -1)
    return np.where(totals[..., :1] > 0, totals[..., 1:] // np.maximum(totals[..., :1], 1), codebooks)


def first_entries(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks of the vectors with the smallest ids."""
    ids = [row[0] for row in rows.select("vec_id").dropna().distinct().orderBy("vec_id").limit(entries).collect()]
    first = rows.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("v").alias("v")).orderBy("vec_id").collect()
    width = len(first[0]["v"]) // parts if first else 0
    return np.array([row["v"] for row in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (vec_id, embedding, label; other columns are
    ignored), and the codebooks (part, entry, component).

    Returns ``vec_id``, ``label``, ``code`` (a byte per part) and ``error``,
    the squared distance between the vector and what its code stands for, in
    units of 1/4096.

    * Vectors that are null, empty or hold a null or non-finite component are
      left out, as are those whose length is not a multiple of ``parts`` or
      differs from that of the vector with the smallest id.
    * Components of 65,536 and more make the job fail; they would overflow.
    * Entries start as the vectors with the smallest ids (of rows that share an
      id, the least); with fewer vectors there are fewer entries. Repeated rows
      are coded alike and each count. An empty table gives no rows.
    """
    work = new_work_dir(vectors.sparkSession, "vector_codes")
    size = F.size("embedding")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = vectors.where(usable(F.col("embedding")) & (size % parts == 0))
    length = kept.agg(F.min_by(size, F.struct(F.col("vec_id").isNull(), "vec_id", size))).first()[0] or parts
    small = F.forall("v", lambda x: F.abs(x) < MOST_COMPONENT)
    rows = stage(kept.where(size == length).select("vec_id", "label", whole.alias("v")).select(
        "vec_id", "label", F.when(small, F.col("v")).otherwise(F.raise_error(F.lit("vector component too large"))).alias("v"),
        F.lit(bytes(parts)).alias("code")), f"{work}/vectors")
    codebooks = first_entries(rows, parts, entries)
    if not codebooks.size:
        return rows.select("vec_id", "label", "code", F.lit(0).cast("bigint").alias("error")), codebooks
    for i in range(rounds):
        rows = stage(assigned(rows, codebooks), f"{work}/codes_{i % 2}")  # replaces the round before the last
        moved = moved_entries(rows, codebooks)
        if (moved == codebooks).all():
            break  # no later round would change anything
        codebooks = moved
    final = stage(assigned(rows, codebooks).drop("v", "sums"), f"{work}/final")
    return final, codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings as text, with the errors summed by label and a
    fingerprint of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    fingerprint = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(fingerprint).alias("codebooks_sha256"))
