"""Exact top-k search by inner product, reading sorted lists without random access.

Each component of the vectors is a list of (value, vector) sorted by value.  For a query the lists are read from
the end that scores high, all to the same depth.  A vector's score then has bounds: components read so far count
as they are, and the others lie between the list's far end and the last value read.  The k-th best lower bound is
a threshold.  Once a vector unseen in every list can't reach it, reading stops, and the exact scores of the few
vectors whose upper bound reaches the threshold are resolved; otherwise the depth doubles.

Vectors are packed into blocks of a fixed size and every block of queries meets every block of vectors once.  In a
block the bounds of all queries for all vectors are matrix products of the queries with clipped vectors.

Defined cases: components are floor(``SCALE`` * x).  Vectors that are null, empty or hold null or non-finite
components take no part; vectors are only compared with others of their length; of rows that repeat a
``vec_id`` the one with the greatest vector counts.  Scores must stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.llm.common import stored

SCALE = 64
QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
#: Queries whose bounds are held at once.
TOGETHER = 128


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``size`` and the integer components ``v`` (as doubles) of the vectors that take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.transform("embedding", lambda x: x.cast("double"))
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where(
        F.col("vec_id").isNotNull() & (F.size("v") > 0) & F.forall("v", finite)
    )
    scaled = F.transform(F.max("v"), lambda x: F.floor(x * SCALE).cast("double"))
    return good.groupBy("vec_id").agg(scaled.alias("v")).withColumn("size", F.size("v").cast("long"))


def _blocks(rows: DataFrame, n: int, side: str) -> DataFrame:
    """``rows`` packed into ``n`` blocks for each length of vectors: a row per block with ids and vectors as bytes."""

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        v = table.column("v").combine_chunks().flatten().to_numpy()
        size, block = table.column("size")[0].as_py(), table.column("block")[0].as_py()
        return pa.table({"size": [size], f"{side}": [block], f"{side}_ids": [ids.tobytes()], f"{side}_v": [v.astype("<f8").tobytes()]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)))
    return dealt.groupBy("size", "block").applyInArrow(pack, f"size long, {side} long, {side}_ids binary, {side}_v binary")


def best_of_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query row: its number, the vectors that may be among its ``k`` best (ties included) and their scores.

    ``own`` holds for each query the row of ``vectors`` that it must leave out, or -1.
    """
    n, down = len(vectors), np.sort(vectors, axis=0)[::-1]
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    open_, depth = np.arange(len(queries)), max(k, n // 8)
    while len(open_):
        depth = min(depth, n)
        high, low = down[depth - 1], down[n - depth]  # last values read from the top and from the bottom
        p, m = plus[open_], minus[open_]
        above, below = vectors >= high, vectors <= low
        lower = p @ np.where(above, vectors, down[-1]).T + m @ np.where(below, vectors, down[0]).T
        out = own[open_]
        lower[np.flatnonzero(out >= 0), out[out >= 0]] = -np.inf
        threshold = np.partition(lower, n - k, axis=1)[:, n - k] if k < n else np.full(len(open_), -np.inf)
        unseen = p @ high + m @ low
        done = (unseen < threshold) | (depth == n)
        upper = p[done] @ np.where(above, vectors, high).T + m[done] @ np.where(below, vectors, low).T
        for q, row, least in zip(open_[done], upper, threshold[done], strict=True):
            near = np.flatnonzero(row >= least)
            near = near[near != own[q]]
            score = vectors[near] @ queries[q]
            if len(near) > k:
                best = score >= np.partition(score, len(near) - k)[len(near) - k]
                near, score = near[best], score[best]
            yield int(q), near, score
        open_, depth = open_[~done], 2 * depth


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest-scoring other vectors of each query, ties to the smaller ``vec_id``.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = stored(usable_vectors(vectors), "vectors")
    count = lambda table, per_block: max(1, -(-table.count() // per_block))
    n_queries, n_blocks = count(rows.where(is_query), QUERY_BLOCK), count(rows, VECTOR_BLOCK)
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    queries = _blocks(rows.where(is_query), n_queries, "q").withColumn("b", numbers(n_blocks))
    blocks = _blocks(rows, n_blocks, "b").withColumn("q", numbers(n_queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                q_ids, ids = (np.frombuffer(x[c], "<i8") for c in ("q_ids", "b_ids"))
                q, v = (np.frombuffer(x[c], "<f8").reshape(-1, x["size"]) for c in ("q_v", "b_v"))
                order = np.argsort(ids)
                at = order[np.minimum(np.searchsorted(ids, q_ids, sorter=order), len(ids) - 1)]
                own = np.where(ids[at] == q_ids, at, -1)
                found = []
                for at in range(0, len(q), TOGETHER):
                    for i, near, score in best_of_block(q[at : at + TOGETHER], v, own[at : at + TOGETHER], k):
                        best = np.lexsort((ids[near], -score))[:k]
                        found.append((np.full(len(best), q_ids[at + i]), ids[near][best], score[best].astype(np.int64)))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    found = queries.join(blocks, ["size", "q", "b"]).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
