"""Nearest neighbours by cosine through products of small integer matrices.

Candidates and queries are dealt into blocks of bounded size, and each task multiplies one block of each,
tile by tile. Both are rounded to 8-bit integers first, and the rounding errors are known, so the
product bounds every cosine from both sides. Only pairs that may still rank among the best are
computed again in double precision and put on the query's heap. The short lists of all blocks are then ranked.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from pitchlog.session import stored

#: Queries and candidates that one task holds, and candidates multiplied with the queries at a time.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
TILE = 1024
SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Tile:
    """Vectors with their unit vectors rounded to integers, and the length of each rounding error."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    rounded: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Tile:
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit = vectors / norms[:, None]
        scales = np.abs(unit).max(axis=1) / 127
        rounded = np.rint(unit / scales[:, None]).astype(np.int8)
        errors = np.sqrt(((unit - rounded * scales[:, None]) ** 2).sum(axis=1))
        return cls(ids, vectors, norms, rounded, scales, errors)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can be compared: no null, zero or non-finite vector.

    Of rows with the same ``vec_id`` the one with the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & finite & some).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _best(queries: Tile, vec_ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """``query_id, vec_id, score`` of the ``k`` best of some candidates for each query, held in one heap for each."""
    wide = queries.rounded.astype(np.float32)
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    least = np.full(len(heaps), -np.inf)
    for low in range(0, len(vec_ids), TILE):
        tile = Tile.of(vec_ids[low : low + TILE], vectors[low : low + TILE])
        # Products of 8-bit integers are exact in single precision up to 1,000 dimensions.
        near = (wide @ tile.rounded.astype(np.float32).T) * queries.scales[:, None] * tile.scales[None, :]
        slack = queries.errors[:, None] + (1 + queries.errors[:, None]) * tile.errors[None, :] + 1e-6
        own = queries.ids[:, None] == tile.ids[None, :]
        bound = least
        if len(tile.ids) >= k:
            floor = np.where(own, -np.inf, near - slack)
            bound = np.maximum(least, np.partition(floor, -k, axis=1)[:, -k])
        q, c = np.nonzero((near + slack >= bound[:, None]) & ~own)
        for a in range(0, len(q), 1 << 16):
            qs, cs = q[a : a + (1 << 16)], c[a : a + (1 << 16)]
            exact = (queries.vectors[qs] * tile.vectors[cs]).sum(axis=1) / (queries.norms[qs] * tile.norms[cs])
            for i, vec_id, score in zip(qs.tolist(), tile.ids[cs].tolist(), exact.tolist()):
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], (score, -vec_id))
                else:
                    heapq.heappushpop(heaps[i], (score, -vec_id))
        least = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    for query_id, heap in zip(queries.ids.tolist(), heaps):
        yield from ((query_id, -vec_id, score) for score, vec_id in heap)


def _block_products(k: int):
    """Multiplies one block of queries with one block of candidates."""

    def run(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(candidates) and len(queries):
            block = Tile.of(queries["vec_id"].to_numpy(), np.vstack(queries["embedding"].to_numpy()))
            rows = list(_best(block, candidates["vec_id"].to_numpy(), np.vstack(candidates["embedding"].to_numpy()), k))
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    return run


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates with the largest cosine to each query.

    Both tables hold ``vec_id`` and ``embedding``. A candidate with the query's own ``vec_id``
    is left out. Equal scores are ranked by ``vec_id``. With fewer than ``k`` candidates all
    are returned. Rows that ``usable`` leaves out take no part, and vectors are compared only
    with those of the same length. The search is exact.
    """

    def blocks(vectors: DataFrame, size: int, job: str) -> tuple[DataFrame, int]:
        table = stored(usable(vectors), job)
        n = max(1, -(-table.count() // size))
        return table.select("*", F.size("embedding").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("block")), n

    left, n_left = blocks(candidates, CANDIDATE_BLOCK, "candidate-vectors")
    right, n_right = blocks(queries, QUERY_BLOCK, "query-vectors")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ("dims", "candidates", "queries")
    rows = left.withColumnRenamed("block", "candidates").withColumn("queries", every(n_right)).groupBy(*keys)
    columns = right.withColumnRenamed("block", "queries").withColumn("candidates", every(n_left)).groupBy(*keys)
    found = rows.cogroup(columns).applyInPandas(_block_products(k), SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
