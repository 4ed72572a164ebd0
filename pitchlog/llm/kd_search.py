"""Exact search for the largest inner products with KD-trees.

Candidates are dealt into shards of bounded size, and each shard becomes one stored tree. A tree halves
its vectors along the widest side of their bounding box, so that no leaf grows with repeated vectors.
The tight box around a node bounds every product with a query. A search opens the most promising
node first and ends when no box can hold a better vector than the k-th found. Each query searches
one shard first, and the k-th score from there cuts the search of all others short.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from pitchlog.session import stored

SHARD = 8192
LEAF = 128
#: Queries that a task holds beside a tree.
QUERY_BLOCK = 2048
#: Doubles hold every whole number up to here.
EXACT = 2.0**53
LONG = np.iinfo(np.int64)
TREE = "dims int, shard int, ids binary, vectors binary, first binary, last binary, low binary, high binary"
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id, vector``: every component times ``scale``, rounded down.

    Rows without a ``vec_id`` and vectors that are null or hold a null or non-finite component are
    left out. Of rows with the same ``vec_id`` the one with the smallest vector counts. Values
    beyond the range of a long become its limit.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite)
    return usable.select("vec_id", whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _split(vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """An order of the vectors, and the run of it that each node covers. The children of node ``i`` are ``2i+1`` and ``2i+2``."""
    order, runs, i = np.arange(len(vectors)), [(0, len(vectors))], 0
    depth = max(0, int(np.ceil(np.log2(max(1, len(vectors)) / LEAF))))
    while i < 2**depth - 1:
        first, last = runs[i]
        own, middle = order[first:last], (last - first) // 2
        box = vectors[own]
        widest = int(np.argmax(box.max(axis=0) - box.min(axis=0))) if box.size else 0
        if box.size:
            order[first:last] = own[np.argpartition(box[:, widest], middle)]
        runs += [(first, first + middle), (first + middle, last)]
        i += 1
    return order, runs


def _tree(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One shard as a row: its vectors in the tree's order, and the run and box of every node."""
    dims, shard = key
    vectors = np.array(rows["vector"].tolist(), dtype=np.int64).reshape(len(rows), dims)
    order, runs = _split(vectors)
    vectors = vectors[order]
    first, last = np.array(runs, dtype=np.int64).T
    low = np.array([vectors[a:b].min(axis=0) for a, b in runs], dtype=np.float64)
    high = np.array([vectors[a:b].max(axis=0) for a, b in runs], dtype=np.float64)
    parts = (rows["vec_id"].to_numpy(dtype=np.int64)[order], vectors, first, last, low, high)
    return pd.DataFrame([(dims, shard, *(p.tobytes() for p in parts))], columns=[c.split()[0] for c in TREE.split(", ")])


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """The exact inner products of whole vectors with a query, limited to the range of a long."""
    largest = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(query.astype(float)).max(initial=0))
    if largest * len(query) < EXACT:
        return vectors @ query
    exact = vectors.astype(object) @ query.astype(object)
    return np.array([min(max(int(x), LONG.min), LONG.max) for x in exact], dtype=np.int64)


def _search(tree: dict[str, np.ndarray], bounds: np.ndarray, query: np.ndarray, query_id: int, k: int, least: int) -> list[tuple[int, int]]:
    """The best ``(score, -vec_id)`` of a tree for a query, as a heap of at most ``k``. Scores below ``least`` don't matter."""
    best: list[tuple[int, int]] = []
    nodes = [(-bounds[0], 0)]
    while nodes:
        bound, node = heapq.heappop(nodes)
        if -bound < least:
            break
        if 2 * node + 1 < len(bounds):
            for child in (2 * node + 1, 2 * node + 2):
                heapq.heappush(nodes, (-bounds[child], child))
            continue
        run = slice(tree["first"][node], tree["last"][node])
        scores, ids = products(tree["vectors"][run], query), tree["ids"][run]
        for i in np.flatnonzero((scores >= least) & (ids != query_id)):
            found = (int(scores[i]), -int(ids[i]))
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)
        if len(best) == k:
            least = max(least, best[0][0])
    return best


def _search_shard(k: int):
    """Search the tree of a shard for each query of a block."""

    def run(key: tuple, trees: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(trees) and len(queries):
            dims, row = key[0], trees.iloc[0]
            tree = {c: np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "vectors", "first", "last")}
            tree["vectors"] = tree["vectors"].reshape(len(tree["ids"]), dims)
            low, high = (np.frombuffer(row[c]).reshape(len(tree["first"]), dims) for c in ("low", "high"))
            for query_id, vector, least in zip(queries["query_id"], queries["vector"], queries["least"]):
                query = np.asarray(vector, dtype=np.int64)
                wide = query.astype(float)
                # The largest product with any point of the box. Rounding only matters beyond EXACT, where no box is trusted.
                bounds = high @ np.maximum(wide, 0) + low @ np.minimum(wide, 0)
                bounds[~(np.maximum(np.abs(high), np.abs(low)) @ np.abs(wide) < EXACT)] = np.inf
                for score, vec_id in _search(tree, bounds, query, query_id, k, least):
                    rows.append((query_id, -vec_id, score))
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    return run


def largest_products(candidates: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates with the largest inner product with each query.

    Both tables hold ``vec_id`` and ``embedding``. Components are scaled and rounded down first (see
    ``whole_vectors``), so scores are whole numbers. A candidate with the query's own ``vec_id`` is left
    out, equal scores are ranked by ``vec_id``, and with fewer than ``k`` candidates all are returned.
    Vectors are compared only with those of the same length. The search is exact.
    """
    vectors = stored(whole_vectors(candidates, scale), "whole-vectors")
    asked = stored(whole_vectors(queries, scale), "query-vectors")
    shards, blocks = (max(1, -(-n // size)) for n, size in ((vectors.count(), SHARD), (asked.count(), QUERY_BLOCK)))
    dealt = vectors.select("*", F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    trees = stored(dealt.groupBy("dims", "shard").applyInPandas(_tree, TREE), "kd-trees")
    copies = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    home = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(blocks)).cast("int")
    asked = asked.select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("dims"), home.alias("home"), block.alias("block"))

    def search(these: DataFrame) -> DataFrame:
        keys = ("dims", "shard", "block")
        return copies.groupBy(*keys).cogroup(these.groupBy(*keys)).applyInPandas(_search_shard(k), FOUND)

    first = stored(search(asked.withColumns({"shard": F.col("home"), "least": F.lit(int(LONG.min))})), "first-shard")
    # Only a full list proves that k vectors reach its lowest score.
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    others = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
    rest = search(others.join(kth, "query_id", "left").withColumn("least", F.coalesce("kth", F.lit(int(LONG.min)))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
