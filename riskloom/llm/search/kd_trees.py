"""Exact top-k search by inner product, with a KD-tree per shard (Friedman, Bentley and Finkel, 1977).

Every node keeps the tight box around its rows. No row in a box can score higher than the box's best corner, so the
nodes are opened best first, and the search ends when the next one cannot reach the k-th score so far. That score is
also passed between shards: a query searches one shard first, and enters all others with the bar already set.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskloom.llm.search.tiles import (
    BLOCK_QUERIES,
    SHARD_ROWS,
    Grid,
    Vectors,
    best_of,
    merge_finds,
    usable_vectors,
)
from riskloom.sources.workspace import materialize

LEAF_ROWS = 256

_LONG = np.iinfo(np.int64)


class KdTree:
    """A balanced tree in arrays: node ``i`` has the children ``2i`` and ``2i + 1``, and a leaf a stretch of rows."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self._n_leaves = 1 << max(math.ceil(math.log2(len(ids) / max(leaf_rows, 2))), 0)
        self._spans = {1: (0, len(ids))}
        self._boxes = np.zeros((2 * self._n_leaves, 2 * points.shape[1]), points.dtype)
        order = np.arange(len(ids))
        for node in range(1, 2 * self._n_leaves):
            start, end = self._spans[node]
            own = points[order[start:end]]
            low, high = own.min(axis=0), own.max(axis=0)
            self._boxes[node] = np.concatenate([low, high])
            if node < self._n_leaves:
                middle = (start + end) // 2
                widest = np.argmax(high / 2 - low / 2)
                order[start:end] = order[start:end][
                    np.argpartition(own[:, widest], middle - start)
                ]
                self._spans[2 * node], self._spans[2 * node + 1] = (start, middle), (
                    middle,
                    end,
                )
        self._ids = ids[order]
        self._points = points[order]
        self._extent = np.abs(self._boxes[1].astype(np.float64)).max()
        self.rows_scored = 0

    def best(
        self, query: np.ndarray, k: int, without_id: int, bar: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the ``k`` best rows that score ``bar`` or more, with ties to the smaller id."""
        largest_sum = self._extent * np.abs(query.astype(np.float64)).sum()
        may_overflow = query.dtype.kind == "i" and largest_sum >= _LONG.max / 2
        products = _saturating_products if may_overflow else _products
        best_corner = np.concatenate([np.minimum(query, 0), np.maximum(query, 0)])
        # A bound and a score add up their terms in another order, which matters for doubles only.
        rounding = 1e-12 * largest_sum if query.dtype.kind == "f" else 0

        ids, scores = self._ids[:0], self._points[:0, 0]
        frontier = [(-math.inf, 1)]
        while frontier and -frontier[0][0] + rounding >= bar:
            node = heapq.heappop(frontier)[1]
            if node < self._n_leaves:
                for child, bound in enumerate(
                    products(self._boxes[2 * node : 2 * node + 2], best_corner).tolist()
                ):
                    heapq.heappush(frontier, (-bound, 2 * node + child))
                continue
            leaf = slice(*self._spans[node])
            own = products(self._points[leaf], query)
            self.rows_scored += len(own)
            if own.max() >= bar:
                passing = (own >= bar) & (self._ids[leaf] != without_id)
                ids, scores = best_of(
                    np.append(ids, self._ids[leaf][passing]),
                    np.append(scores, own[passing]),
                    k,
                )
                bar = scores[-1].item() if len(scores) == k else bar
        return ids, scores


def top_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    leaf_rows: int = LEAF_ROWS,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest inner products of every query.

    Integer vectors give exact long scores, which saturate if they leave the range of a long; others give doubles.
    Ties go to the smaller id. A query never finds the row with its own id, and finds all others if there are fewer
    than ``k``. ``tiles`` states the rules for odd rows.
    """
    given_types = [
        table.schema["embedding"].dataType.elementType for table in (vectors, queries)
    ]
    are_integers = all(isinstance(given, IntegralType) for given in given_types)
    component_type = "long" if are_integers else "double"
    grid = Grid.of(vectors, queries, shard_rows, block_queries)
    rows, asked = (
        usable_vectors(table, component_type) for table in (vectors, queries)
    )
    searcher = partial(_search, k=k, leaf_rows=leaf_rows)

    # A shard gets only its share of the queries at first, so it needs that many fewer blocks.
    at_home = Grid(grid.n_shards, math.ceil(grid.n_blocks / grid.n_shards))
    unbarred = asked.withColumn("bar", F.lit(None).cast(component_type))
    first_finds = materialize(
        at_home.search(rows, unbarred, F.array(grid.own_shard()), searcher)
    )
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("bar")
    barred = asked.join(
        first_finds.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score),
        "vec_id",
        "left",
    )
    other_finds = grid.search(
        rows, barred, F.array_remove(grid.all_shards(), grid.own_shard()), searcher
    )
    return merge_finds(first_finds.unionByName(other_finds), k)


def _search(
    shard: Vectors, block: Vectors, k: int, leaf_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tree = KdTree(shard.ids, shard.matrix, leaf_rows)
    for query_id, query, bar in zip(
        block.ids, block.matrix, block.table["bar"].to_pylist(), strict=True
    ):
        yield tree.best(query, k, query_id, -math.inf if bar is None else bar)


def _products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.einsum("rd,d->r", rows, vector)


def _saturating_products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.clip(
        rows.astype(object) @ vector.astype(object), _LONG.min, _LONG.max
    ).astype(np.int64)
