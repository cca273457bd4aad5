"""The frame that both vector searches share: shards of rows, blocks of queries, and the merge of their answers.

A task holds one shard and one block, builds the shard's index and searches it. Both are bounded, so neither the
rows nor the queries have to fit anywhere whole. Rows are dealt by id, which spreads copies of one vector evenly.

A table of vectors has an integer ``vec_id`` and a numeric array ``embedding``; other columns are not read. A row
takes no part if its id is NULL or its vector is NULL, empty, or holds a NULL or non-finite component. Vectors only
meet vectors of their own length. Of several rows with one id, the one with the smallest vector counts.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import flat_lists

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4096


@dataclass(frozen=True)
class Vectors:
    """The distinct rows of one side of a tile, by rising id. ``table`` has their other columns."""

    ids: np.ndarray
    matrix: np.ndarray
    table: pa.Table

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        """Unpack rows of ``vec_id`` and ``embedding``."""
        ids = table["vec_id"].to_numpy()
        matrix = flat_lists(table["embedding"])[0].reshape(table.num_rows, -1)
        order = (
            np.argsort(ids)
            if len(np.unique(ids)) == len(ids)
            else np.lexsort([*matrix.T[::-1], ids])
        )
        order = order[np.unique(ids[order], return_index=True)[1]]
        return cls(
            ids[order], matrix[order], table.drop_columns("embedding").take(order)
        )


Searcher = Callable[[Vectors, Vectors], Iterable[tuple[np.ndarray, np.ndarray]]]
"""Takes a shard and a block of queries, and yields the ids and scores that it found for each query in turn."""


def is_finite(vector: Column) -> Column:
    """Return whether a vector has components and all of them are finite numbers."""
    all_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return F.coalesce((F.size(vector) > 0) & all_finite, F.lit(False))


def usable_vectors(table: DataFrame, component_type: str) -> DataFrame:
    """Return the rows that take part, with their components as ``component_type``."""
    rows = table.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
    return rows.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{component_type}>"),
    )


@dataclass(frozen=True)
class Grid:
    """Into how many shards the rows are dealt, and into how many blocks the queries."""

    n_shards: int
    n_blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, queries: DataFrame, shard_rows: int, block_queries: int
    ) -> "Grid":
        """Count both tables, and size the grid for them."""
        return cls(
            max(math.ceil(rows.count() / shard_rows), 1),
            max(math.ceil(queries.count() / block_queries), 1),
        )

    def own_shard(self) -> Column:
        """Return the shard that a ``vec_id`` belongs to."""
        return F.pmod(F.hash("vec_id"), F.lit(self.n_shards))

    def all_shards(self) -> Column:
        """Return the array of all shards."""
        return F.sequence(F.lit(0), F.lit(self.n_shards - 1))

    def search(
        self, rows: DataFrame, queries: DataFrame, shards: Column, searcher: Searcher
    ) -> DataFrame:
        """Send each query to its array of ``shards``. Return ``query_id``, ``vec_id`` and ``score`` of all finds."""
        score_type = rows.schema["embedding"].dataType.elementType.simpleString()

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not shard.num_rows or not block.num_rows:
                return pa.table({})
            asked = Vectors.of(block)
            ids, scores = zip(*searcher(Vectors.of(shard), asked), strict=True)
            query_ids = np.repeat(asked.ids, [len(own) for own in ids])
            return pa.table(
                {
                    "query_id": query_ids,
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )

        def tiled(side: DataFrame, shard: Column, block: Column) -> DataFrame:
            return side.select(
                "*",
                F.size("embedding").alias("width"),
                shard.alias("shard"),
                block.alias("block"),
            )

        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(self.n_blocks)).cast("int")
        left = tiled(
            rows,
            self.own_shard(),
            F.explode(F.sequence(F.lit(0), F.lit(self.n_blocks - 1))),
        )
        right = tiled(queries, F.explode(shards), own_block)
        tiles = left.groupBy("width", "shard", "block").cogroup(
            right.groupBy("width", "shard", "block")
        )
        return tiles.applyInArrow(
            search_tile, f"query_id long, vec_id long, score {score_type}"
        )


def best_of(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest scores and their ids, best first, with ties to the smaller id."""
    if len(scores) > k:
        contenders = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[contenders], scores[contenders]
    order = np.lexsort([~ids, scores])[::-1][:k]
    return ids[order], scores[order]


def merge_finds(finds: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` best finds with their ``rank`` from 1. Every task cuts its own down first."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return finds.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
