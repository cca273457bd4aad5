"""Approximate nearest neighbours by cosine, in a forest of hash prefixes (Bawa, Condie and Ganesan, 2005).

A tree is the sorted array of the rows' hash strings, whose bits say on which side of random hyperplanes a vector
lies. The rows that share a prefix are one stretch of that array, and the longer the prefix, the smaller their angle
tends to be. A query descends to its longest match in every tree. Then all trees shorten the prefix together, bit by
bit, until they offer enough candidates, so dense and sparse regions need no tuning of their own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import offsets_of, ranges
from riskloom.llm.search.tiles import (
    BLOCK_QUERIES,
    SHARD_ROWS,
    Grid,
    Vectors,
    best_of,
    merge_finds,
    usable_vectors,
)

_HASH_BITS = 48


@dataclass(frozen=True)
class ForestSettings:
    """A query ascends until the trees offer ``hits_per_tree`` rows on average. More of either raises the recall.

    The defaults reach 0.9 even on vectors without any structure, the hardest case.
    """

    trees: int = 128
    hits_per_tree: int = 48
    seed: int = 0


class HashForest:
    """The sorted hash strings of one shard's unit vectors. All trees lie in one array, each under its own number."""

    def __init__(self, units: np.ndarray, settings: ForestSettings):
        shape = (settings.trees, units.shape[1], _HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        # Hyperplanes at right angles to each other repeat less of each other's information (Ji et al., 2012).
        self._planes[:, :, : units.shape[1]] = np.linalg.qr(self._planes).Q
        strings = self._hash(units)
        order = np.argsort(strings, axis=1)
        self._strings = np.take_along_axis(strings, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()
        self._n_rows = len(units)

    def candidates(
        self, queries: np.ndarray, hits_per_tree: int
    ) -> Iterator[np.ndarray]:
        """Yield the distinct rows that the forest offers for each query."""
        strings = self._hash(queries).T
        matched = self._descend(strings)
        depths = matched.max(axis=1)
        starts = np.zeros_like(strings)
        counts = np.zeros_like(strings)
        rising = np.arange(len(queries))
        while len(rising):
            asking, trees = np.nonzero(matched[rising] >= depths[rising, None])
            asking = rising[asking]
            free_bits = _HASH_BITS - depths[asking]
            prefixes = strings[asking, trees] >> free_bits
            starts[asking, trees] = np.searchsorted(
                self._strings, prefixes << free_bits
            )
            counts[asking, trees] = (
                np.searchsorted(self._strings, prefixes + 1 << free_bits)
                - starts[asking, trees]
            )
            rising = rising[
                (counts[rising].mean(axis=1) < hits_per_tree) & (depths[rising] > 0)
            ]
            depths[rising] -= 1
        for own_starts, own_counts in zip(starts, counts, strict=True):
            yield np.flatnonzero(
                np.bincount(
                    self._rows[ranges(own_starts, own_counts)], minlength=self._n_rows
                )
            )

    def _hash(self, units: np.ndarray) -> np.ndarray:
        units, values = units.astype(np.float32), 1 << np.arange(_HASH_BITS)[::-1]
        strings = np.stack([(units @ planes > 0) @ values for planes in self._planes])
        return strings | np.arange(len(strings))[:, None] << _HASH_BITS

    def _descend(self, strings: np.ndarray) -> np.ndarray:
        """Return the longest prefix that each string shares with a row: one of its two neighbours in the array."""
        after = np.searchsorted(self._strings, strings)
        nearest = np.minimum(
            *(
                self._strings.take(index, mode="clip") ^ strings
                for index in (after - 1, after)
            )
        )
        return _HASH_BITS - np.frexp(nearest)[1].astype(np.int64)


def nearest_by_cosine(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    *,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found for every query.

    Every distinct vector of a shard is indexed once, and stands for all its copies there.
    The score is the cosine of the original vectors in double precision, and ties go to the
    smaller id. A query never finds the row with its own id, and finds all others if there are fewer than ``k``.
    Zero vectors have no direction and take no part; ``tiles`` states the other rules for odd rows.
    """
    grid = Grid.of(vectors, queries, shard_rows, block_queries)
    has_direction = F.exists("embedding", lambda component: component != 0)
    rows, asked = (
        usable_vectors(table, "double").filter(has_direction)
        for table in (vectors, queries)
    )
    return merge_finds(
        grid.search(
            rows, asked, grid.all_shards(), partial(_search, k=k, settings=settings)
        ),
        k,
    )


def _search(
    shard: Vectors, block: Vectors, k: int, settings: ForestSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    (points, norms), (queries, query_norms) = _scaled(shard.matrix), _scaled(
        block.matrix
    )
    # Copies are indexed once, or they would use up the candidates of every query that meets them.
    rows, starts, n_copies = _copies(points)
    ids = shard.ids[rows]
    points = points[rows[starts]]
    norms = norms[rows[starts]]
    # Ties go to the smaller id, so only a vector's first k copies beside the query itself can be among the best.
    n_contenders = np.minimum(n_copies, k + 1)
    forest = HashForest(points / norms[:, None], settings)
    offers = forest.candidates(
        queries / query_norms[:, None], max(settings.hits_per_tree, k + 1)
    )
    for query_id, query, norm, offered in zip(
        block.ids, queries, query_norms, offers, strict=True
    ):
        # Unlike a matrix product, this rounds every row alike, so equal vectors tie exactly.
        scores = np.einsum("rd,d->r", points[offered], query) / (norms[offered] * norm)
        counts = n_contenders[offered]
        found = ids[ranges(starts[offered], counts)]
        is_other = found != query_id
        yield best_of(found[is_other], np.repeat(scores, counts)[is_other], k)


def _copies(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row numbers with equal rows together and in order, and where each group starts and its size."""
    as_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    _, groups, sizes = np.unique(as_bytes, return_inverse=True, return_counts=True)
    return np.argsort(groups, kind="stable"), offsets_of(sizes)[:-1], sizes


def _scaled(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows, scaled by powers of two so that no square overflows and no cosine changes, and their norms."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt(np.einsum("rd,rd->r", scaled, scaled))
