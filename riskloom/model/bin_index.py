"""Inverted index from bins to rows, for computing the histograms of many models and nodes in one scan.

Each row's gradient, Hessian and count are packed into bit fields of one integer. The fields are wide enough to hold
the sum over a run of rows, so summing a run takes one addition per row and is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from riskloom.model.boosted_trees import NO_SPLIT, Trees

_QUANTIZATION_SCALE = 2**20
_RUN_ROWS = 64
_CURVATURE_SHIFT, _GRADIENT_SHIFT = 7, 32
_TERMS_PER_BATCH = 2**16


def pack_terms(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Quantize and pack each row's histogram contribution. Gradients must be in [-1, 1] and Hessians in [0, 1/4]."""
    gradients, hessians = (
        np.rint(values * _QUANTIZATION_SCALE).astype(np.int64)
        for values in (gradients, hessians)
    )
    return (gradients << _GRADIENT_SHIFT) + (hessians << _CURVATURE_SHIFT) + 1


def dequantize(sums: np.ndarray) -> np.ndarray:
    """Convert the integer output of ``BinIndex.sums`` to floating-point histograms."""
    return sums / np.array([[_QUANTIZATION_SCALE], [_QUANTIZATION_SCALE], [1]])


@dataclass(frozen=True)
class BinIndex:
    """Index of ``n_rows`` rows by bin. Bins are numbered across all features, with per-feature offsets in ``starts``.

    Each column of ``runs`` holds row indices for one bin, padded with ``n_rows``. ``first_runs`` gives each bin's first
    column. Each feature's most frequent bin (``fullest``) is not stored: it implicitly holds all remaining rows.
    """

    n_rows: int
    starts: np.ndarray
    fullest: np.ndarray
    first_runs: np.ndarray
    runs: np.ndarray
    _columns: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def build(cls, binned: np.ndarray, starts: np.ndarray) -> "BinIndex":
        """Build the index from a matrix of bin indices with one column per feature."""
        n_rows = len(binned)
        most_frequent_bins = []
        n_runs = [[0]]
        runs = []
        for feature, n_bins in enumerate(np.diff(starts)):
            bins = np.ascontiguousarray(binned[:, feature])
            counts = np.bincount(bins, minlength=n_bins)
            most_frequent_bins.append(int(counts.argmax()))
            counts[most_frequent_bins[-1]] = 0
            rows = np.flatnonzero(bins != most_frequent_bins[-1])
            padding = -counts % _RUN_ROWS
            positions = np.arange(len(rows)) + np.repeat(
                padding.cumsum() - padding, counts
            )
            padded_rows = np.full(
                len(rows) + padding.sum(), n_rows, np.min_scalar_type(n_rows)
            )
            padded_rows[positions] = rows[np.argsort(bins[rows], kind="stable")]
            runs.append(padded_rows)
            n_runs.append((counts + padding) // _RUN_ROWS)
        first_runs = np.concatenate(n_runs).cumsum(dtype=np.int32)
        runs = np.concatenate(runs).reshape(-1, _RUN_ROWS).T.copy()
        return cls(n_rows, starts, starts[:-1] + most_frequent_bins, first_runs, runs)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return per-bin gradient, Hessian and count sums for each vector in ``terms``.

        Each vector has one entry per indexed row: its ``pack_terms`` value, or 0 to exclude it.
        """
        row_terms = np.zeros((self.n_rows + 1, len(terms)), np.int64)
        row_terms[:-1] = terms.T
        run_sums = np.empty((self.runs.shape[1], len(terms)), np.int64)
        batch_size = max(_TERMS_PER_BATCH // (_RUN_ROWS * len(terms)), 1)
        for start in range(0, len(run_sums), batch_size):
            batch = slice(start, start + batch_size)
            np.add.reduce(
                row_terms.take(self.runs[:, batch], axis=0, mode="clip"),
                out=run_sums[batch],
            )

        stored_bins = np.flatnonzero(np.diff(self.first_runs))
        sums = np.zeros((3, self.starts[-1], len(terms)), np.int64)
        for bin_sums, run_values, row_values in zip(
            sums, _unpack(run_sums), _unpack(terms), strict=True
        ):
            bin_sums[stored_bins] = np.add.reduceat(
                run_values, self.first_runs[stored_bins]
            )
            bin_sums[self.fullest] = row_values.sum(axis=1) - np.add.reduceat(
                bin_sums, self.starts[:-1]
            )
        return sums.transpose(2, 0, 1)

    def descend(self, trees: Trees, depth: int) -> Iterator[np.ndarray]:
        """Yield, per tree, each row's node position at ``depth``. The trees must use bin indices as thresholds."""
        for tree in zip(
            trees.features.tolist(),
            trees.thresholds.tolist(),
            trees.missing_right.tolist(),
            strict=True,
        ):
            splits = list(zip(*tree, strict=True))
            nodes = np.zeros(self.n_rows, np.min_scalar_type(2**depth))
            for level in range(depth):
                children = 2 * nodes
                level_splits = splits[2**level - 1 : 2 ** (level + 1) - 1]
                for position, (feature, threshold, missing_right) in enumerate(
                    level_splits
                ):
                    if feature != NO_SPLIT:
                        bins = self._column(feature)
                        goes_right = bins > int(threshold)
                        if missing_right:
                            goes_right |= bins == 0
                        children += goes_right & (nodes == position)
                nodes = children
            yield nodes

    def steps(self, trees: Trees) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the score of every row."""
        return map(
            np.take,
            trees.log_odds,
            self.descend(trees, trees.features.shape[1].bit_length()),
        )

    def _column(self, feature: int) -> np.ndarray:
        if feature not in self._columns:
            start, end = self.starts[feature : feature + 2]
            first_runs = self.first_runs[start : end + 1]
            bins = np.full(
                self.n_rows + 1,
                self.fullest[feature] - start,
                np.min_scalar_type(end - start),
            )
            rows = self.runs[:, first_runs[0] : first_runs[-1]].astype(np.intp)
            bins[rows] = np.arange(end - start, dtype=bins.dtype).repeat(
                np.diff(first_runs)
            )
            self._columns[feature] = bins[:-1]
        return self._columns[feature]


def _unpack(terms: np.ndarray) -> Iterator[np.ndarray]:
    yield terms >> _GRADIENT_SHIFT
    yield (terms & (2**_GRADIENT_SHIFT - 1)) >> _CURVATURE_SHIFT
    yield terms & (2**_CURVATURE_SHIFT - 1)
