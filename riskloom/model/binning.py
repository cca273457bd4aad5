"""Feature binning for histogram-based tree training. Bin 0 is reserved for missing values."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.model.boosted_trees import NO_SPLIT, Trees
from riskloom.model.training_table import FEATURES, as_matrix, slice_batches

_FEATURES_PER_GROUP = 8


@dataclass(frozen=True)
class Bins:
    """Per-feature bins. ``borders`` holds the ascending upper edges, starting at bin 1 and ending with infinity."""

    borders: list[np.ndarray]

    @classmethod
    def fit(cls, sample_df: DataFrame, n_features: int, max_bins: int) -> "Bins":
        """Fit bin edges to a bounded sample of packed rows.

        Low-cardinality features use their distinct values as edges; all others use quantiles.
        """

        def transpose_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                values = as_matrix(batch[FEATURES]).T.ravel()
                features = np.arange(n_features)
                columns = pa.ListArray.from_arrays(
                    np.arange(n_features + 1) * batch.num_rows, values
                )
                yield pa.record_batch(
                    {
                        "part": features // _FEATURES_PER_GROUP,
                        "feature": features,
                        "values": columns,
                    }
                )

        def compute_edges(group: pa.Table) -> pa.Table:
            features, edges = group["feature"].to_numpy(), {}
            for feature in np.unique(features).tolist():
                values = (
                    group["values"]
                    .filter(features == feature)
                    .combine_chunks()
                    .flatten()
                    .to_numpy()
                )
                values = np.sort(values[values < np.inf])
                edges[feature] = np.unique(values)
                if len(edges[feature]) > max_bins:
                    edges[feature] = np.unique(
                        values[np.arange(1, max_bins) * len(values) // max_bins]
                    )
            return pa.table(
                {
                    "feature": list(edges),
                    "borders": pa.array(edges.values(), pa.list_(pa.float32())),
                }
            )

        df = sample_df.select(FEATURES).mapInArrow(
            transpose_batches, "part long, feature long, values array<float>"
        )
        bin_edges = dict(
            df.groupBy("part")
            .applyInArrow(compute_edges, "feature long, borders array<float>")
            .collect()
        )
        return cls(
            [
                np.array([*bin_edges.get(feature, []), np.inf], np.float32)
                for feature in range(n_features)
            ]
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """Each feature's offset in the concatenated bins of all features, followed by the total bin count."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.borders)])

    @cached_property
    def dtype(self) -> np.dtype:
        """The smallest integer type that can hold every bin index."""
        return np.min_scalar_type(max(map(len, self.borders)))

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Return the bin index of each value."""
        binned = np.empty(matrix.shape, self.dtype)
        for column, edges in enumerate(self.borders):
            binned[:, column] = np.where(
                np.isnan(matrix[:, column]),
                0,
                1 + np.searchsorted(edges, matrix[:, column]),
            )
        return binned

    def in_values(self, trees: Trees) -> Trees:
        """Convert the trees' thresholds from bin indices to feature values."""
        upper_edges = np.concatenate(
            [np.append(-np.inf, edges) for edges in self.borders]
        )
        is_split = trees.features != NO_SPLIT
        bin_indices = np.where(
            is_split, self.starts[trees.features] + trees.thresholds.astype(int), 0
        )
        return replace(
            trees, thresholds=np.where(is_split, upper_edges[bin_indices], 0.0)
        )
