"""Fitted tree ensembles stored as plain arrays that can be sliced, saved as JSON and sent to executors for scoring."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.model.training_table import FEATURES, as_matrix

NO_SPLIT = -1

_TREES_PER_BATCH = 100


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of equal depth, one array row per tree. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A row goes right if its value for ``features`` exceeds ``thresholds``, or is missing and ``missing_right`` is set.
    At a ``NO_SPLIT`` node it always goes left. ``log_odds`` holds each leaf's contribution to a row's score.
    """

    features: np.ndarray
    thresholds: np.ndarray
    missing_right: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def blank(cls, n_trees: int, depth: int) -> "Trees":
        """Return trees with no splits and all leaf values set to zero."""
        shape = (n_trees, 2**depth - 1)
        return cls(
            np.full(shape, NO_SPLIT),
            np.zeros(shape),
            np.zeros(shape, bool),
            np.zeros((n_trees, 2**depth)),
        )

    def __len__(self) -> int:
        return len(self.features)

    def __getitem__(self, index: slice) -> "Trees":
        return Trees(*(getattr(self, field.name)[index] for field in fields(self)))

    def descend(self, matrix: np.ndarray, depth: int) -> np.ndarray:
        """Return each row's node position at ``depth`` in each tree, counted from the left.

        ``matrix`` holds feature values with NaN for missing, or bin indices with 0 for missing.
        """
        trees = np.arange(len(self))
        nodes = np.zeros((len(matrix), len(self)), np.intp)
        for _ in range(depth):
            features = self.features[trees, nodes]
            values = np.take_along_axis(matrix, features, axis=1)
            is_missing = np.isnan(values) if matrix.dtype.kind == "f" else values == 0
            goes_right = np.where(
                is_missing,
                self.missing_right[trees, nodes],
                values > self.thresholds[trees, nodes],
            )
            nodes = 2 * nodes + 1 + (goes_right & (features != NO_SPLIT))
        return nodes - (2**depth - 1)

    def stages(self, matrix: np.ndarray, initial_scores: np.ndarray) -> np.ndarray:
        """Return each row's initial score, followed by its cumulative score after each tree."""
        leaves = self.descend(matrix, self.features.shape[1].bit_length())
        return np.column_stack(
            [initial_scores, self.log_odds[np.arange(len(self)), leaves]]
        ).cumsum(axis=1)


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier whose log-odds of label 1 are ``base`` (the training prior) plus one leaf value per tree."""

    features: list[str]
    base: float
    trees: Trees

    @classmethod
    def from_document(cls, document: dict) -> "BoostedTrees":
        """Deserialize a model from the output of ``to_document``."""
        trees = Trees(
            **{name: np.array(values) for name, values in document["trees"].items()}
        )
        return cls(document["features"], document["base"], trees)

    def to_document(self) -> dict:
        """Serialize the model, including its missing-value handling, to a plain dict."""
        trees = {
            field.name: getattr(self.trees, field.name).tolist()
            for field in fields(self.trees)
        }
        return {"features": self.features, "base": self.base, "trees": trees}

    def cut(self, n_trees: int) -> "BoostedTrees":
        """Return the ensemble truncated to its first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees])

    def splits(self) -> list[list[str]]:
        """Return the features that each tree splits on, in level order."""
        return [
            [self.features[index] for index in tree if index != NO_SPLIT]
            for tree in self.trees.features.tolist()
        ]

    def split_counts(self) -> Counter[str]:
        """Return the number of splits on each feature."""
        return Counter(feature for tree in self.splits() for feature in tree)

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values."""
        scores = np.full(len(matrix), self.base)
        for start in range(0, len(self.trees), _TREES_PER_BATCH):
            scores = self.trees[start : start + _TREES_PER_BATCH].stages(
                matrix, scores
            )[:, -1]
        return to_probability(scores)


def to_probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert ``log_odds`` to probabilities with the logistic function."""
    return np.exp(-np.logaddexp(0, -log_odds))


def predict_probabilities(models: Sequence[BoostedTrees]) -> Column:
    """Return an array column with each model's probability for a packed row. Supports streaming DataFrames."""

    @F.arrow_udf("array<double>")
    def predict(packed_features: pa.Array) -> pa.Array:
        matrix = as_matrix(packed_features)
        probabilities = np.column_stack(
            [model.probabilities(matrix) for model in models]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * len(models), probabilities.ravel()
        )

    return predict(FEATURES)


def predict_with_selected_model(
    models: Mapping[int, BoostedTrees], model_key_col: str
) -> Column:
    """Predict each packed row's probability using the model selected by its ``model_key_col`` value."""

    @F.arrow_udf("double")
    def predict(packed_features: pa.Array, model_keys: pa.Array) -> pa.Array:
        matrix = as_matrix(packed_features)
        probabilities = np.zeros(len(packed_features))
        for key, model in models.items():
            mask = model_keys.to_numpy() == key
            probabilities[mask] = model.probabilities(matrix[mask])
        return pa.array(probabilities)

    return predict(FEATURES, model_key_col)
