"""Histogram-based split finding using the second-order gain of the log loss (Chen and Guestrin, 2016).

A histogram has three rows (gradient sum, Hessian sum and row count) and one column for each bin of every
feature.
"""

from typing import NamedTuple

import numpy as np

from riskloom.model.settings import BoostingSettings


class Split(NamedTuple):
    """A split that sends the bins of ``feature`` up to and including ``last_left_bin`` to the left child.

    ``left`` holds that child's gradient sum, Hessian sum and row count.
    """

    feature: int
    last_left_bin: int
    missing_right: bool
    left: np.ndarray


def node_sums(histogram: np.ndarray, bin_offsets: np.ndarray) -> np.ndarray:
    """Return a node's gradient sum, Hessian sum and row count."""
    return histogram[:, : bin_offsets[1]].sum(axis=1)


def leaf_value(sums: np.ndarray, settings: BoostingSettings) -> float:
    """Return a leaf's Newton step, scaled by the learning rate."""
    return (
        -settings.learning_rate
        * _soft_threshold_gradient(sums, settings)
        / _regularized_hessian(sums, settings)
    )


def find_best_split(
    histogram: np.ndarray,
    bin_offsets: np.ndarray,
    feature_mask: np.ndarray,
    settings: BoostingSettings,
) -> Split | None:
    """Return the best split on a feature in ``feature_mask``, or None if no gain exceeds ``min_split_gain``.

    Missing values are tried on both sides of every threshold, and alone against all non-missing values.
    Ties go to the first candidate.
    """
    total = node_sums(histogram, bin_offsets)[:, None, None]
    n_bins = np.diff(bin_offsets)
    bin_to_feature = np.repeat(np.arange(len(n_bins)), n_bins)
    adjusted_histogram = histogram.copy()
    adjusted_histogram[:, bin_offsets[1:-1]] -= total[:, 0]
    left_with_missing = adjusted_histogram.cumsum(axis=1)
    left = np.stack(
        [
            left_with_missing,
            left_with_missing
            - np.repeat(histogram[:, bin_offsets[:-1]], n_bins, axis=1),
        ],
        axis=1,
    )
    right = total - left

    is_valid = feature_mask[bin_to_feature] & (
        np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    )
    # A split that isolates missing values must send them right, since no threshold lies below every value.
    is_valid[:, bin_offsets[:-1]] = False
    gains = np.where(
        is_valid,
        _leaf_gain(left, settings)
        + _leaf_gain(right, settings)
        - _leaf_gain(total, settings),
        -np.inf,
    )
    missing_side, best_bin = np.unravel_index(np.argmax(gains), gains.shape)
    if gains[missing_side, best_bin] <= settings.min_split_gain:
        return None
    feature = bin_to_feature[best_bin]
    # If the node saw no missing values for this feature in training, default to the larger child.
    missing_right = (
        missing_side == 1
        if histogram[2, bin_offsets[feature]]
        else right[2, missing_side, best_bin] > left[2, missing_side, best_bin]
    )
    return Split(
        feature,
        best_bin - bin_offsets[feature],
        bool(missing_right),
        left[:, missing_side, best_bin],
    )


def _soft_threshold_gradient(
    sums: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    return sums[0] - np.clip(sums[0], -settings.l1, settings.l1)


def _regularized_hessian(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return sums[1] + max(settings.l2, 1e-9)


def _leaf_gain(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return _soft_threshold_gradient(sums, settings) ** 2 / _regularized_hessian(
        sums, settings
    )
