"""Classifier hyperparameters."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. The defaults train many shallow trees with a small learning rate.

    ``patience`` is the number of boosting rounds without a validation AUC improvement before training stops.
    Each tree samples ``feature_fraction`` of the features and ``row_fraction`` of the rows. ``l1`` and ``l2``
    regularise leaf values. Features are binned at ``max_bins`` quantiles estimated from about ``bin_sample_rows``
    rows; training still uses all rows.
    """

    max_rounds: int = 10_000
    learning_rate: float = 0.01
    max_depth: int = 2
    patience: int = 100
    feature_fraction: float = 0.9
    row_fraction: float = 1.0
    min_leaf_rows: int = 39
    min_split_gain: float = 0.02
    l1: float = 0.04
    l2: float = 0.07
    max_bins: int = 32
    bin_sample_rows: int = 200_000
    seed: int = 123

    def __post_init__(self):
        if min(self.max_rounds, self.patience, self.max_depth, self.min_leaf_rows) < 1:
            raise ValueError(
                "max_rounds, patience, max_depth and min_leaf_rows must be at least 1"
            )
