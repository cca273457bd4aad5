"""Conversion of a wide feature table to the model's input format: one feature array per row."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import array_expr, quote
from riskloom.operators.columns import columns_except, project, with_columns
from riskloom.operators.folds import FOLD
from riskloom.operators.reshaping import cast_array
from riskloom.sources.workspace import checkpoint

FEATURES = "features"

_SLICE_ROWS = 2000


def pack_features(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and the array column ``FEATURES``. NULL and NaN stay missing, and no row is dropped.

    Casting to single precision also masks rounding differences in sums, which depend on summation order.
    """
    return project(df, keep_cols, {FEATURES: cast_array(features, "FLOAT")})


def as_matrix(feature_arrays: pa.Array) -> np.ndarray:
    """Convert a batch of ``FEATURES`` to a matrix of shape (n_rows, n_features), with NaN for missing values."""
    return (
        feature_arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(feature_arrays), -1)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = _SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_rows`` rows, to limit the memory used by copies of wide rows."""
    for batch in batches:
        for offset in range(0, batch.num_rows, max_rows):
            yield batch.slice(offset, max_rows)


@dataclass(frozen=True)
class TrainingTable:
    """Checkpointed ``rows`` of ``ids``, ``label``, ``fold`` and an array of ``features``.

    Unlabelled rows have no fold. Training and scoring read this table instead of recomputing the feature joins.
    """

    rows: DataFrame
    ids: list[str]
    label: str
    features: list[str]

    @classmethod
    def build(
        cls,
        matrix_df: DataFrame,
        folds_df: DataFrame | None,
        ids: Sequence[str],
        label: str,
    ) -> "TrainingTable":
        """Build a training table using all columns of ``matrix_df`` except ``ids`` and ``label`` as features.

        ``folds_df`` gives the fold of each labelled row and is joined on whichever ``ids`` it contains. If it is
        None, no rows are held out.
        """
        features = columns_except(matrix_df, [*ids, label])
        if not features:
            raise ValueError("The matrix has no feature to train on")
        packed_df = pack_features(matrix_df, features, [*ids, label])
        if folds_df is None:
            packed_df = with_columns(packed_df, {FOLD: "0"})
        else:
            join_keys = [name for name in ids if name in folds_df.columns]
            packed_df = packed_df.join(
                project(folds_df, [*join_keys, FOLD]).hint("merge"), join_keys, "left"
            )
        packed_df = with_columns(
            packed_df, {FOLD: f"if({quote(label)} IS NULL, NULL, {FOLD})"}
        )
        return cls(checkpoint(packed_df), list(ids), label, features)

    def dealt_rows(self) -> DataFrame:
        """Return the rows assigned to a fold."""
        return self.rows.filter(f"{FOLD} IS NOT NULL")

    def with_features(self, features: Sequence[str]) -> "TrainingTable":
        """Return the same rows and folds with only the given features."""
        features_expr = array_expr(
            f"{FEATURES}[{self.features.index(name)}]" for name in features
        )
        return replace(
            self,
            rows=with_columns(self.rows, {FEATURES: features_expr}),
            features=list(features),
        )
