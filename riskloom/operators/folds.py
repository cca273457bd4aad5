"""Cross-validation fold assignment by key hash, so that results do not depend on partitioning."""

from collections import Counter

from pyspark.sql import DataFrame

from riskloom.functions.aggregates import ROW_COUNT
from riskloom.functions.missing import equals
from riskloom.functions.sql import array_expr, over, quote
from riskloom.operators.columns import with_columns
from riskloom.operators.ordering import BUCKET, get_bucket_count
from riskloom.operators.rollup import aggregate
from riskloom.session import collect_bounded

FOLD = "fold"
FOLDS = 5
POOLED = 0
"""The fold number that reports use for results pooled across all folds."""

# Default seeds for unstratified and stratified folds.
SHUFFLE_SEED = 123
STRATIFIED_SEED = 321

_MAX_CLASSES = 50


def assign_folds(
    df: DataFrame,
    key: str,
    n_folds: int = FOLDS,
    *,
    stratify_by: str | None = None,
    seed: int | None = None,
    size_as: str | None = None,
) -> DataFrame:
    """Add a pseudorandom, 1-based ``fold``. Fold sizes differ by at most one, with the larger folds first.

    With ``stratify_by``, each class is also balanced to within one row. ``size_as`` adds the fold's size.

    Rows are assigned round-robin, ordered by class and hashed ``key``. To avoid a global sort in one task,
    each hash bucket numbers its own rows, offset by the row count of the preceding buckets.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    if seed is None:
        seed = STRATIFIED_SEED if stratify_by else SHUFFLE_SEED
    n_buckets = get_bucket_count(df.sparkSession)
    hash_expr = f"shiftrightunsigned(xxhash64({seed}L, string({quote(key)})), 16)"
    bucketed_df = with_columns(
        df,
        {
            "_class": quote(stratify_by) if stratify_by else "0",
            "_draw": hash_expr,
            BUCKET: f"int(shiftright({hash_expr} * {n_buckets}, 48))",
        },
    )
    partition_cols = ["_class", BUCKET]
    count_rows = collect_bounded(
        aggregate(bucketed_df, partition_cols, {"n_rows": ROW_COUNT}),
        _MAX_CLASSES * n_buckets,
        "buckets of all classes",
    )
    bucket_sizes = Counter(
        {(label, bucket): n_rows for label, bucket, n_rows in count_rows}
    )

    row_index = f"{_bucket_offset_expr(bucket_sizes, n_buckets)} + row_number() {over(partition_cols, ['_draw', key])} - 1"
    assigned_df = with_columns(
        bucketed_df, {FOLD: f"int(({row_index}) % {n_folds}) + 1"}
    ).drop(*partition_cols, "_draw")
    if not size_as:
        return assigned_df
    base_size, n_larger_folds = divmod(bucket_sizes.total(), n_folds)
    return with_columns(
        assigned_df, {size_as: f"{base_size}L + int({FOLD} <= {n_larger_folds})"}
    )


def _bucket_offset_expr(bucket_sizes: Counter, n_buckets: int) -> str:
    """Return an expression for the number of rows that precede a row's class and bucket."""
    branches, offset = [], 0
    for label in sorted({label for label, _ in bucket_sizes}, key=str):
        bucket_offsets = []
        for bucket in range(n_buckets):
            bucket_offsets.append(f"{offset}L")
            offset += bucket_sizes[label, bucket]
        branches.append(
            f"WHEN {equals('_class', label)} THEN {array_expr(bucket_offsets)}[{BUCKET}]"
        )
    return f"CASE {' '.join(branches)} END" if branches else "0"


def assign_stable_folds(
    df: DataFrame, key: str, n_folds: int = FOLDS, seed: int = SHUFFLE_SEED
) -> DataFrame:
    """Add a ``fold`` that depends only on the row's key, so adding rows never changes existing assignments.

    Fold sizes are only roughly equal. The hash is MD5, so that any database can reproduce the folds.
    """
    hash_expr = (
        f"bigint(conv(left(md5(concat('{seed}:', string({quote(key)}))), 15), 16, 10))"
    )
    return with_columns(df, {FOLD: f"int({hash_expr} % {n_folds}) + 1"})


def assign_remainder_folds(df: DataFrame, key: str, n_folds: int = FOLDS) -> DataFrame:
    """Add a ``fold`` from an integer key modulo ``n_folds``. This is sufficient when no model is fitted."""
    return with_columns(df, {FOLD: f"int(pmod({quote(key)}, {n_folds})) + 1"})


def split_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training rows and the validation rows of ``fold``. Rows without a fold are in neither."""
    return df.filter(f"{FOLD} <> {fold}"), df.filter(f"{FOLD} = {fold}")


def explode_fold_roles(df: DataFrame, n_folds: int) -> DataFrame:
    """Repeat each row for every fold, setting ``used_for`` to 'valid' in its assigned fold and 'train' in the others."""
    exploded_df = df.withColumnRenamed(FOLD, "_home").selectExpr(
        f"explode(sequence(1, {n_folds})) AS {FOLD}", "*"
    )
    return with_columns(
        exploded_df, {"used_for": f"if({FOLD} = _home, 'valid', 'train')"}
    ).drop("_home")


def with_pooled_fold(df: DataFrame) -> DataFrame:
    """Duplicate each row into the ``POOLED`` fold, so that one pass gives per-fold and pooled results."""
    return with_columns(df, {FOLD: f"explode(array({FOLD}, {POOLED}))"})
