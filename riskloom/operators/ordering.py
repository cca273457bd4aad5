"""Exact running totals over groups too large for one task.

A window over a whole group sorts it in a single task. Here the value range is split into buckets of similar
size, each bucket is sorted independently, and the totals of the preceding buckets are added as an offset.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT
from riskloom.functions.sql import array_expr, literal, over, quote
from riskloom.operators.columns import project, with_columns
from riskloom.operators.rollup import MERGE_GROUP, aggregate
from riskloom.session import shuffle_partitions

BUCKET = "_bucket"

_BUCKETS_PER_PARTITION = 8
_MAX_BUCKETS = 20_000
_BORDER_SAMPLE = 0.01


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets needed to roughly balance the load across shuffle partitions."""
    return min(_BUCKETS_PER_PARTITION * shuffle_partitions(spark), _MAX_BUCKETS)


def fit_bucketizer(df: DataFrame, column: str) -> Bucketizer:
    """Return a transformer that adds a ``BUCKET`` index, which increases with the double ``column``.

    As in range partitioning, the boundaries are quantiles of a sample. They only affect load balancing:
    every row gets a bucket, and results do not depend on the assignment.
    """
    n_buckets = get_bucket_count(df.sparkSession)
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    sketch_expr = f"percentile_approx({quote(column)}, {array_expr(map(literal, probabilities))}, {2 * n_buckets})"
    sample = with_columns(
        project(df, [column]).sample(_BORDER_SAMPLE, seed=0), MERGE_GROUP
    )
    # This collects at most one row per merge group, regardless of table size.
    partials = aggregate(
        sample, list(MERGE_GROUP), {"quantiles": sketch_expr, "n_rows": ROW_COUNT}
    ).collect()

    boundaries = {0.0}
    if partials:
        values = np.concatenate([row.quantiles for row in partials])
        weights = np.repeat([row.n_rows for row in partials], len(probabilities))
        merged_quantiles = np.quantile(
            values, probabilities, weights=weights, method="inverted_cdf"
        )
        boundaries.update(merged_quantiles[np.isfinite(merged_quantiles)].tolist())
    return Bucketizer(
        splits=[-math.inf, *sorted(boundaries), math.inf],
        inputCol=column,
        outputCol=BUCKET,
    )


def with_running_totals(
    df: DataFrame, groups: Sequence[str], order_by: str, weights: Sequence[str]
) -> DataFrame:
    """Add ``running_<weight>`` (including the current row) and ``total_<weight>`` within each group.

    ``df`` must have one row per group and value of ``order_by``, with the ``BUCKET`` of that value. Rows with
    a NULL in ``groups`` are dropped.
    """
    bucket_keys = [BUCKET, *groups]
    bucket_totals = aggregate(
        df, bucket_keys, {name: f"sum({quote(name)})" for name in weights}
    )
    offset_exprs, running_exprs = {}, {}
    for name in weights:
        weight = quote(name)
        offset_col = f"_before_{name}"
        offset_exprs[offset_col] = f"sum({weight}) {over(groups, [BUCKET])} - {weight}"
        offset_exprs[f"total_{name}"] = f"sum({weight}) {over(groups)}"
        running_exprs[f"running_{name}"] = (
            f"{quote(offset_col)} + sum({weight}) {over(bucket_keys, [order_by])}"
        )
    joined = df.join(project(bucket_totals, bucket_keys, offset_exprs), bucket_keys)
    return with_columns(joined, running_exprs).drop(
        BUCKET, *(f"_before_{name}" for name in weights)
    )
