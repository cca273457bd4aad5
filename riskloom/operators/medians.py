"""Exact medians per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.aggregates import ROW_COUNT
from riskloom.functions.missing import all_not_null
from riskloom.functions.sql import Expressions, quote
from riskloom.operators.columns import project
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import fit_bucketizer, with_running_totals
from riskloom.operators.reshaping import POSITION, to_long
from riskloom.operators.rollup import aggregate, roll_up
from riskloom.sources.workspace import materialize

MAX_ROWS_IN_MEMORY = 100_000


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    values: Expressions,
    max_rows_in_memory: int = MAX_ROWS_IN_MEMORY,
) -> DataFrame:
    """Return ``n_rows`` and the exact median of each expression in ``values`` for every non-null key.

    Missing values are ignored, and an even count gives the mean of the middle two. The median aggregate buffers
    its group in memory, so it is only used for groups of at most ``max_rows_in_memory`` rows. Larger groups use
    a distributed ranking.
    """
    double_exprs = {name: f"double({value})" for name, value in values.items()}
    values_df = project(df.filter(all_not_null(keys)), keys, double_exprs)
    large_groups = aggregate(values_df, keys, {"n_rows": ROW_COUNT}).filter(
        f"n_rows > {max_rows_in_memory}"
    )
    if large_groups.isEmpty():
        return _compute_medians_in_memory(values_df, keys, list(values))

    large_groups = materialize(large_groups)
    flagged_df = join_lookup(values_df, large_groups, keys)
    small_medians = _compute_medians_in_memory(
        flagged_df.filter("n_rows IS NULL"), keys, list(values)
    )
    large_medians = _medians_by_rank(
        flagged_df.filter("n_rows IS NOT NULL"), keys, list(values)
    )
    return small_medians.unionByName(
        large_groups.join(large_medians, list(keys), "left")
    )


def _compute_medians_in_memory(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return aggregate(
        df,
        keys,
        {"n_rows": ROW_COUNT},
        {name: f"median({quote(name)})" for name in columns},
    )


def _medians_by_rank(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    groups = [*keys, POSITION]
    long_df = to_long(df, keys, columns, "_value", "DOUBLE")
    counts = materialize(roll_up(long_df, [*groups, "_value"], {"copies": ROW_COUNT}))
    ranked = with_running_totals(
        fit_bucketizer(counts, "_value").transform(counts), groups, "_value", ["copies"]
    )
    # Keep the one or two middle values, which have at most half of the group on either side.
    middle_values = ranked.filter(
        "total_copies BETWEEN 2 * (running_copies - copies) AND 2 * running_copies"
    )
    median_exprs = {
        name: f"avg(_value) FILTER (WHERE {POSITION} = {index})"
        for index, name in enumerate(columns)
    }
    return aggregate(middle_values, keys, median_exprs)
