"""Standard deviation and kurtosis across the columns of each row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.arithmetic import ratio
from riskloom.functions.rowwise import row_count, row_mean, row_sum
from riskloom.functions.sql import quote
from riskloom.operators.columns import with_columns

_SAMPLE_STD = f"CASE WHEN _n < 2 THEN NULL WHEN _constant THEN 0D ELSE sqrt({ratio('_m2', '_n - 1')}) END"

# The G2 estimator of Joanes and Gill (1998). Spark's built-in kurtosis aggregate has no bias correction.
_BIASED_EXCESS = f"{ratio('_n * _m4', '_m2 * _m2')} - 3"
_CORRECTED_EXCESS = ratio(
    f"((_n + 1) * ({_BIASED_EXCESS}) + 6) * (_n - 1)", "(_n - 2) * (_n - 3)"
)
_SAMPLE_KURTOSIS = (
    f"CASE WHEN _n < 4 THEN NULL WHEN _constant THEN 0D ELSE {_CORRECTED_EXCESS} END"
)


def with_row_moments(
    df: DataFrame,
    columns: Sequence[str],
    *,
    std_as: str | None = None,
    kurtosis_as: str | None = None,
) -> DataFrame:
    """Add the row-wise sample standard deviation and excess kurtosis of the non-null values in ``columns``.

    The standard deviation is NULL for fewer than two values and the kurtosis for fewer than four. Otherwise
    both are 0 if all values are equal. The mean is projected before the central moment sums, so the expressions
    grow linearly with the number of columns and stay within codegen limits.
    """
    values = [quote(name) for name in columns]
    padded_args = ", ".join([*values, "double(NULL)", "double(NULL)"])
    mean_df = with_columns(
        df,
        {
            "_n": f"double({row_count(values)})",
            "_mean": row_mean(values),
            "_constant": f"least({padded_args}) = greatest({padded_args})",
        },
    )
    squared_diffs = [f"power({value} - _mean, 2)" for value in values]
    moments_df = with_columns(
        mean_df,
        {
            "_m2": row_sum(squared_diffs),
            "_m4": row_sum([f"power({square}, 2)" for square in squared_diffs]),
        },
    )
    output_exprs = {
        name: expr
        for name, expr in ((std_as, _SAMPLE_STD), (kurtosis_as, _SAMPLE_KURTOSIS))
        if name
    }
    return with_columns(moments_df, output_exprs).drop(
        "_n", "_mean", "_constant", "_m2", "_m4"
    )
