"""Row filters and missing value handling."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.aggregates import mean_exprs
from riskloom.functions.missing import is_distinct_from, nan_to_null, sentinel_to_null
from riskloom.functions.rowwise import strict_sum
from riskloom.functions.sql import Scalar, literal, quote
from riskloom.operators.columns import floating_columns, with_columns
from riskloom.operators.rollup import aggregate


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace every NaN with NULL. Spark would otherwise treat NaN as greater than any other number."""
    return with_columns(
        df, {name: nan_to_null(quote(name)) for name in floating_columns(df)}
    )


def replace_sentinel_with_null(
    df: DataFrame, columns: Iterable[str], sentinel: Scalar
) -> DataFrame:
    """Replace ``sentinel`` with NULL in the given columns."""
    return with_columns(
        df, {name: sentinel_to_null(quote(name), sentinel) for name in columns}
    )


def exclude_value(df: DataFrame, column: str, value: Scalar) -> DataFrame:
    """Drop the rows where ``column`` equals ``value``. Rows where it is NULL are kept."""
    return df.filter(is_distinct_from(quote(column), value))


def split_labelled(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into labelled and unlabelled rows."""
    return df.filter(f"{quote(label_col)} IS NOT NULL"), df.filter(
        f"{quote(label_col)} IS NULL"
    )


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the mean of each column in a single scan, with ``None`` for an all-NULL column."""
    return aggregate(df, [], mean_exprs(columns)).first().asDict()


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, Scalar], count_as: str | None = None
) -> DataFrame:
    """Fill each column's NULLs from ``fill_values``. ``count_as`` adds a per-row count of imputed values."""
    non_null_values = {
        name: value for name, value in fill_values.items() if value is not None
    }
    fill_exprs = {
        name: f"coalesce({quote(name)}, {literal(value)})"
        for name, value in non_null_values.items()
    }
    if count_as:
        fill_exprs[count_as] = strict_sum(
            [f"int({quote(name)} IS NULL)" for name in non_null_values]
        )
    return with_columns(df, fill_exprs)
