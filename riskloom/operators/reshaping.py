"""Helpers for unioning DataFrames and unpivoting them from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from riskloom.functions.sql import Scalar, array_expr, literal, quote
from riskloom.operators.columns import with_columns

POSITION = "_position"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL and keeping duplicate rows."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(dfs: Mapping[Scalar, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, with each one's mapping key in a leading column ``tag_col``."""
    return union_all(
        df.selectExpr(f"{literal(key)} AS {quote(tag_col)}", "*")
        for key, df in dfs.items()
    )


def cast_array(columns: Sequence[str], value_type: str) -> str:
    """Return the expression for an array of the named columns, all cast to ``value_type``."""
    values_expr = array_expr(f"CAST({quote(name)} AS {value_type})" for name in columns)
    return f"CAST({values_expr} AS ARRAY<{value_type}>)"


def column_name_at(columns: Sequence[str], position: str) -> str:
    """Return the expression for the name in ``columns`` at the zero-based ``position``."""
    return f"string({array_expr(map(literal, columns))}[{position}])"


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    value_col: str,
    value_type: str,
) -> DataFrame:
    """Unpivot ``columns`` to one row per input row and column, with ``ids``, ``POSITION`` and ``value_col``.

    A position is much cheaper to group and sort by than a name; ``with_column_names`` restores the name afterwards.
    """
    return df.selectExpr(
        *map(quote, ids),
        f"posexplode({cast_array(columns, value_type)}) AS ({POSITION}, {quote(value_col)})",
    )


def with_column_names(
    df: DataFrame, columns: Sequence[str], name_col: str = "column_name"
) -> DataFrame:
    """Replace the ``POSITION`` from ``to_long`` with ``name_col``, which holds the matching name in ``columns``."""
    return with_columns(
        df, {POSITION: column_name_at(columns, POSITION)}
    ).withColumnRenamed(POSITION, name_col)
