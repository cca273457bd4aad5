"""Selecting, deriving and renaming columns. Each call is a single projection, however wide the table."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from riskloom.functions.sql import Expressions, alias_expressions, quote


def columns_of_type(
    df: DataFrame, *types: type[DataType], without: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns that have one of ``types``, in schema order."""
    excluded = set(without)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in excluded
    ]


def string_columns(df: DataFrame, without: Iterable[str] = ()) -> list[str]:
    """Return the names of the string (categorical) columns."""
    return columns_of_type(df, StringType, without=without)


def numeric_columns(df: DataFrame, without: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return columns_of_type(df, NumericType, without=without)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN."""
    return columns_of_type(df, DoubleType, FloatType)


def columns_except(df: DataFrame, without: Iterable[str]) -> list[str]:
    """Return the column names not in ``without``, e.g. to list features by excluding the keys and the label."""
    return columns_of_type(df, DataType, without=without)


def names_containing(
    names: Iterable[str], substring: str, but_not: str | None = None
) -> list[str]:
    """Return the names that contain ``substring`` and do not contain ``but_not``."""
    return [
        name
        for name in names
        if substring in name and not (but_not and but_not in name)
    ]


def require_distinct(names: Iterable[str]) -> None:
    """Raise on duplicate column names. As in Spark, the comparison is case-insensitive."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"These column names occur more than once: {', '.join(duplicates)}"
        )


def project(df: DataFrame, *selections: Iterable[str] | Expressions) -> DataFrame:
    """Select columns in the given order. Each selection is a list of names or a mapping of named expressions."""
    select_exprs: list[str] = []
    for selection in selections:
        select_exprs += (
            alias_expressions(selection)
            if isinstance(selection, Mapping)
            else map(quote, selection)
        )
    return df.selectExpr(*select_exprs)


def with_columns(df: DataFrame, expressions: Expressions) -> DataFrame:
    """Replace existing columns in their positions and append new ones. Expressions resolve against the input."""
    if not expressions:
        return df
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *alias_expressions(expressions))
    return project(df, {**{name: quote(name) for name in df.columns}, **expressions})


def with_prefix(df: DataFrame, prefix: str, without: Iterable[str] = ()) -> DataFrame:
    """Add ``prefix`` to every column name except those in ``without``, which are usually the keys."""
    excluded = set(without)
    return df.toDF(
        *(name if name in excluded else prefix + name for name in df.columns)
    )
