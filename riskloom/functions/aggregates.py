"""Builders for individual aggregate expressions and the named sets of aggregates used in feature tables.

Statistics ignore NULLs. With no values, sums and counts are 0 and all other statistics are NULL. If a segment
(``where``) matches no rows in a group, all its statistics are NULL, distinguishing "no such credits" from "no debt".
"""

from collections.abc import Iterable, Mapping, Sequence

from riskloom.functions.arithmetic import ratio
from riskloom.functions.missing import is_distinct_from
from riskloom.functions.sql import Expressions, quote

StatisticsSpec = Mapping[str, Sequence[str]]
"""The statistics to compute for each column, e.g. ``{"amt_credit": ["max", "mean"]}``."""

ROW_COUNT = "count(1)"

_SQL_TEMPLATES = {
    "min": "min({})",
    "max": "max({})",
    "mean": "avg({})",
    "sum": "sum({})",
    "var": "var_samp({})",
    "std": "var_samp({})",
    "size": ROW_COUNT,
    "count": "count({})",
    "nunique": "count(DISTINCT {})",
}
_ZERO_DEFAULT_STATISTICS = {"sum", "size", "count", "nunique"}


def count_where(condition: str) -> str:
    """Return the number of rows for which ``condition`` is true."""
    return f"{ROW_COUNT} FILTER (WHERE {condition})"


def statistic_expr(name: str, value: str, where: str | None = None) -> str:
    """Return the statistic ``name`` of ``value`` over the group, optionally filtered by ``where``."""
    if name not in _SQL_TEMPLATES:
        raise ValueError(
            f"Unknown statistic {name!r}; choose from {', '.join(_SQL_TEMPLATES)}"
        )
    expr = _SQL_TEMPLATES[name].format(value)
    if where:
        expr = f"{expr} FILTER (WHERE {where})"
    if name == "sum":
        expr = f"coalesce({expr}, 0)"
    elif name == "std":
        # Derive from the variance so that "std" and "var" share one aggregation buffer.
        expr = f"sqrt({expr})"
    if where and name in _ZERO_DEFAULT_STATISTICS:
        expr = f"if({count_where(where)} > 0, {expr}, NULL)"
    return expr


def total(value: str, where: str | None = None) -> str:
    """Return the sum of ``value``, or 0 if all values are NULL."""
    return statistic_expr("sum", value, where)


def mean_from_sum(
    value: str, where: str | None = None, counted: str | None = None
) -> str:
    """Return the mean of ``value`` as sum / count. Unlike ``avg``, this can share buffers with other aggregates.

    Values that are NULL in the same rows can share one count by passing the same ``counted`` expression.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return ratio(
        f"sum({value}){filter_clause}", f"count({counted or value}){filter_clause}"
    )


def segment_size(where: str | None) -> str:
    """Return the number of rows in a segment, or NULL if it is empty."""
    return statistic_expr("size", "1", where)


def fraction_where(condition: str) -> str:
    """Return the fraction of all rows for which ``condition`` is true."""
    return f"({count_where(condition)} / {ROW_COUNT})"


def count_nonzero(value: str) -> str:
    """Return the number of rows where ``value`` is not 0, including NULLs."""
    return count_where(is_distinct_from(value, 0))


def count_below(value: str, threshold: str) -> str:
    """Return the number of rows where ``value`` is below ``threshold``, excluding rows with a NULL operand."""
    return count_where(f"({value}) < ({threshold})")


def percent_below(value: str, threshold: str) -> str:
    """Return ``count_below`` as a percentage of all rows, including rows with a NULL operand."""
    return f"(100 * {count_below(value, threshold)} / {ROW_COUNT})"


def statistic_exprs(
    spec: StatisticsSpec, prefix: str = "", where: str | None = None
) -> dict[str, str]:
    """Return an expression for each statistic in ``spec``, named ``<prefix><column>_<statistic>``."""
    return {
        f"{prefix}{column}_{stat}": statistic_expr(stat, quote(column), where)
        for column, stats in spec.items()
        for stat in stats
    }


def means_from_sums(
    spec: StatisticsSpec, prefix: str = "", where: str | None = None
) -> dict[str, str]:
    """Return cheaper replacements for the means in ``statistic_exprs`` whose column is also summed."""
    return {
        f"{prefix}{column}_mean": mean_from_sum(quote(column), where)
        for column, stats in spec.items()
        if "mean" in stats and "sum" in stats
    }


def mean_exprs(columns: Iterable[str], prefix: str = "") -> dict[str, str]:
    """Return the mean of every column, named ``<prefix><column>``."""
    return {
        f"{prefix}{column}": statistic_expr("mean", quote(column)) for column in columns
    }


def fraction_exprs(
    conditions: Expressions, prefix: str = "", suffix: str = ""
) -> dict[str, str]:
    """Return the fraction of rows matching each condition, named ``<prefix><name><suffix>``."""
    return {
        f"{prefix}{name}{suffix}": fraction_where(condition)
        for name, condition in conditions.items()
    }


def counts(conditions: Expressions) -> dict[str, str]:
    """Return the number of rows matching each condition, equivalent to a zero-filled pivot."""
    return {name: count_where(condition) for name, condition in conditions.items()}
