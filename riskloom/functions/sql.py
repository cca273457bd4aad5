"""Helpers for safely embedding identifiers and literals in Spark SQL strings."""

import math
import re
from collections.abc import Iterable, Mapping

Scalar = str | int | float | bool | None
Expressions = Mapping[str, str]
"""SQL expressions keyed by output column name, in output order."""

_SAFE_TEXT_PATTERN = re.compile(r"[A-Za-z0-9_ .,:-]*")


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Return a SQL literal that evaluates to exactly ``value``.

    Strings with special characters are hex-encoded so escape settings and ``${...}`` substitution cannot alter them.
    """
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    if _SAFE_TEXT_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def array_expr(items: Iterable[str]) -> str:
    """Return an array of the given expressions."""
    return f"array({', '.join(items)})"


def struct_of(fields: Expressions) -> str:
    """Return a struct with the given fields."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def explode_rows_expr(rows: Iterable[Expressions]) -> str:
    """Return a generator expression that explodes each input row into ``rows``, which must share a schema."""
    return f"inline({array_expr(map(struct_of, rows))})"


def alias_expressions(expressions: Expressions) -> list[str]:
    """Return ``expression AS name`` for every entry."""
    return [f"{value} AS {quote(name)}" for name, value in expressions.items()]


def over(partition_by: Iterable[str], order_by: Iterable[str] = ()) -> str:
    """Return an ``OVER`` clause for the given columns. With ``order_by``, the window frame ends at the current row."""
    partition_sql = ", ".join(map(quote, partition_by))
    order_sql = ", ".join(map(quote, order_by))
    clauses = [
        f"PARTITION BY {partition_sql}" if partition_sql else "",
        f"ORDER BY {order_sql} ROWS UNBOUNDED PRECEDING" if order_sql else "",
    ]
    return f"OVER ({' '.join(clauses)})"
