"""Missing-value normalization and null-safe comparisons. The library treats only NULL as missing."""

from collections.abc import Iterable

from riskloom.functions.sql import Scalar, literal, quote


def nan_to_null(value: str) -> str:
    """Return a floating-point ``value`` with NaN replaced by NULL."""
    return f"nanvl({value}, NULL)"


def sentinel_to_null(value: str, sentinel: Scalar) -> str:
    """Return ``value`` with ``sentinel`` replaced by NULL."""
    return f"nullif({value}, {literal(sentinel)})"


def equals(value: str, constant: Scalar) -> str:
    """Return a null-safe equality check. The result is never NULL, and ``None`` matches NULL."""
    return f"(({value}) <=> {literal(constant)})"


def is_distinct_from(value: str, constant: Scalar) -> str:
    """Return a null-safe inequality check. Unlike ``<>``, it is true when only one operand is NULL."""
    return f"(NOT {equals(value, constant)})"


def all_not_null(columns: Iterable[str]) -> str:
    """Return a condition that is true when all the given columns are non-null."""
    return " AND ".join(f"{quote(name)} IS NOT NULL" for name in columns) or "true"
