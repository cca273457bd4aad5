"""Encoding expressions and column names for categorical values."""

import hashlib
import re
from collections.abc import Mapping, Sequence

from riskloom.functions.missing import equals
from riskloom.functions.sql import Scalar, literal, quote

Categories = Mapping[str, Sequence[str]]
"""The non-null values of each categorical column."""

UNKNOWN_CODE = -1
NULL_LABEL = "nan"

_MAX_LABEL_LENGTH = 40
_SENTENCE_CASE = re.compile(r"[A-Z0-9][a-z0-9]*( [a-z0-9]+)*")


def category_label(value: str | None) -> str:
    """Convert ``value`` to a short, lowercase ASCII label for use in column names.

    Plain sentence-case values become snake case, e.g. "Term loan" becomes ``term_loan``. Normalizing other values
    loses information (case, spaces, punctuation, length), so a hash of the original text is appended.
    The label depends only on the value, so adding a category never renames an existing column.
    """
    if value is None:
        return NULL_LABEL
    slug = "_".join(re.findall(r"[a-z0-9]+", value.lower()))
    if (
        _SENTENCE_CASE.fullmatch(value)
        and len(slug) <= _MAX_LABEL_LENGTH
        and slug != NULL_LABEL
    ):
        return slug
    return (
        f"{slug[:_MAX_LABEL_LENGTH]}__{hashlib.sha256(value.encode()).hexdigest()[:8]}"
    )


def build_indicator_conditions(
    categories: Categories,
    *,
    with_null: bool,
    prefixes: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Return one condition per category, named ``<column or its prefix>_<label>``.

    ``with_null`` adds a NULL indicator for every column. Conditions never evaluate to NULL.
    """
    conditions = {}
    for column, values in categories.items():
        for value in [*values, None] if with_null else values:
            name = f"{(prefixes or {}).get(column, column)}_{category_label(value)}"
            if name in conditions:
                raise ValueError(
                    f"Two categories would share the column {name}; give one column a prefix"
                )
            conditions[name] = equals(quote(column), value)
    return conditions


def map_values(value: str, mapping: Mapping[str, Scalar], result_type: str) -> str:
    """Look up ``value`` in ``mapping``, returning NULL for unmapped values."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    lookup = f"CASE {value} {branches} END" if branches else "NULL"
    return f"CAST({lookup} AS {result_type})"


def ordinal_encode(value: str, vocabulary: Sequence[str]) -> str:
    """Return the index of ``value`` in ``vocabulary``, or ``UNKNOWN_CODE`` if it is NULL or unseen."""
    codes = {category: code for code, category in enumerate(vocabulary)}
    return f"coalesce({map_values(value, codes, 'INT')}, {UNKNOWN_CODE})"


def merge_categories(*category_sets: Categories) -> dict[str, list[str]]:
    """Return the union of the category sets, with each column's values sorted by code point."""
    merged: dict[str, set[str]] = {}
    for categories in category_sets:
        for column, values in categories.items():
            merged.setdefault(column, set()).update(values)
    return {column: sorted(values) for column, values in merged.items()}
