"""Row-wise counts, sums, products and means.

Standard deviation and kurtosis require the row mean first; see ``riskloom.operators.row_moments``.
"""

from collections.abc import Sequence

from riskloom.functions.arithmetic import ratio


def strict_sum(values: Sequence[str]) -> str:
    """Return the sum of all values, or NULL if any value is NULL."""
    return f"({' + '.join(f'({value})' for value in values) or 0})"


def row_product(values: Sequence[str]) -> str:
    """Return the product of all values, or NULL if any value is NULL."""
    return f"({' * '.join(f'({value})' for value in values) or 1})"


def row_count(values: Sequence[str]) -> str:
    """Return the number of non-null values."""
    return strict_sum([f"int(({value}) IS NOT NULL)" for value in values])


def row_sum(values: Sequence[str]) -> str:
    """Return the sum of the non-null values, or 0 if there are none."""
    return strict_sum([f"coalesce({value}, 0)" for value in values])


def row_mean(values: Sequence[str]) -> str:
    """Return the mean of the non-null values, or NULL if there are none."""
    return ratio(row_sum([f"double({value})" for value in values]), row_count(values))
