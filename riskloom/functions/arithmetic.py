"""Ratio and difference expressions that never raise on division by zero, regardless of ANSI mode."""


def ratio(numerator: str, divisor: str) -> str:
    """Return the quotient, or NULL if either operand is NULL or the divisor is zero."""
    return f"try_divide({numerator}, {divisor})"


def unbounded_ratio(numerator: str, divisor: str) -> str:
    """Return the quotient. Division by zero gives infinity with the numerator's sign, and 0/0 gives NULL."""
    infinity = f"nullif(sign({numerator}), 0) * double('inf')"
    return f"if(({divisor}) = 0, {infinity}, {ratio(numerator, divisor)})"


def smoothed_ratio(numerator: str, divisor: str) -> str:
    """Return ``numerator / (1 + divisor)``, for divisors such as counts that are often zero."""
    return ratio(numerator, f"1D + ({divisor})")


def percent_ratio(numerator: str, divisor: str) -> str:
    """Return the quotient as a percentage."""
    return f"({ratio(numerator, divisor)} * 100)"


def truncated_ratio(numerator: str, divisor: str) -> str:
    """Return the quotient truncated towards zero, or NULL if it overflows a 64-bit integer."""
    return f"try_cast({ratio(numerator, divisor)} AS BIGINT)"


def difference(left: str, right: str) -> str:
    """Return ``left - right``, or NULL if either operand is NULL."""
    return f"(({left}) - ({right}))"


def positive_part(value: str) -> str:
    """Return ``value`` with negative values and NULLs replaced by 0."""
    return f"greatest({value}, 0)"
