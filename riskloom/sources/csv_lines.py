"""Strict validation of raw CSV lines stored in a column.

Spark's CSV reader is permissive: it pads short lines and tolerates unescaped quotes. An untrusted feed
needs an explicit validation result for every line instead. Lines are validated independently, without a shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.aggregates import ROW_COUNT, count_where
from riskloom.functions.sql import literal, quote
from riskloom.operators.columns import project, with_columns
from riskloom.operators.rollup import aggregate
from riskloom.sources.schemas import Schema

VERDICT = "verdict"
ACCEPTED = f"{VERDICT} = 'ok'"

# Possessive quantifiers keep matching linear and avoid stack overflows on long or malformed lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_NUMERIC_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
}


def _matches(expr: str, pattern: str) -> str:
    anchored_pattern = literal(r"\A" + pattern + r"\z")
    return f"({expr} RLIKE {anchored_pattern})"


def _has_field_count(line: str, n_fields: int) -> str:
    return _matches(line, ",".join([_FIELD_PATTERN] * n_fields))


def _has_types(line: str, dtypes: Iterable[str]) -> str:
    regexes = [_NUMERIC_PATTERNS.get(dtype) for dtype in dtypes]
    return _matches(
        line,
        ",".join(
            f'(?:{regex}|"(?:{regex})?+")?+' if regex else _FIELD_PATTERN
            for regex in regexes
        ),
    )


def _split_fields(line: str) -> str:
    """Return a SQL expression that splits a well-formed line into an array of unquoted fields."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    )
    unquote = """f -> if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    return f"""if(contains({line}, '"'), transform({raw_fields}, {unquote}), split({line}, ','))"""


def parse_lines(
    df: DataFrame, line_col: str, schema: Schema, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each line, adding a ``verdict`` column and the typed columns of ``schema`` (string, bigint or double).

    The verdict is the first match among 'bad_shape' (wrong field count or quoting), 'bad_number',
    'no_key' (a ``required`` column is empty) and 'ok'. Only 'ok' lines get values; empty fields are NULL.
    Valid lines are checked with a single regex; only lines that fail it are checked further.
    """
    unsupported = set(schema.values()) - {"string", *_NUMERIC_PATTERNS}
    if unsupported:
        raise ValueError(
            f"Raw lines cannot hold columns of type {', '.join(sorted(unsupported))}"
        )
    line = quote(line_col)
    field_exprs = {name: f"_fields[{position}]" for position, name in enumerate(schema)}
    is_key_missing = (
        " OR ".join(f"{field_exprs[name]} = ''" for name in required) or "false"
    )
    verdict = f"""CASE
        WHEN _fields IS NOT NULL THEN if({is_key_missing}, 'no_key', 'ok')
        WHEN {_has_field_count(line, len(schema))} THEN 'bad_number'
        ELSE 'bad_shape'
    END"""
    value_exprs = {
        name: f"if({ACCEPTED} AND {field_exprs[name]} <> '', try_cast({field_exprs[name]} AS {dtype}), NULL)"
        for name, dtype in schema.items()
    }
    split_df = with_columns(
        df,
        {
            "_fields": f"if({_has_types(line, schema.values())}, {_split_fields(line)}, NULL)"
        },
    )
    return project(
        with_columns(split_df, {VERDICT: verdict}), [*df.columns, VERDICT], value_exprs
    )


def infer_field_types(
    df: DataFrame, line_col: str, n_fields: int, group_cols: Sequence[str]
) -> DataFrame:
    """Infer the type of each of the ``n_fields`` fields from all well-formed lines in each group.

    Returns ``group_cols`` with ``field_no``, ``n_rows``, ``n_missing``, ``n_text`` and ``inferred_type``. A field is
    'string' if any value is non-numeric, 'bigint' if all are integers and none is missing, and 'double' otherwise.
    """
    fields_df = df.filter(_has_field_count(quote(line_col), n_fields)).selectExpr(
        *map(quote, group_cols),
        f"posexplode({_split_fields(quote(line_col))}) AS (_position, _field)",
    )
    n_text = count_where(
        f"_field <> '' AND NOT {_matches('_field', _NUMERIC_PATTERNS['double'])}"
    )
    n_non_integer = count_where("_field = '' OR contains(_field, '.')")
    return aggregate(
        with_columns(fields_df, {"field_no": "_position + 1"}),
        [*group_cols, "field_no"],
        {
            "n_rows": ROW_COUNT,
            "n_missing": count_where("_field = ''"),
            "n_text": n_text,
            "inferred_type": f"if({n_text} > 0, 'string', if({n_non_integer} > 0, 'double', 'bigint'))",
        },
    )
