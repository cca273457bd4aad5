"""Referential integrity checks between child tables and their parent."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions.aggregates import count_where
from riskloom.functions.sql import literal, quote, explode_rows_expr
from riskloom.operators.columns import project
from riskloom.operators.reshaping import union_with_tag
from riskloom.operators.rollup import aggregate

_PARENT = -1


def check_referential_integrity(
    parent: DataFrame,
    children: Mapping[str, DataFrame],
    key: str,
    owner: str | None = None,
) -> DataFrame:
    """Check each child table's foreign key ``key`` against the same column of ``parent``.

    Returns one row per child table, with counts of all rows, NULL keys, orphan rows and orphan keys, and the
    maximum rows per key. If ``owner`` is given, ``n_other_owner`` counts rows whose parent has a different owner.

    The tables are unioned and aggregated by key rather than joined, so the parent is shuffled once for all of
    its children, and partial aggregation reduces a hot key to one row before the shuffle.
    """
    columns = [key, owner] if owner else [key]
    child_indices = range(len(children))
    tables = {_PARENT: parent, **dict(enumerate(children.values()))}
    key_counts = aggregate(
        union_with_tag(
            {index: project(table, columns) for index, table in tables.items()},
            "_table",
        ),
        columns,
        {"_known": f"bool_or(_table = {_PARENT})"},
        {f"_rows_{index}": count_where(f"_table = {index}") for index in child_indices},
    )
    if owner:
        key_counts = aggregate(
            key_counts,
            [key],
            {
                f"_strays_{index}": f"sum(if(_known, 0, _rows_{index}))"
                for index in child_indices
            },
            {f"_rows_{index}": f"sum(_rows_{index})" for index in child_indices},
            {"_known": "bool_or(_known)"},
        )

    has_key = f"({quote(key)} IS NOT NULL)"

    def filtered_agg_expr(agg_expr: str, condition: str) -> str:
        return f"coalesce({agg_expr} FILTER (WHERE {condition}), 0L)"

    def build_report(index: int, child: str) -> dict[str, str]:
        rows_col = f"_rows_{index}"
        unmatched_col = f"_strays_{index}"
        other_owner = (
            filtered_agg_expr(f"sum({unmatched_col})", f"{has_key} AND _known")
            if owner
            else "bigint(NULL)"
        )
        return {
            "child_table": literal(child),
            "child_column": literal(key),
            "n_rows": filtered_agg_expr(f"sum({rows_col})", "true"),
            "n_null": filtered_agg_expr(f"sum({rows_col})", f"NOT {has_key}"),
            "n_orphan_rows": filtered_agg_expr(
                f"sum({rows_col})", f"{has_key} AND NOT _known"
            ),
            "n_orphan_keys": count_where(
                f"{has_key} AND NOT _known AND {rows_col} > 0"
            ),
            "n_other_owner": other_owner,
            "max_rows_per_key": filtered_agg_expr(f"max({rows_col})", has_key),
        }

    return key_counts.selectExpr(
        explode_rows_expr(
            build_report(index, child) for index, child in enumerate(children)
        )
    )
