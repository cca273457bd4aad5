"""Categorical feature encoding.

Fitting and applying are separate steps, so new data gets the same columns and codes as the training data.
Values are compared exactly: case, surrounding whitespace and Unicode form all matter, and "" is a valid category.
Window functions here run after aggregation, so they process one row per category rather than the raw rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT
from riskloom.functions.categories import (
    UNKNOWN_CODE,
    Categories,
    build_indicator_conditions,
    map_values,
)
from riskloom.functions.rowwise import strict_sum
from riskloom.functions.sql import literal, over, quote
from riskloom.operators.columns import (
    columns_except,
    project,
    require_distinct,
    with_columns,
)
from riskloom.operators.joins import join_lookup
from riskloom.operators.medians import compute_group_medians
from riskloom.operators.reshaping import (
    POSITION,
    column_name_at,
    to_long,
    union_all,
    with_column_names,
)
from riskloom.operators.rollup import aggregate
from riskloom.session import collect_bounded

CELL_COLUMNS = [POSITION, "category"]

MAX_CATEGORIES_SETTING = "spark.riskloom.maxCategoryColumns"
MAX_CATEGORIES = 5_000

MAX_INLINE_CODES = 500
"""Vocabularies up to this size are inlined in the query plan; larger ones are joined."""


def get_max_categories(spark: SparkSession) -> int:
    """Return the maximum number of categories per table that may be expanded into columns."""
    return int(spark.conf.get(MAX_CATEGORIES_SETTING, str(MAX_CATEGORIES)))


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and categorical column, with ``keep_cols`` and ``CELL_COLUMNS``."""
    return to_long(df, keep_cols, columns, "category", "STRING")


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``slot``, ``category`` and ``n_rows`` for all columns, in a single scan.

    ``slot`` is a value's zero-based index within its column, in code point order. NULL is always included, last.
    """
    observed_df = aggregate(
        unpivot_categories(df, columns), CELL_COLUMNS, {"n_rows": ROW_COUNT}
    )
    positions_df = df.sparkSession.range(0, len(columns), numPartitions=1)
    nulls_df = project(positions_df, {POSITION: "int(id)", "n_rows": "0L"})
    counts_df = aggregate(
        union_all([observed_df, nulls_df]).repartition(POSITION),
        CELL_COLUMNS,
        {"n_rows": "sum(n_rows)"},
    )
    slot_expr = (
        f"row_number() OVER (PARTITION BY {POSITION} ORDER BY category NULLS LAST) - 1"
    )
    return project(
        counts_df,
        {"column_name": column_name_at(columns, POSITION), "slot": slot_expr},
        ["category", "n_rows"],
    )


def collect_categories(
    vocabulary_df: DataFrame, columns: Sequence[str], order_by: str = "category"
) -> dict[str, list[str]]:
    """Collect each column's non-null vocabulary values. Raises if the total exceeds ``get_max_categories``."""
    limit = get_max_categories(vocabulary_df.sparkSession)
    rows = collect_bounded(
        vocabulary_df.filter("category IS NOT NULL"),
        limit,
        f"categories ({MAX_CATEGORIES_SETTING})",
    )
    rows.sort(key=lambda row: row[order_by])
    return {
        name: [row.category for row in rows if row.column_name == name]
        for name in columns
    }


def fit_categories(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return the distinct non-null values of each column in code point order, in a single scan."""
    if not columns:
        return {}
    return collect_categories(
        with_column_names(unpivot_categories(df, columns).distinct(), columns), columns
    )


def one_hot_encode(
    df: DataFrame,
    categories: Categories,
    *,
    with_null: bool,
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace each column of ``categories`` with a 0/1 indicator per value, plus one for NULL if ``with_null``.

    A value outside ``categories`` is encoded as all zeros.
    """
    passthrough_cols = columns_except(df, categories)
    conditions = build_indicator_conditions(
        categories, with_null=with_null, prefixes=prefixes
    )
    require_distinct([*passthrough_cols, *conditions])
    return project(
        df,
        passthrough_cols,
        {name: f"int({condition})" for name, condition in conditions.items()},
    )


def fit_ordinal_codes(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return ``column_name``, ``category`` and ``code``, numbering non-null values by first appearance.

    DataFrames are unordered, so the ``order_by`` columns define the order. The last one must identify a row;
    any before it should have low cardinality.
    """
    *leading_cols, row_id = order_by
    long_df = unpivot_categories(df, columns, order_by).filter("category IS NOT NULL")
    # min() on a primitive column uses hash aggregation, whereas min() on a struct would sort every row.
    first_seen_df = aggregate(
        long_df, [*CELL_COLUMNS, *leading_cols], {"_first": f"min({quote(row_id)})"}
    )
    if leading_cols:
        sort_key = f"struct({', '.join(map(quote, leading_cols))}, _first)"
        first_seen_df = aggregate(
            first_seen_df, CELL_COLUMNS, {"_first": f"min({sort_key})"}
        )
    code_expr = f"row_number() {over([POSITION], ['_first', 'category'])} - 1"
    return project(
        first_seen_df,
        {"column_name": column_name_at(columns, POSITION)},
        ["category"],
        {"code": code_expr},
    )


def apply_ordinal_codes(
    df: DataFrame,
    vocabulary_df: DataFrame,
    columns: Sequence[str],
    *,
    count_unseen_as: str | None = None,
    max_inline_codes: int = MAX_INLINE_CODES,
) -> DataFrame:
    """Replace each column with its code from ``fit_ordinal_codes``; missing and unseen values get -1.

    ``count_unseen_as`` adds a per-row count of non-null, out-of-vocabulary values.
    """
    code_cols = {name: f"_code_{position}" for position, name in enumerate(columns)}
    entries = vocabulary_df.take(max_inline_codes + 1)
    if len(entries) <= max_inline_codes:
        codes = {
            name: {e.category: e.code for e in entries if e.column_name == name}
            for name in columns
        }
        df = with_columns(
            df,
            {
                code_cols[name]: map_values(quote(name), codes[name], "INT")
                for name in columns
            },
        )
    else:
        for name in columns:
            lookup_df = vocabulary_df.filter(f"column_name = {literal(name)}")
            df = join_lookup(
                df,
                project(lookup_df, {name: "category", code_cols[name]: "code"}),
                [name],
            )

    output_exprs = {
        name: f"coalesce({code_col}, {UNKNOWN_CODE})"
        for name, code_col in code_cols.items()
    }
    if count_unseen_as:
        unseen_flags = [
            f"int({quote(name)} IS NOT NULL AND {code_col} IS NULL)"
            for name, code_col in code_cols.items()
        ]
        output_exprs[count_unseen_as] = strict_sum(unseen_flags)
    return with_columns(df, output_exprs).drop(*code_cols.values())


def median_encode(
    df: DataFrame, category_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the exact median of ``value_col`` for each non-null ``category_col`` as ``output_col``."""
    medians_df = compute_group_medians(
        df, [category_col], {output_col: quote(value_col)}
    )
    return join_lookup(
        df, project(medians_df, [category_col, output_col]), [category_col]
    )


def compute_category_shares(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each entity's ``n_rows`` and ``share`` per ``column_name`` and ``category``, NULL included.

    This is the long format of the share columns: it needs no vocabulary and stores no zeros.
    """
    counts_df = aggregate(
        unpivot_categories(df, columns, keys),
        [*keys, *CELL_COLUMNS],
        {"n_rows": ROW_COUNT},
    )
    # Each of an entity's rows was counted once per column. The window holds one row per category.
    share_expr = f"n_rows / (sum(n_rows) {over(keys)} / {len(columns)})"
    return with_column_names(with_columns(counts_df, {"share": share_expr}), columns)
