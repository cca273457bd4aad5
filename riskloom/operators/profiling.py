"""Column-level profiling. Each column is scanned once and partially aggregated before any shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskloom.functions.aggregates import ROW_COUNT, total
from riskloom.functions.arithmetic import ratio
from riskloom.functions.sql import (
    Expressions,
    alias_expressions,
    array_expr,
    literal,
    quote,
    explode_rows_expr,
    struct_of,
)
from riskloom.operators.columns import (
    columns_except,
    columns_of_type,
    numeric_columns,
    project,
    with_columns,
)
from riskloom.operators.reshaping import (
    POSITION,
    cast_array,
    union_all,
    with_column_names,
)
from riskloom.operators.rollup import MERGE_GROUP, aggregate
from riskloom.session import (
    coalesce_to_cluster_size,
    coalesce_by_bytes,
    create_small_df,
)

# 2^14 registers give a standard error of 0.8% in at most 16 KiB per column.
_DISTINCT_SKETCH_BITS = 14

_NON_NULL_COUNT = "sum(if(value IS NULL, 0, copies))"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return every column's ``n_rows``, ``n_missing``, exact ``n_distinct``, and numeric range and mean.

    Value counts are partially aggregated before the shuffle, so a dominant value causes no skew.
    """

    def compute_stats(long_df: DataFrame, is_text: bool) -> DataFrame:
        numeric_value = _numeric_value_expr(is_text)
        return aggregate(
            _count_values(long_df),
            [POSITION],
            {
                "n_rows": "sum(copies)",
                "n_missing": f"sum(copies) - {_NON_NULL_COUNT}",
                "n_distinct": "count(value)",
                "min_value": f"min({numeric_value})",
                "max_value": f"max({numeric_value})",
                "mean_value": ratio(f"sum({numeric_value} * copies)", _NON_NULL_COUNT),
            },
        )

    return _profile_by_type(df, compute_stats)


def find_constant_columns(df: DataFrame) -> DataFrame:
    """Return ``is_constant``, ``n_present`` and the numeric ``only_value`` for each column.

    A column is constant if it has fewer than two distinct non-null values.
    """

    def compute_stats(long_df: DataFrame, is_text: bool) -> DataFrame:
        if is_text:
            # String min and max use a sort-based aggregate, so deduplicate the values first.
            long_df = _count_values(long_df)
        is_constant = "min(value) <=> max(value)"
        only_value = f"if({is_constant}, min({_numeric_value_expr(is_text)}), NULL)"
        measures = {
            "is_constant": is_constant,
            "n_present": _NON_NULL_COUNT,
            "only_value": only_value,
        }
        return aggregate(long_df, [POSITION], measures)

    return _profile_by_type(df, compute_stats)


def _placeholder_row(df: DataFrame) -> DataFrame:
    """Return one row with no columns, to union with a table so that it is profiled even when empty."""
    return df.sparkSession.range(0, 1, numPartitions=1).drop("id")


def _count_values(long_df: DataFrame) -> DataFrame:
    return aggregate(long_df, [POSITION, "value"], {"copies": "sum(copies)"})


def _numeric_value_expr(is_text: bool) -> str:
    return "double(NULL)" if is_text else "double(value)"


def _profile_by_type(
    df: DataFrame, compute_stats: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``compute_stats`` to the unpivoted integral, fractional and text columns, and union the results.

    Each unpivoted row has a ``POSITION``, a ``value`` and a count, ``copies``. Grouping by position keeps the
    generated code small regardless of table width.
    """
    integral_columns = columns_of_type(df, IntegralType)
    columns_by_type = {
        "BIGINT": integral_columns,
        "DOUBLE": numeric_columns(df, without=integral_columns),
        "STRING": columns_except(df, numeric_columns(df)),
    }
    profiles = []
    for sql_type, columns in columns_by_type.items():
        if columns:
            packed_df = project(
                df, {"_values": cast_array(columns, sql_type), "copies": "1L"}
            )
            placeholder_exprs = {
                "_values": f"array_repeat(CAST(NULL AS {sql_type}), {len(columns)})",
                "copies": "0L",
            }
            packed_df = packed_df.union(
                project(_placeholder_row(df), placeholder_exprs)
            )
            long_df = packed_df.selectExpr(
                f"posexplode(_values) AS ({POSITION}, value)", "copies"
            )
            profiles.append(
                with_column_names(compute_stats(long_df, sql_type == "STRING"), columns)
            )
    return union_all(profiles)


def observe_totals(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach ``observation`` to ``df`` so that writing it also collects the sums for ``control_totals``.

    Best suited to narrow tables: each column adds about 2 KB to the metrics a task reports on completion.
    """
    return df.observe(observation, *map(F.expr, alias_expressions(_control_sums(df))))


def control_totals(df: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Return per-column control totals for reconciling a loaded table with its source.

    The totals are ``n_rows``, ``n_missing``, and either ``abs_total`` (numeric) or ``n_chars`` (text). If the table
    was written through ``observe_totals``, pass that ``observation`` to avoid a second scan.
    """
    numeric_names = set(numeric_columns(df))
    sums = aggregate(df, [], _control_sums(df))
    if observation is not None:
        sums = create_small_df(
            df.sparkSession, [list(observation.get.values())], sums.schema.toDDL()
        )

    def build_measures(name: str) -> Expressions:
        n_present = quote(f"present_{name}")
        column_total = quote(f"total_{name}")
        return {
            "n_rows": "n_rows",
            "n_missing": f"n_rows - {n_present}",
            "abs_total": column_total if name in numeric_names else "double(NULL)",
            "n_chars": "bigint(NULL)" if name in numeric_names else column_total,
        }

    return _aggregate_and_unpivot(sums, df.columns, build_measures)


def _control_sums(df: DataFrame) -> Expressions:
    numeric_names = set(numeric_columns(df))
    sums = {"n_rows": ROW_COUNT}
    for name in df.columns:
        column = quote(name)
        sums[f"present_{name}"] = f"count({column})"
        sums[f"total_{name}"] = total(
            f"abs(double({column}))"
            if name in numeric_names
            else f"char_length({column})"
        )
    return sums


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return every column's exact ``n_present`` and a HyperLogLog estimate of its ``n_distinct``."""
    # Hash the values first: the sketch does not support doubles and ignores empty strings.
    hashes = {
        name: f"if({quote(name)} IS NULL, NULL, xxhash64({quote(name)}))"
        for name in df.columns
    }
    sketches = array_expr(
        struct_of(
            {
                "n": f"count({column})",
                "sketch": f"hll_sketch_agg({column}, {_DISTINCT_SKETCH_BITS})",
            }
        )
        for column in map(quote, df.columns)
    )
    hashed_df = union_all(
        [project(coalesce_by_bytes(df), hashes), _placeholder_row(df)]
    )
    partials = aggregate(
        with_columns(hashed_df, MERGE_GROUP), list(MERGE_GROUP), {"_sketches": sketches}
    )
    merged = aggregate(
        partials.selectExpr(f"posexplode(_sketches) AS ({POSITION}, part)"),
        [POSITION],
        {
            "n_present": "sum(part.n)",
            "n_distinct": "least(hll_sketch_estimate(hll_union_agg(part.sketch)), sum(part.n))",
        },
    )
    return with_column_names(merged, df.columns)


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the exact ``n_values`` and a percentile ``estimate`` for each column and ``pct``.

    The estimate is one of the column's values, with a rank within ``rank_error * n_values`` of the true rank.
    """
    probabilities = array_expr(literal(percent / 100) for percent in percents)

    def build_measures(name: str) -> Expressions:
        quantiles_expr = f"percentile_approx(double({quote(name)}), {probabilities}, {round(1 / rank_error)})"
        return {"n_values": f"count({quote(name)})", "_found": quantiles_expr}

    exploded = _aggregate_and_unpivot(
        coalesce_to_cluster_size(df), columns, build_measures
    ).selectExpr(
        "*", f"posexplode({array_expr(map(literal, percents))}) AS (_step, pct)"
    )
    return project(
        exploded, ["column_name", "pct", "n_values"], {"estimate": "_found[_step]"}
    )


def _aggregate_and_unpivot(
    df: DataFrame, columns: Sequence[str], measure_fn: Callable[[str], Expressions]
) -> DataFrame:
    """Compute the measures of all columns in a single row, then unpivot it to one row per column."""
    return df.selectExpr(
        explode_rows_expr(
            {"column_name": literal(name), **measure_fn(name)} for name in columns
        )
    )
