"""Skew-resistant joins that add columns or filter rows without duplicating them."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import ROW_COUNT, total
from riskloom.functions.missing import all_not_null
from riskloom.functions.rowwise import row_sum
from riskloom.functions.sql import Expressions, quote, struct_of
from riskloom.operators.columns import (
    columns_except,
    project,
    require_distinct,
    string_columns,
    with_columns,
)
from riskloom.operators.rollup import roll_up
from riskloom.session import run_concurrently
from riskloom.sources.workspace import materialize


@dataclass(frozen=True)
class JoinLimits:
    """Thresholds for broadcasting a lookup table, and for detecting hot keys when it is too large."""

    broadcast_bytes: int = 32 * 1024 * 1024
    hot_key_rows: int = 200_000
    hot_keys: int = 10_000


def join_features(
    entities: DataFrame, feature_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join feature tables that have one row per ``key``. Raises on duplicate column names.

    An entity missing from a feature table gets NULL in all of its columns, including counts. Keys are unique on
    every side, so there is no skew, and tables just grouped by ``key`` are not shuffled again. Feature tables grow
    with the entities and Spark underestimates wide aggregates, so this forces a sort-merge join over a broadcast.
    """
    # Pack columns into structs: a join rewrites each column separately, but copies a struct in one piece.
    packed_dfs, unpack_exprs = [], {}
    for index, df in enumerate([entities, *feature_dfs]):
        columns = columns_except(df, [key])
        require_distinct([*unpack_exprs, *columns])
        packed_dfs.append(
            project(
                df, [key], {f"_{index}": f"struct({', '.join(map(quote, columns))})"}
            )
        )
        unpack_exprs |= {
            name: quote(key) if name == key else f"_{index}.{quote(name)}"
            for name in df.columns
        }
    return project(
        reduce(
            lambda left, right: left.join(right.hint("merge"), key, "left"), packed_dfs
        ),
        unpack_exprs,
    )


def build_key_prefilter(
    batch: DataFrame, keys: Sequence[str], limits: JoinLimits = JoinLimits()
) -> Callable[[DataFrame], DataFrame]:
    """Return a prefilter that avoids shuffling all of a large table when joining it to a small ``batch``.

    The prefilter is a broadcast semi join on the batch's keys, or a no-op if they are too large to broadcast.
    """
    batch_keys = project(batch, keys)
    if _estimate_size_bytes(batch_keys) > limits.broadcast_bytes:
        return lambda df: df
    return lambda df: df.join(F.broadcast(batch_keys), list(keys), "left_semi")


def merge_with_suffixes(
    entities: DataFrame,
    feature_dfs: Iterable[DataFrame],
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Like ``join_features``, but resolve column name collisions by adding a suffix to both columns."""
    dfs = [entities, *feature_dfs]
    left_suffix, right_suffix = suffixes
    output_names: list[list[str]] = []
    for df in dfs:
        overlap = {name for names in output_names for name in names}.intersection(
            df.columns
        ) - {key}
        output_names = [
            [name + left_suffix if name in overlap else name for name in names]
            for names in output_names
        ]
        output_names.append(
            [name + right_suffix if name in overlap else name for name in df.columns]
        )
    first_df, *other_dfs = [
        df.toDF(*names) for df, names in zip(dfs, output_names, strict=True)
    ]
    return join_features(first_df, other_dfs, key)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    limits: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Left join ``lookup_df``, which has one row per key, onto ``rows``, which may be heavily skewed.

    The lookup table is materialized first, and broadcast if its estimated size is small enough. Otherwise
    only the entries for hot keys are broadcast, and the remaining rows are matched in a regular shuffle join.
    """
    return _join_materialized(
        rows,
        materialize(lookup_df),
        keys,
        roll_up(rows, keys, {"_rows": ROW_COUNT}),
        limits,
    )


def keep_matching(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    limits: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Keep the rows whose key occurs in ``wanted``: a semi join with the skew handling of ``join_lookup``."""
    flagged_keys = with_columns(project(wanted, keys).distinct(), {"_wanted": "true"})
    return (
        join_lookup(rows, flagged_keys, keys, limits).filter("_wanted").drop("_wanted")
    )


def join_group_stats(
    rows: DataFrame,
    measures: Mapping[tuple[str, ...], Expressions],
    limits: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Add group-level aggregates to every row. ``measures`` maps grouping keys to aggregate expressions.

    Rows with a NULL key get NULL. A window would shuffle each whole group into one task, so this aggregates
    first and joins the results back.
    """
    summaries = [
        roll_up(rows, keys, agg_exprs, {"_rows": ROW_COUNT})
        for keys, agg_exprs in measures.items()
    ]
    materialized = run_concurrently(
        rows.sparkSession, [partial(materialize, summary) for summary in summaries]
    )
    for keys, stats_df in zip(measures, materialized, strict=True):
        rows = _join_materialized(
            rows,
            stats_df.drop("_rows"),
            keys,
            project(stats_df, [*keys, "_rows"]),
            limits,
        )
    return rows


def _join_materialized(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    limits: JoinLimits,
) -> DataFrame:
    """Join a materialized lookup table. ``key_counts`` is only evaluated if the table is too large to broadcast."""
    keys, value_columns = list(keys), columns_except(lookup_df, keys)
    require_distinct([*rows.columns, *value_columns])
    if _estimate_size_bytes(lookup_df) <= limits.broadcast_bytes:
        return project(
            rows.join(F.broadcast(lookup_df), keys, "left"), rows.columns, value_columns
        )

    entries = project(
        lookup_df,
        keys,
        {"_entry": struct_of({name: quote(name) for name in value_columns})},
    )
    hot_key_counts = key_counts.filter(f"_rows > {limits.hot_key_rows}").orderBy(
        F.desc("_rows"), *map(quote, keys)
    )
    hot_keys = materialize(project(hot_key_counts.limit(limits.hot_keys), keys))
    hot_entries = hot_keys.join(
        entries.join(F.broadcast(hot_keys), keys, "left_semi"), keys, "left"
    )
    hot_lookup = project(hot_entries, keys, {"_hot": "true", "_hot_entry": "_entry"})

    # Rows with a hot or NULL key still go through the shuffle. A negative salt matches nothing and keeps
    # them as evenly distributed as their input partitions, even if they are all duplicates of one row.
    salt = f"if(_hot IS NULL AND {all_not_null(keys)}, 0, -1 - spark_partition_id())"
    salted = with_columns(
        rows.join(F.broadcast(hot_lookup), keys, "left"), {"_salt": salt}
    )
    # The optimizer would fold a plain literal into a filter and drop the salt from the shuffle keys.
    joined = salted.join(
        entries.selectExpr("*", "explode(array(0)) AS _salt"), [*keys, "_salt"], "left"
    )
    value_exprs = {
        name: f"if(_hot, _hot_entry.{quote(name)}, _entry.{quote(name)})"
        for name in value_columns
    }
    return project(joined, rows.columns, value_exprs)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size in bytes of a table of scalar columns in a hash join."""
    fixed_bytes = 8 * (len(df.columns) + 4)
    string_bytes = row_sum(
        [f"octet_length({quote(name)})" for name in string_columns(df)]
    )
    return df.selectExpr(total(f"{fixed_bytes} + {string_bytes}")).first()[0]
