"""Incremental updates to stored aggregates, without reprocessing the full history."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from riskloom.functions.aggregates import ROW_COUNT, statistic_exprs
from riskloom.functions.arithmetic import ratio
from riskloom.functions.sql import quote
from riskloom.operators.columns import columns_except, project
from riskloom.operators.joins import join_features, keep_matching
from riskloom.operators.reshaping import union_all
from riskloom.operators.rollup import roll_up
from riskloom.sources.stored_table import StoredTable
from riskloom.sources.workspace import materialize, scratch_scope

MERGEABLE_STATISTICS = ["max", "mean", "sum", "var", "count"]


def refresh_rollup(
    detail: StoredTable,
    rollup: StoredTable,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Sync ``rollup`` with ``detail``, reading and aggregating only the groups that changed.

    The grouping keys are the keys of ``rollup``, which must be a prefix of the keys of ``detail``; ``refresh_copy``
    can maintain a table keyed this way. Groups that become empty are deleted. The rollup records the last detail
    version processed, so after an interruption the next call applies exactly the pending changes.
    """
    if detail.keys[0] not in rollup.keys or not set(rollup.keys) <= set(detail.keys):
        raise ValueError(
            f"Rows keyed by {detail.keys} cannot be found by {rollup.keys}"
        )
    with _read_pending_changes([detail], rollup, rollup.keys) as (
        batch,
        _,
        changed_keys_df,
    ):
        if changed_keys_df is not None:
            rollup.upsert(
                aggregate_fn(_read_matching_rows(detail, changed_keys_df)),
                batch,
                scope=changed_keys_df,
            )
        elif batch:
            rollup.replace(aggregate_fn(detail.read()), batch)


def refresh_copy(
    originals: Sequence[StoredTable],
    target: StoredTable,
    transform_fn: Callable[..., DataFrame],
) -> None:
    """Sync ``target`` by applying ``transform_fn`` to the source tables' rows for each changed key.

    The source tables in ``originals`` share the same keys, but ``target`` may be keyed differently. If a change
    alters a row's target key, the row with the old key is deleted.
    """
    with _read_pending_changes(originals, target, originals[0].keys) as (
        batch,
        synced_versions,
        changed_keys_df,
    ):
        if changed_keys_df is not None:
            before_df = transform_fn(
                *(
                    _read_matching_rows(table, changed_keys_df, version)
                    for table, version in zip(originals, synced_versions, strict=True)
                )
            )
            after_df = materialize(
                transform_fn(
                    *(
                        _read_matching_rows(table, changed_keys_df)
                        for table in originals
                    )
                )
            )
            target.upsert(
                after_df,
                batch,
                scope=project(before_df, target.keys)
                .union(project(after_df, target.keys))
                .distinct(),
            )
        elif batch:
            target.replace(transform_fn(*(table.read() for table in originals)), batch)


def refresh_columns(
    source: StoredTable, target: StoredTable, columns: Sequence[str]
) -> None:
    """Sync ``columns`` from ``source`` into the wide table ``target``.

    ``source`` has a single key, which is also the first key of ``target``. ``target`` must have been written with
    the source version as its batch name. Rows deleted from ``source`` get NULLs in these columns.
    """

    def replace_columns(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        joined_df = join_features(
            target_df.drop(*columns),
            [project(source_df, source.keys, columns)],
            *source.keys,
        )
        return project(joined_df, target_df.columns)

    with _read_pending_changes([source], target, source.keys) as (
        batch,
        _,
        changed_keys_df,
    ):
        if changed_keys_df is not None:
            target.upsert(
                replace_columns(
                    _read_matching_rows(target, changed_keys_df),
                    source.rows_for(changed_keys_df),
                ),
                batch,
            )
        elif batch:
            target.replace(replace_columns(target.read(), source.read()), batch)


def add_totals(
    table: StoredTable,
    totals: DataFrame,
    batch: str,
    *,
    extremes: Mapping[str, str] | None = None,
    afresh: bool = False,
) -> None:
    """Add a batch's counts and sums, one row per key, to the stored totals. Already applied batches are skipped.

    ``extremes`` names the columns merged with "least" or "greatest" instead. ``afresh`` overwrites the stored totals.
    """
    merge_exprs = {
        name: _merged_sum_expr(name) for name in columns_except(totals, table.keys)
    }
    merge_exprs |= {
        name: f"{sql_func}(stored.{quote(name)}, fresh.{quote(name)})"
        for name, sql_func in (extremes or {}).items()
    }
    _upsert_summary(table, totals, merge_exprs, batch, afresh)


def merge_statistics(
    table: StoredTable,
    detail_df: DataFrame,
    columns: Sequence[str],
    prefix: str,
    batch: str,
    *,
    afresh: bool = False,
) -> None:
    """Merge the batch ``detail_df`` into the stored per-key statistics. Already applied batches are skipped.

    The table holds ``<prefix><column>_<statistic>`` for all ``MERGEABLE_STATISTICS``, and ``<prefix>count``.
    Variances are merged with the parallel algorithm (Chan, Golub and LeVeque, 1979) rather than from raw sums of
    squares, which avoids precision loss for large values with low variance.
    """
    spec = dict.fromkeys(columns, MERGEABLE_STATISTICS)
    summary_df = roll_up(
        detail_df,
        table.keys,
        statistic_exprs(spec, prefix),
        {f"{prefix}count": ROW_COUNT},
    )
    merge_exprs: dict[str, str] = {}
    for column in columns:
        merge_exprs |= _merged_statistic_exprs(f"{prefix}{column}")
    _upsert_summary(
        table,
        summary_df,
        {**merge_exprs, f"{prefix}count": _merged_sum_expr(f"{prefix}count")},
        batch,
        afresh,
    )


@contextmanager
def _read_pending_changes(
    originals: Sequence[StoredTable], follower: StoredTable, columns: Sequence[str]
) -> Iterator[tuple[str | None, list[int], DataFrame | None]]:
    """Yield the pending batch name, the source versions last synced to ``follower``, and the keys changed since.

    The keys are projected to ``columns`` and deduplicated. If ``follower`` is up to date, the name and keys are both
    None. If the changes are unknown and a full refresh is needed, only the keys are None.
    """
    batch = "-".join(str(table.version) for table in originals)
    synced_versions = (
        list(map(int, follower.batches[-1].split("-")))
        if follower.batches
        else [0] * len(originals)
    )
    if batch in follower.batches:
        yield None, synced_versions, None
        return
    with scratch_scope(follower.spark):
        changed_key_dfs = [
            table.changed_keys(version)
            for table, version in zip(originals, synced_versions, strict=True)
        ]
        changes_known = all(keys_df is not None for keys_df in changed_key_dfs)
        yield batch, synced_versions, (
            materialize(project(union_all(changed_key_dfs), columns).distinct())
            if changes_known
            else None
        )


def _read_matching_rows(
    table: StoredTable, keys_df: DataFrame, version: int | None = None
) -> DataFrame:
    """Return the rows matching ``keys_df``. A join on only part of the table's key may be skewed by a hot key."""
    candidates_df = table.rows_for(keys_df, version)
    if keys_df.columns == table.keys:
        return candidates_df.join(keys_df, table.keys, "left_semi")
    return keep_matching(candidates_df, keys_df, keys_df.columns)


def _upsert_summary(
    table: StoredTable,
    summary_df: DataFrame,
    merge_exprs: dict[str, str],
    batch: str,
    afresh: bool,
) -> None:
    """Upsert ``summary_df``, using ``merge_exprs`` to combine each ``fresh`` row with its ``stored`` match, if any."""
    if afresh or not table.version:
        table.replace(summary_df, batch)
    elif batch not in table.batches:
        with scratch_scope(table.spark):
            updates_df = materialize(summary_df)
            joined_df = updates_df.alias("fresh").join(
                table.rows_for(updates_df).alias("stored"), table.keys, "left"
            )
            table.upsert(project(joined_df, table.keys, merge_exprs), batch)


def _merged_sum_expr(name: str) -> str:
    return f"(coalesce(stored.{quote(name)}, 0) + fresh.{quote(name)})"


def _merged_statistic_exprs(prefix: str) -> dict[str, str]:
    max_col, mean_col, var_col, count_col = (
        quote(f"{prefix}_{name}") for name in ("max", "mean", "var", "count")
    )
    count_expr = _merged_sum_expr(f"{prefix}_count")
    sum_expr = _merged_sum_expr(f"{prefix}_sum")
    within_ss = [
        f"coalesce({alias}.{var_col} * ({alias}.{count_col} - 1), 0)"
        for alias in ("stored", "fresh")
    ]
    between_ss = ratio(
        f"power(fresh.{mean_col} - stored.{mean_col}, 2) * stored.{count_col} * fresh.{count_col}",
        count_expr,
    )
    total_ss = " + ".join([*within_ss, f"coalesce({between_ss}, 0)"])
    return {
        f"{prefix}_max": f"greatest(stored.{max_col}, fresh.{max_col})",
        f"{prefix}_mean": ratio(sum_expr, count_expr),
        f"{prefix}_sum": sum_expr,
        f"{prefix}_var": f"if({count_expr} > 1, {ratio(total_ss, f'{count_expr} - 1')}, NULL)",
        f"{prefix}_count": count_expr,
    }
