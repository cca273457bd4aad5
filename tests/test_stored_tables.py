import shutil
import statistics
from pathlib import Path

import pytest
from pytest import approx

from riskloom.operators.incremental import (
    add_totals,
    merge_statistics,
    refresh_copy,
    refresh_rollup,
)
from riskloom.operators.rollup import roll_up
from riskloom.plans.check_sql import load_check_sql
from riskloom.plans.maintenance.cards import card_summary_monthly_merge
from riskloom.plans.maintenance.credits import bureau_features_refresh, bureau_upsert
from riskloom.session import create_small_df
from riskloom.sources.stored_table import StoredTable
from tests.awkward_tables import make_edge_case_tables
from tests.building import collect_sorted, write_tables
from tests.comparing import assert_same_rows, connect_duckdb
from tests.measuring import measured_work
from tests.stopping import stopped_before_commit


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "key int, value string")


def test_appends_accumulate_and_duplicate_batch_id_is_skipped(spark, pairs, tmp_path):
    for batch_id, row in [
        ("first", (1, "a")),
        ("second", (1, "a")),
        ("first", (2, "b")),
    ]:
        StoredTable(spark, tmp_path).append(pairs(row), batch_id)
    assert collect_sorted(StoredTable(spark, tmp_path).read()) == [(1, "a"), (1, "a")]


def test_replace_preserves_snapshot_for_existing_readers(spark, pairs, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(pairs((1, "old")))
    snapshot_df = table.read()
    table.replace(pairs())
    assert (
        collect_sorted(snapshot_df),
        collect_sorted(StoredTable(spark, tmp_path).read()),
    ) == ([(1, "old")], [])


@pytest.mark.parametrize("merge_after", [2, 16])
def test_upsert_updates_inserts_and_deletes(spark, pairs, tmp_path, merge_after):
    table = StoredTable(spark, tmp_path, ["key"], merge_after)
    table.upsert(pairs((1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.upsert(pairs((1, None), (None, "e"), (4, "f")))
    table.upsert(
        pairs((4, "g")), scope=create_small_df(spark, [(2,), (3,), (4,)], "key int")
    )
    table.upsert(pairs((3, "back")))
    assert collect_sorted(StoredTable(spark, tmp_path, ["key"]).read()) == [
        (1, None),
        (3, "back"),
        (4, "g"),
        (None, "e"),
    ]
    assert collect_sorted(table.read(1)) == [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
    assert set(collect_sorted(table.changed_keys(since=2))) == {(2,), (3,), (4,)}


def test_write_is_readable_after_old_versions_expire(spark, pairs, tmp_path):
    table = StoredTable(spark, tmp_path, ["key"])
    for value in "abc":
        table.replace(pairs((1, value), (2, value)))
    for expired_dir in set(tmp_path.glob("0*")) - set(map(Path, table.live_folders())):
        shutil.rmtree(expired_dir)
        (tmp_path / "_commits" / expired_dir.name).unlink()
    StoredTable(spark, tmp_path, ["key"]).upsert(pairs((2, "d")))
    reopened = StoredTable(spark, tmp_path, ["key"])
    assert (reopened.version, collect_sorted(reopened.read())) == (
        4,
        [(1, "c"), (2, "d")],
    )
    assert reopened.changed_keys(since=1) is None


def test_replaced_and_exported_tables_are_readable_as_plain_parquet(
    spark, pairs, tmp_path
):
    unkeyed = StoredTable(spark, tmp_path / "plain")
    keyed = StoredTable(spark, tmp_path / "keyed", ["key"])
    for value in "ab":
        unkeyed.replace(pairs((1, value)))
        keyed.upsert(pairs((1, value)))
    keyed.export(tmp_path / "copy")
    for path in (*unkeyed.live_folders(), f"{tmp_path}/copy"):
        assert collect_sorted(spark.read.parquet(path)) == [(1, "b")]


def test_small_batches_avoid_full_table_scan_shuffle_and_rewrite(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = StoredTable(session, tmp_path / "totals", ["id"], merge_after=3)
    doubled = StoredTable(session, tmp_path / "doubled", ["id"])

    def apply_batch(start, end, batch_id):
        add_totals(
            table, session.range(start, end).selectExpr("id", "1L AS n"), batch_id
        )
        refresh_rollup(table, doubled, lambda df: df.selectExpr("id", "2 * n AS n"))

    apply_batch(0, 1_000_000, "opening")
    for i in range(3):
        with measured_work(session) as metrics:
            apply_batch(7, 8, f"small-{i}")
        assert (
            metrics["read"] < 100_000
            and metrics["shuffled"] < 100
            and metrics["written"] < 100
        )
    apply_batch(5, 2005, "large")
    assert collect_sorted(doubled.read().groupBy("n").count()) == [
        (2, 998_000),
        (4, 1999),
        (10, 1),
    ]


def test_uncommitted_write_is_not_visible(spark, pairs, tmp_path):
    with stopped_before_commit("table"):
        StoredTable(spark, tmp_path / "table").replace(pairs((1, "a")))
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        StoredTable(spark, tmp_path / "table").read()


def test_refresh_recomputes_only_changed_groups(spark, pairs, tmp_path):
    detail = StoredTable(spark, tmp_path / "detail", ["key"])
    rollup = StoredTable(spark, tmp_path / "sum", ["value"])
    by_value = StoredTable(spark, tmp_path / "by_value", ["value", "key"])

    def refresh(run_id):
        refresh_copy([detail], by_value, lambda df: df)
        refresh_rollup(
            by_value,
            rollup,
            lambda df: roll_up(df, ["value"], {"n": "count(1)", "run": str(run_id)}),
        )
        return collect_sorted(rollup.read())

    detail.upsert(pairs((1, "left"), (2, "joined"), (3, "untouched")))
    refresh(1)
    detail.upsert(pairs((1, "passed through")))
    detail.upsert(pairs((1, "joined"), (4, "new")))
    assert (
        refresh(2)
        == refresh(3)
        == [("joined", 2, 2), ("new", 1, 2), ("untouched", 1, 1)]
    )


def test_merged_variance_is_numerically_stable_for_large_values(spark, tmp_path):
    batches = [[None], [1e9 + 0.25], [1e9 + 0.5, 1e9, None], [], [1e9 + 1]]
    table = StoredTable(spark, tmp_path, ["key"])
    for batch_id, values in enumerate(batches):
        batch_df = create_small_df(spark, [(1, x) for x in values], "key int, x double")
        merge_statistics(table, batch_df, ["x"], "", str(batch_id))
    non_null = [x for values in batches for x in values if x is not None]
    merged = table.read().first()
    assert (merged.x_var, merged.x_count, merged["count"]) == (
        approx(statistics.variance(non_null)),
        4,
        6,
    )


@pytest.mark.parametrize(
    ("job", "table", "after_commits"),
    [
        (bureau_upsert, "credits", 1),
        (bureau_features_refresh, "credits", 1),
        (bureau_features_refresh, "bureau_statistics", 1),
        (card_summary_monthly_merge, "running_card_summary", 2),
    ],
)
def test_maintenance_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, table, after_commits
):
    expected = (
        connect_duckdb(awkward_dir).sql(load_check_sql(job.__name__)).to_arrow_table()
    )
    with stopped_before_commit(table, after_commits):
        job(spark, awkward_dir, tmp_path)
    for _ in range(2):
        assert_same_rows(job(spark, awkward_dir, tmp_path).toArrow(), expected)


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (card_summary_monthly_merge, ["credit_card_balance"]),
        (bureau_features_refresh, ["bureau", "bureau_balance", "bureau_updates"]),
    ],
)
def test_maintenance_handles_new_files_and_rewritten_source(
    spark, tmp_path, job, names
):
    def run_and_check(source_dir):
        expected = (
            connect_duckdb(source_dir)
            .sql(load_check_sql(job.__name__))
            .to_arrow_table()
        )
        assert_same_rows(job(spark, source_dir, tmp_path / "out").toArrow(), expected)

    tables = {name: make_edge_case_tables()[name] for name in names}
    run_and_check(
        write_tables(
            tmp_path / "in", {name: table[:120] for name, table in tables.items()}
        )
    )
    run_and_check(
        write_tables(
            tmp_path / "in", {name: table[120:] for name, table in tables.items()}
        )
    )
    trimmed_tables = {
        name: table[50:] if name.endswith("balance") else table
        for name, table in tables.items()
    }
    run_and_check(write_tables(tmp_path / "rewritten", trimmed_tables))


def test_merge_is_idempotent_per_delivery_id(spark, awkward_dir, tmp_path):
    for delivery_id in ("march", "april", "march"):
        summary_df = card_summary_monthly_merge(
            spark, awkward_dir, tmp_path, delivery_id=delivery_id
        )
    assert (
        summary_df.groupBy().sum("cc_count").first()[0]
        == 2 * make_edge_case_tables()["credit_card_balance"].num_rows
    )
