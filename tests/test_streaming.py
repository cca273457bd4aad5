"""Streaming results must match batch results regardless of row order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from riskloom.jobs import find_jobs
from riskloom.model.settings import BoostingSettings
from riskloom.plans.check_sql import load_check_sql
from riskloom.plans.features.categories import category_vocabulary
from riskloom.plans.features.loans import pos_features
from riskloom.plans.modelling.scoring import score_applications
from riskloom.sources.outputs import Outputs
from riskloom.sources.workspace import ensure_checkpoint_dir
from riskloom.streaming.applications import stream_application_scoring
from riskloom.streaming.bureau import stream_csv_ingest
from riskloom.streaming.histories import stream_pos_features
from riskloom.streaming.runner import TriggerOptions
from tests.awkward_tables import make_edge_case_tables
from tests.building import collect_sorted, make_source_table, write_tables
from tests.comparing import assert_same_rows, connect_duckdb
from tests.stopping import stopped_before_commit

ONE_FILE_PER_BATCH = TriggerOptions(files_per_batch=1)

STREAMS = {
    "stream_installment_features": (
        "installments_payments",
        "live_installment_features",
    ),
    "stream_pos_features": ("pos_cash_balance", "live_pos_features"),
    "stream_card_behaviour": ("credit_card_balance", "live_card_behaviour"),
    "stream_bureau_status": ("bureau_balance", "live_bureau_status"),
    "stream_bureau_debt": ("bureau_updates", "live_bureau_debt"),
    "stream_csv_ingest": ("bureau_csv_lines", "file_tallies"),
}


def prepare_stream_source(source_dir, name):
    """Write every table except ``name`` and return a function that appends the next third of its shuffled rows."""
    tables = make_edge_case_tables()
    stream_table = tables.pop(name)
    write_tables(source_dir, tables)
    shuffled_indices = random.Random(4).sample(
        range(stream_table.num_rows), stream_table.num_rows
    )
    batches = (
        stream_table.take(pa.array(shuffled_indices[start::3])) for start in range(3)
    )
    return lambda: write_tables(source_dir, {name: next(batches)})


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_up_to_date_after_each_batch_and_restart(spark, tmp_path, name):
    (source_table, result_table), source_dir = STREAMS[name], str(tmp_path / "in")
    write_next_batch = prepare_stream_source(source_dir, source_table)

    def run_and_check():
        result_df = find_jobs()[name](
            spark, source_dir, tmp_path / "out", pace=ONE_FILE_PER_BATCH
        )
        assert_same_rows(
            result_df.toArrow(),
            connect_duckdb(source_dir).sql(load_check_sql(name)).to_arrow_table(),
        )

    write_next_batch()
    run_and_check()
    write_next_batch()
    with stopped_before_commit(result_table):
        run_and_check()
    write_next_batch()
    run_and_check()


def test_replayed_lines_are_stored_exactly_once(spark, awkward_dir, tmp_path):
    with stopped_before_commit("quarantined_lines"):
        stream_csv_ingest(spark, awkward_dir, tmp_path)
    counts = (
        stream_csv_ingest(spark, awkward_dir, tmp_path)
        .groupBy()
        .sum("n_accepted", "n_rejected")
        .first()
    )
    stored_dfs = Outputs(spark, tmp_path).read_all(
        ["accepted_credits", "quarantined_lines"]
    )
    assert [df.count() for df in stored_dfs.values()] == list(counts)


def test_application_features_resume_without_duplicates(spark, tmp_path):
    name = "stream_application_features"
    source_dir = str(tmp_path / "in")
    write_next_batch = prepare_stream_source(source_dir, "application_test")
    for _ in range(3):
        write_next_batch()
        result_df = find_jobs()[name](spark, source_dir, tmp_path / "out")
    assert_same_rows(
        result_df.toArrow(),
        connect_duckdb(source_dir).sql(load_check_sql(name)).to_arrow_table(),
    )


def test_stream_handles_high_cardinality_categories_without_leaking_scratch_files(
    spark, tmp_path
):
    def make_applications(name, ids):
        rows = (
            {
                "sk_id_curr": i,
                "organization_type": f"o{i % 6000}",
                "occupation_type": f"j{i}",
            }
            for i in ids
        )
        return {
            name: make_source_table(
                name,
                ({**row, "amt_income_total": 2.0 * row["sk_id_curr"]} for row in rows),
            )
        }

    def run_stream(ids):
        write_tables(source_dir, make_applications("application_test", ids))
        result_df = find_jobs()["stream_application_features"](
            spark, source_dir, tmp_path / "out"
        )
        scratch_dir = Path(
            ensure_checkpoint_dir(spark).removeprefix("file:"), "riskloom"
        )
        return collect_sorted(result_df.select("organization_code", "inc_by_org")), set(
            scratch_dir.glob("*/*")
        )

    history_tables = {
        name: make_edge_case_tables()[name]
        for name in ("bureau", "installments_payments")
    }
    source_dir = write_tables(
        tmp_path / "in",
        history_tables | make_applications("application_train", range(6000)),
    )
    _, scratch_paths_before = run_stream([6001])
    assert run_stream([11_999]) == ([(1, 2.0), (5999, 11_998.0)], scratch_paths_before)


def test_scoring_resumes_with_original_model_and_matches_batch_scores(spark, tmp_path):
    source_dir = str(tmp_path / "in")
    output_dir = tmp_path / "out"
    write_next_batch = prepare_stream_source(source_dir, "application_test")
    write_next_batch()
    stream_application_scoring(
        spark,
        source_dir,
        output_dir,
        settings=BoostingSettings(max_rounds=3, min_leaf_rows=5),
    )
    write_next_batch()
    write_next_batch()
    scores = collect_sorted(
        stream_application_scoring(
            spark, source_dir, output_dir, pace=ONE_FILE_PER_BATCH
        )
    )

    valid_ids = connect_duckdb(source_dir).sql(
        "SELECT sk_id_curr FROM application_test WHERE code_gender IS DISTINCT FROM 'XNA'"
    )
    assert [row[:1] for row in scores] == sorted(valid_ids.fetchall())
    assert (
        all(0 < prediction < 1 for _, prediction in scores)
        and len({row[1] for row in scores}) > 1
    )
    assert scores == collect_sorted(
        score_applications(
            spark, source_dir, model_dir=f"{output_dir}/fitted_for_scoring/model"
        )
    )


def test_stream_reads_initially_empty_csv_directory(spark, tmp_path):
    csv_dir = tmp_path / "in" / "POS_CASH_balance.csv"
    csv_dir.mkdir(parents=True)
    assert stream_pos_features(spark, tmp_path / "in", tmp_path / "out").isEmpty()
    header = (
        "SK_ID_CURR,SK_ID_PREV,MONTHS_BALANCE,SK_DPD,SK_DPD_DEF,NAME_CONTRACT_STATUS\n"
    )
    (csv_dir / "march.csv").write_text(header + "1,10,-2,4,0,Active\n")
    (csv_dir / "april.csv").write_text(header + "1,10,-1,,0,Completed\n")
    result_df = stream_pos_features(
        spark, tmp_path / "in", tmp_path / "out", pace=ONE_FILE_PER_BATCH
    )
    actual_df = result_df.select(
        "pos_count", "pos_sk_dpd_mean", "pos_name_contract_status_active_mean"
    )
    assert collect_sorted(actual_df) == [(2, 4, 0.5)]


def test_stream_with_stored_vocabulary_has_all_category_share_columns(
    spark, awkward_dir, tmp_path
):
    category_vocabulary(spark, awkward_dir, tmp_path)
    pos_features(spark, awkward_dir, tmp_path)
    result_df = stream_pos_features(spark, awkward_dir, vocabulary_dir=tmp_path)
    assert_same_rows(
        result_df.toArrow(),
        Outputs(spark, tmp_path).table("pos_features").read().toArrow(),
    )


def test_stream_with_trigger_interval_keeps_polling_for_files(spark, tmp_path):
    source_dir = str(tmp_path / "in")
    outputs = Outputs(spark, tmp_path / "out")
    write_next_batch = prepare_stream_source(source_dir, "pos_cash_balance")

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while outputs.table("live_pos_features").version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    write_next_batch()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_pos_features,
            spark,
            source_dir,
            outputs.path,
            pace=TriggerOptions(interval="1 second"),
        )
        try:
            wait_for_version(1)
            write_next_batch()
            wait_for_version(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    expected = (
        connect_duckdb(source_dir)
        .sql(load_check_sql("stream_pos_features"))
        .to_arrow_table()
    )
    assert_same_rows(future.result().toArrow(), expected)
