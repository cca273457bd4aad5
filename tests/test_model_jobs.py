"""End-to-end tests for the modelling jobs on the sample tables, using few boosting rounds."""

import inspect
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pytest import approx

from riskloom.jobs import find_jobs
from riskloom.model.settings import BoostingSettings
from riskloom.plans.check_sql import load_check_sql
from riskloom.plans.features.matrix import FeatureEncoding, build_feature_matrix
from riskloom.plans.maintenance.scores import rescore_after_updates
from riskloom.plans.modelling import scoring
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.workspace import checkpoint
from tests.awkward_tables import make_edge_case_tables
from tests.building import collect_sorted, write_tables
from tests.comparing import assert_same_rows, data_folder, connect_duckdb
from tests.stopping import stopped_before_commit

FAST_SETTINGS = BoostingSettings(max_rounds=2, learning_rate=0.5)
RUN_TIME = datetime(2030, 1, 2, 3, 4)


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


def read_valid_ids(data_dir, origin):
    applications = pd.read_parquet(f"{data_dir}/application_{origin}.parquet")
    return sorted(applications.sk_id_curr[applications.code_gender != "XNA"])


def read_csv_parts(csv_dir):
    return pd.concat(map(pd.read_csv, csv_dir.glob("*.csv"))).sort_values("SK_ID_CURR")


def test_jobs_train_to_convergence_by_default():
    settings_params = {
        inspect.signature(job).parameters.get("settings")
        for job in find_jobs().values()
    } - {None}
    assert {
        (param.default.max_rounds, param.default.patience) for param in settings_params
    } == {(10_000, 100)}


def test_rescoring_recovers_from_interruption_and_matches_full_rebuild(spark, tmp_path):
    tables = make_edge_case_tables()
    settings = BoostingSettings(8, learning_rate=0.3, max_depth=3, min_leaf_rows=3)
    updates = tables["bureau_updates"]
    out_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path / "in", tables | {"bureau_updates": updates[:20]})
    with stopped_before_commit("current_predictions", 1):
        rescore_after_updates(spark, data_dir, out_dir, settings=settings)
    write_tables(data_dir, {"bureau_updates": updates[20:45]})
    result = (
        rescore_after_updates(spark, data_dir, out_dir)
        .toPandas()
        .set_index("sk_id_curr")
    )

    conn = connect_duckdb(data_dir)
    merged = (
        conn.sql(load_check_sql("bureau_upsert"))
        .to_arrow_table()
        .select(tables["bureau"].column_names)
    )
    model = scoring.RiskModel.load(spark, f"{out_dir}/rescoring/model")
    merged_sources = Sources(
        spark, write_tables(tmp_path / "merged", tables | {"bureau": merged})
    )
    rebuilt = build_feature_matrix(merged_sources, model.encoding)
    rebuilt = checkpoint(rebuilt)
    stored = Outputs(spark, out_dir).table("current_matrix", ["sk_id_curr", "origin"])
    assert_same_rows(stored.read().toArrow(), rebuilt.toArrow())
    for column, matrix in (
        ("prediction", rebuilt),
        ("prediction_before", stored.read(1)),
    ):
        assert result[column].to_dict() == approx(
            dict(model.score_matrix(matrix.where("origin = 'test'")).collect())
        )

    updated_credit_ids = set(updates[:45]["sk_id_bureau"].to_pylist())
    credit_versions = tables["bureau"].to_pylist() + merged.to_pylist()
    affected_applicant_ids = {
        row["sk_id_curr"]
        for row in credit_versions
        if row["sk_id_bureau"] in updated_credit_ids
    }
    assert result.refreshed.to_dict() == {
        key: key in affected_applicant_ids for key in read_valid_ids(data_dir, "test")
    }
    assert {row.sk_id_curr for row in stored.changed_keys(1).collect()} < set(
        stored.read().toPandas().sk_id_curr
    )


def test_model_save_load_round_trip(spark, awkward_dir, tmp_path):
    sources = Sources(spark, awkward_dir)
    encoding = FeatureEncoding.fit(sources)
    matrix = checkpoint(build_feature_matrix(sources, encoding))
    model = scoring.RiskModel.fit(
        matrix.where("target IS NOT NULL"),
        encoding,
        BoostingSettings(3, min_leaf_rows=5),
    )
    model.save(spark, tmp_path)
    loaded = scoring.RiskModel.load(spark, tmp_path)
    assert (loaded.encoding, loaded.ensemble.to_document()) == (
        model.encoding,
        model.ensemble.to_document(),
    )
    assert collect_sorted(loaded.score_matrix(matrix)) == collect_sorted(
        model.score_matrix(matrix)
    )


def test_saved_model_artifacts_reproduce_scores(spark, folder, tmp_path):
    scores = dict(
        scoring.saved_model_scoring(
            spark, folder, tmp_path, settings=FAST_SETTINGS
        ).collect()
    )
    assert sorted(scores) == read_valid_ids(folder, "test")
    assert dict(
        scoring.score_applications(
            spark, folder, model_dir=f"{tmp_path}/model"
        ).collect()
    ) == approx(scores)


def test_fitted_trees_are_listed_in_order(spark, folder):
    trees = scoring.fitted_trees(spark, folder, settings=FAST_SETTINGS).collect()
    assert [tree.round_no for tree in trees] == [1, 2] and "source" in trees[
        0
    ].split_features
    assert all(2 <= tree.n_leaves <= 4 for tree in trees)
