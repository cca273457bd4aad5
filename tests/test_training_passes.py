"""Tests for the number of data passes in boosting. Reducing passes must not change the fitted trees."""

import gc
from unittest.mock import patch

import pytest
from pyspark import RDD

from riskloom.model.bin_index import BinIndex
from riskloom.model.boosting import (
    Booster,
    _freeze_imports,
    _compute_left_histograms,
    _iter_staged_scores,
)
from riskloom.model.settings import BoostingSettings
from riskloom.model.training_table import TrainingTable

FOLDS = [1, 2, 3]


@pytest.fixture(scope="module")
def table(spark):
    df = spark.range(0, 1500, 1, 2).selectExpr(
        "id",
        "int(2 * sin(id) + sin(2 * id) + sin(7 * id) > 1) AS label",
        "int(id % 3) + 1 AS fold",
        "transform(sequence(1, 6), n -> float(if((id + n) % 17 = 0, NULL, sin(id * n)))) AS features",
    )
    return TrainingTable(df, ["id"], "label", [f"x{n}" for n in range(6)])


def test_most_depth_two_trees_take_one_pass(table):
    with Booster(table, FOLDS, BoostingSettings(max_rounds=12)) as booster:
        with patch.object(
            RDD, "collect", autospec=True, side_effect=RDD.collect
        ) as collect_spy:
            booster.grow(12, FOLDS)
    assert all(len(booster.model(fold).splits()[11]) == 3 for fold in FOLDS)
    assert 12 <= collect_spy.call_count <= 16


def test_speculative_and_lockstep_training_produce_same_trees(table, monkeypatch):
    settings = BoostingSettings(
        5, learning_rate=0.5, max_depth=4, row_fraction=0.5, min_leaf_rows=5
    )
    monkeypatch.setattr("riskloom.model.boosting._MIN_VALUES_PER_TASK", 5000)
    monkeypatch.setattr("riskloom.model.boosting._PASSES_PER_REFRESH", 4)
    with Booster(table, FOLDS, settings) as speculative:
        speculative.grow(5, FOLDS)
    monkeypatch.setattr(
        "riskloom.model.boosting._expected_root",
        lambda tree, histograms, offsets: 0 * histograms[:1],
    )
    with Booster(table, FOLDS, settings) as lockstep:
        for _ in range(5):
            lockstep.grow(1, FOLDS)
    assert all(
        speculative.model(fold).to_document() == lockstep.model(fold).to_document()
        for fold in FOLDS
    )


def test_freeze_imports_limits_gc_tracked_objects_in_tasks(spark):
    def count_tracked_objects(_):
        _freeze_imports()
        return len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([0], 1).map(count_tracked_objects).collect()[0]
        <= 20_000
    )


def test_fold_histograms_skip_held_out_blocks(table, monkeypatch):
    monkeypatch.setattr("riskloom.model.boosting._BLOCK_ROWS", 500)
    settings = BoostingSettings(max_rounds=1)
    with Booster(table, FOLDS, settings) as booster:
        blocks = booster._blocks.collect()
        recent_trees = {fold: booster._trees[fold][:0] for fold in FOLDS}
    with patch.object(
        BinIndex, "sums", autospec=True, side_effect=BinIndex.sums
    ) as sums_spy:
        histograms = dict(
            _compute_left_histograms(
                recent_trees, booster._drafts, 0, booster._bins.starts, settings, blocks
            )
        )
    assert [len(call.args[1]) for call in sums_spy.call_args_list] == [4, 4, 4]
    assert [histograms[fold][0, 0][0, 2].sum() for fold in FOLDS] == [
        1000 * len(table.features)
    ] * 3


def test_blocks_are_scored_only_out_of_fold(table, monkeypatch):
    monkeypatch.setattr("riskloom.model.boosting._BLOCK_ROWS", 500)
    with Booster(table, FOLDS, BoostingSettings(max_rounds=2)) as booster:
        blocks = booster._blocks.collect()
    with patch.object(
        BinIndex, "steps", autospec=True, side_effect=BinIndex.steps
    ) as steps_spy:
        rows = [
            row
            for block in blocks
            for row in _iter_staged_scores(booster._trees, False, block)
        ]
    assert steps_spy.call_count == len(blocks) == 3
    assert [row[:2] for row in rows] == [
        (fold, True) for fold in FOLDS for _ in range(500)
    ]
