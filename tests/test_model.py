"""Tests for the model layer on a small synthetic dataset with a known signal."""

import math
import random
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pytest import approx

from riskloom.model.boosting import Booster, fit_boosted_trees
from riskloom.model.cross_validation import run_cross_validation
from riskloom.model.early_stopping import find_best_rounds
from riskloom.model.settings import BoostingSettings
from riskloom.model.training_table import TrainingTable
from riskloom.operators.folds import assign_folds
from riskloom.session import create_small_df
from tests.brute_force import pairwise_auc
from tests.building import collect_sorted

SETTINGS = BoostingSettings(
    max_rounds=40, learning_rate=0.3, patience=2, min_leaf_rows=10
)
N_LABELLED_ROWS = 900


@pytest.fixture(scope="module")
def table(spark):
    """Training data where risk rises with ``strong`` and null ``gappy``; ``noise`` and ``empty`` are uninformative."""
    rng = random.Random(8)
    rows = []
    for row_id in range(N_LABELLED_ROWS + 50):
        signal = rng.gauss(0, 1)
        nullable_value = rng.choice([None, rng.gauss(0, 1)])
        label = (
            int(signal + (nullable_value is None) + rng.gauss(0, 1) > 1.5)
            if row_id < N_LABELLED_ROWS
            else None
        )
        rows.append((row_id, label, signal, nullable_value, rng.random(), None))
    matrix = create_small_df(
        spark,
        rows,
        "id int, label int, strong double, gappy double, noise double, empty int",
    )
    return TrainingTable.build(
        matrix,
        assign_folds(matrix.where("label IS NOT NULL"), "id", 3),
        ["id"],
        "label",
    )


@pytest.fixture(scope="module")
def result(table):
    with patch("riskloom.model.cross_validation.ROUNDS_PER_SPAN", 5):
        yield run_cross_validation(table, 3, SETTINGS, with_training_auc=True)


@pytest.mark.parametrize(
    ("curve", "patience", "expected"),
    [
        ([0.6, 0.7, 0.69, 0.7, 0.8], 2, (2, 0.7, 4)),
        ([0.6, 0.7, 0.69, 0.7, 0.8], 3, (5, 0.8, 5)),
        ([0.5, 0.5, 0.5], 100, (1, 0.5, 3)),
        ([None, None, None], 1, (3, None, 3)),
    ],
)
def test_early_stopping_selects_best_round(spark, curve, patience, expected):
    rows = [(1, round_no, auc) for round_no, auc in enumerate(curve, start=1)]
    curves = create_small_df(
        spark, reversed(rows), "fold int, round_no int, auc double"
    )
    assert collect_sorted(find_best_rounds(curves, ["fold"], patience)) == [
        (1, *expected)
    ]


def fit_predict_newton_stumps(values, labels, n_rounds, learning_rate):
    """Boost stumps on one feature, trying every threshold with NaNs on either side, and return the probabilities."""
    log_odds = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))
    left_masks = [
        (values <= threshold) | nans
        for threshold in np.unique(values)
        for nans in (np.isnan(values), False)
    ]
    for _ in range(n_rounds):
        probabilities = 1 / (1 + np.exp(-log_odds))
        grad, hess = probabilities - labels, probabilities * (1 - probabilities)
        splits = [(left, ~left) for left in left_masks if 0 < left.sum() < len(left)]
        for leaf in max(
            splits,
            key=lambda split: sum(
                grad[mask].sum() ** 2 / hess[mask].sum() for mask in split
            ),
        ):
            log_odds[leaf] -= learning_rate * grad[leaf].sum() / hess[leaf].sum()
    return 1 / (1 + np.exp(-log_odds))


def test_boosted_trees_match_exhaustive_split_search(spark):
    rng = np.random.default_rng(0)
    values = rng.choice([-math.inf, -3, 0, 0.5, 2, 9, math.inf, math.nan], 400)
    labels = (
        rng.random(400) < np.where(np.isnan(values), 0.7, 0.2 + 0.3 * (values > 0))
    ).astype(int)
    rows = zip(range(400), labels.tolist(), values.tolist(), strict=True)
    table = TrainingTable.build(
        create_small_df(spark, rows, "id int, label int, x double"),
        None,
        ["id"],
        "label",
    )
    settings = BoostingSettings(
        23,
        learning_rate=0.1,
        max_depth=1,
        min_leaf_rows=1,
        min_split_gain=0,
        l1=0,
        l2=0,
    )
    model = fit_boosted_trees(table, settings)
    for n_rounds in (2, 23):
        expected = fit_predict_newton_stumps(values, labels, n_rounds, 0.1)
        assert model.cut(n_rounds).probabilities(values[:, None]) == approx(
            expected, abs=1e-5
        )


def test_rare_missing_values_are_split_from_the_lowest_values(spark):
    matrix = spark.range(5000).selectExpr(
        "id", "int(id % 100 = 7) AS label", "if(id % 100 = 7, NULL, sin(id)) AS x"
    )
    model = fit_boosted_trees(
        TrainingTable.build(matrix, None, ["id"], "label"),
        BoostingSettings(1, max_depth=1),
    )
    nan_score, *scores = model.probabilities(
        np.array([[math.nan], [-math.inf], [-1.0], [0.0], [1.0], [math.inf]])
    )
    assert (
        len(set(scores)) == 1
        and nan_score > scores[0]
        and model.split_counts() == {"x": 1}
    )


def test_trees_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("riskloom.model.boosting._MIN_VALUES_PER_TASK", 10)
    monkeypatch.setattr("riskloom.model.boosting._MERGE_FAN_IN", 3)
    settings = replace(
        SETTINGS,
        max_rounds=3,
        max_depth=3,
        row_fraction=0.7,
        min_leaf_rows=5,
        bin_sample_rows=200,
    )

    def fit_models(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        matrix = session.range(600).selectExpr(
            "id", "sin(id) AS x", "cos(7 * id) AS y", "int(x > y) AS label"
        )
        table = TrainingTable.build(
            matrix, assign_folds(matrix, "id", 2), ["id"], "label"
        )
        return [
            model.to_document()
            for model in run_cross_validation(table, 2, settings).models.values()
        ]

    assert fit_models(2) == fit_models(7)


def test_out_of_fold_predictions_cover_each_labelled_row_once_with_high_auc(result):
    held_out = result.held_out.toPandas()
    assert (
        sorted(held_out.id) == list(range(N_LABELLED_ROWS))
        and held_out.prediction.between(0, 1).all()
    )
    for fold, n_rows, n_positive, _, auc in result.fold_report().collect():
        rows = held_out[held_out.fold == fold] if fold else held_out
        assert (n_rows, n_positive) == (len(rows), rows.label.sum())
        assert auc == approx(pairwise_auc(rows.label, rows.prediction))
        assert auc > 0.75


def test_held_out_rows_do_not_leak_into_training(table):
    overfit_settings = BoostingSettings(
        max_rounds=1, max_depth=12, min_leaf_rows=1, max_bins=600
    )
    predictions = run_cross_validation(
        table.with_features(["noise"]), 3, overfit_settings
    ).held_out.toPandas()
    assert pairwise_auc(predictions.label, predictions.prediction) == approx(
        0.5, abs=0.07
    )


def test_each_fold_trains_until_early_stopping(table, result):
    curves = result.learning_curves().toPandas().sort_values("round_no")
    assert curves.round_no.max() > 3 * SETTINGS.patience
    assert (
        result.measured.groupBy("fold", "held_out", "round_no")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    with Booster(table, [1, 2, 3], SETTINGS) as uninterrupted_booster:
        uninterrupted_booster.grow(int(curves.round_no.max()), [1, 2, 3])
    rows = table.dealt_rows().toPandas()
    matrix = np.array(list(rows.features), np.float32)
    for fold, curve in curves.groupby("fold"):
        model = uninterrupted_booster.model(fold)
        staged_preds = [
            model.cut(n_rounds).probabilities(matrix) for n_rounds in curve.round_no
        ]
        is_held_out = (rows.fold == fold).to_numpy()
        for column, mask in (("valid_auc", is_held_out), ("train_auc", ~is_held_out)):
            assert list(curve[column]) == approx(
                [pairwise_auc(rows.label[mask], pred[mask]) for pred in staged_preds]
            )

        best_round = int(curve.valid_auc.to_numpy().argmax()) + 1
        assert (
            list(curve.round_no[curve.is_best])
            == [best_round]
            == [len(result.models[fold].trees)]
        )
        assert list(curve.round_no) == list(
            range(1, best_round + SETTINGS.patience + 1)
        )


def test_importances_count_splits_in_retained_trees(result):
    importances = result.importances().toPandas()
    totals = importances.groupby("feature").importance.sum()
    assert (
        len(importances) == 12
        and totals.idxmax() == "strong"
        and totals["gappy"] > 0 == totals["empty"]
    )
    for fold, rows in importances.groupby("fold"):
        assert rows.importance.sum() == sum(
            len(set(leaves)) - 1 for leaves in result.models[fold].trees.log_odds
        )


def test_unlabelled_predictions_are_averaged_across_fold_models(result):
    scored = result.unlabelled().toPandas()
    assert len(scored) == 50
    assert list(scored.prediction) == approx(
        list(scored.filter(like="prediction_").mean(axis=1))
    )
    assert not scored.prediction_1.equals(scored.prediction_2)
