import bisect
import math
import random

import pytest
from pytest import approx

from riskloom.operators.ranking import (
    Ranking,
    precision_recall_points,
    ranking_metrics,
    roc_points,
    summarise_folds,
)
from riskloom.operators.top_rows import top_features
from riskloom.plans.evaluation import scores as score_jobs
from riskloom.session import create_small_df
from tests.brute_force import pairwise_auc, stepwise_precision
from tests.building import get_physical_plan, collect_sorted
from tests.comparing import data_folder

SCHEMA = "part string, label int, score double"


@pytest.fixture
def with_a_tie(spark):
    rows = [
        (1, 0.9),
        (0, 0.8),
        (1, 0.8),
        (1, 0.4),
        (0, 0.3),
        (0, 0.1),
        (1, None),
        (0, math.nan),
    ]
    return Ranking(
        create_small_df(spark, rows, "label int, score double"), "score", "label"
    )


def generate_random_rows(n_rows):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.2) for _ in range(n_rows)]
    return [
        (rng.choice("aab"), label, rng.choice([0.0, -0.0, rng.gauss(label, 1), 1.5]))
        for label in labels
    ]


def test_metrics_with_tied_scores(with_a_tie):
    assert collect_sorted(with_a_tie.auc()) == [(3, 3, approx(5 / 6))]
    assert collect_sorted(ranking_metrics(with_a_tie.thresholds(), [])) == [
        (6, 3, approx(5 / 6), approx(29 / 36))
    ]


def test_roc_and_precision_recall_curves_with_tied_scores(with_a_tie):
    thresholds = with_a_tie.thresholds()
    assert collect_sorted(
        roc_points(thresholds, []).select("point_no", "threshold", "tp", "fp")
    ) == [
        (0, None, 0, 0),
        (1, 0.9, 1, 0),
        (2, 0.8, 2, 1),
        (3, 0.4, 3, 1),
        (4, 0.3, 3, 2),
        (5, 0.1, 3, 3),
    ]
    precisions = [
        row.precision
        for row in sorted(precision_recall_points(thresholds, []).collect())
    ]
    assert precisions == approx([1, 1, 2 / 3, 0.75, 0.6, 0.5])


@pytest.mark.parametrize("low_is_positive", [False, True])
def test_metrics_over_many_buckets_match_brute_force(spark, low_is_positive):
    rows = generate_random_rows(6000) + [("one class", 0, 1.0)]
    ranking = Ranking(
        create_small_df(spark, rows, SCHEMA),
        "score",
        "label",
        ["part"],
        low_is_positive=low_is_positive,
    )
    auc_by_group = {row.part: row.auc for row in ranking.auc().collect()}
    metrics = ranking_metrics(ranking.thresholds(), ["part"]).collect()
    assert len(metrics) == 3
    for actual in metrics:
        labels = [label for group, label, _ in rows if group == actual.part]
        scores = [
            -score if low_is_positive else score
            for group, _, score in rows
            if group == actual.part
        ]
        assert (
            auc_by_group[actual.part]
            == actual.auc
            == approx(pairwise_auc(labels, scores))
        )
        assert actual.average_precision == approx(stepwise_precision(labels, scores))


def test_score_windows_are_partitioned_by_bucket(spark):
    ranking = Ranking(
        create_small_df(spark, generate_random_rows(100), SCHEMA),
        "score",
        "label",
        ["part"],
    )
    for result in (ranking.auc(), ranking.thresholds()):
        plan = get_physical_plan(result)
        assert "SinglePartition" not in plan
        score_windows = [
            line
            for line in plan.splitlines()
            if "windowspecdefinition" in line and "_order" in line
        ]
        assert score_windows and all(
            "windowspecdefinition(_bucket" in line for line in score_windows
        )


@pytest.mark.parametrize(
    "scale", [0.1, 1e-9, 1e6], ids=["spread", "crowded", "out of range"]
)
def test_approximate_auc_is_within_tolerance_at_any_scale(spark, scale):
    rows = generate_random_rows(3000)
    ranking = Ranking(
        create_small_df(spark, rows, SCHEMA), f"0.4 + score * {scale}", "label"
    )
    _, labels, scores = zip(*rows)
    assert ranking.approximate_auc().first().auc == approx(
        pairwise_auc(labels, scores), abs=0.002
    )


def test_approx_roc_auc_job_is_close_to_exact_auc(spark):
    data_dir = data_folder("sf0.01")
    exact = collect_sorted(score_jobs.roc_auc(spark, data_dir))
    estimated = collect_sorted(score_jobs.approx_roc_auc(spark, data_dir))
    assert estimated == [(*row[:-1], approx(row[-1], abs=0.002)) for row in exact]


@pytest.mark.parametrize("tables", ["awkward", "sf0.1"])
def test_chart_points_downsample_exact_curve_within_tolerance(
    spark, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else data_folder(tables)
    curve = score_jobs.roc_curve(spark, data_dir).filter("point_no > 0").collect()
    chart = collect_sorted(score_jobs.chart_curve_points(spark, data_dir))
    for fold in range(6):
        points = sorted(
            (p.threshold, p.fpr, p.tpr, p.tp / (p.tp + p.fp))
            for p in curve
            if p.fold == fold
        )
        sampled_points = [row[1:] for row in chart if row[0] == fold]
        assert len(sampled_points) <= 500 and (tables == "awkward" or len(points) > 500)
        assert {points[0], points[-1]} <= set(sampled_points) <= set(points)
        for point in points:
            floor_point = sampled_points[bisect.bisect_right(sampled_points, point) - 1]
            assert max(point[1] - floor_point[1], point[2] - floor_point[2]) <= 0.005


def test_fold_summary_uses_population_stddev_of_non_null_metrics(spark):
    rows = [(0, 0.9, None), (1, 0.7, None), (2, 0.8, None), (3, None, None)]
    summary = summarise_folds(
        create_small_df(spark, rows, "fold int, auc double, average_precision double"),
        [],
    )
    assert collect_sorted(summary) == [
        ("auc", 0.9, 2, approx(0.75), approx(0.05)),
        ("average_precision", None, 0, None, None),
    ]


def test_top_features_break_ties_by_name(spark):
    rows = [
        ("c", 1, 4),
        ("c", 2, 0),
        ("b", 1, 2),
        ("b", 2, 2),
        ("z", 1, 9),
        ("z", 2, 1),
    ]
    top_df = top_features(
        create_small_df(spark, rows, "feature string, fold int, importance int"), 2
    )
    assert collect_sorted(top_df) == [
        ("b", 1, 2, 2, 2),
        ("b", 2, 2, 2, 2),
        ("z", 1, 9, 5, 1),
        ("z", 2, 1, 5, 1),
    ]
