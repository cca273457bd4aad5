"""Tests for staged AUC, the AUC after each boosting round."""

import math
import random

import pytest

from riskloom.model.early_stopping import compute_staged_auc
from riskloom.operators.ranking import Ranking
from riskloom.session import create_small_df
from tests.measuring import measured_work


@pytest.mark.parametrize(("groups", "bucket_rows"), [(["part"], 50), ([], 10_000)])
def test_staged_auc_matches_ranking_auc_per_round(
    spark, monkeypatch, groups, bucket_rows
):
    monkeypatch.setattr("riskloom.model.early_stopping._BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr("riskloom.model.early_stopping._BORDER_SAMPLE", 0.5)
    rng = random.Random(3)
    edge_cases = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5]
    rows = [("one class", 1, [0.1, None]), ("no scores", 0, None)]
    for _ in range(600):
        staged_scores = [
            rng.choice([rng.choice(edge_cases), rng.gauss(0, 1)])
            for _ in range(rng.randrange(5))
        ]
        rows.append(
            (rng.choice(["a", "b", None]), rng.choice([0, 1, None]), staged_scores)
        )
    df = create_small_df(
        spark, rows, "part string, label int, stages array<double>"
    ).repartition(3)
    exploded_df = df.selectExpr("*", "posexplode(stages)").selectExpr(
        "*", "pos + 7 AS round_no"
    )
    expected_df = Ranking(exploded_df, "col", "label", [*groups, "round_no"]).auc()
    actual_df = compute_staged_auc(df, "stages", "label", groups, first=7)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_staged_auc_does_not_shuffle_one_record_per_score(spark):
    columns = [
        "int(id % 2) AS label",
        "transform(sequence(1, 10), n -> sin(id * n)) AS stages",
    ]
    with measured_work(spark) as metrics:
        curve = compute_staged_auc(
            spark.range(0, 20_000, 1, 2).selectExpr(*columns), "stages", "label", []
        ).collect()
    assert [(point.n_positive, point.n_negative) for point in curve] == [
        (10_000, 10_000)
    ] * 10
    assert metrics["shuffled"] < 1000
