from collections import Counter

import pytest
from pytest import approx

from riskloom.operators.folds import assign_folds, assign_stable_folds, split_fold
from riskloom.plans.evaluation.splits import (
    fold_balance,
    kfold_assign,
    stratified_assign,
)
from tests.comparing import data_folder


def create_labelled_df(spark, n_rows):
    return spark.range(-5, n_rows - 5).selectExpr("id", "int(id % 9 = 0) AS label")


def collect_folds_by_id(df):
    return {row.id: row.fold for row in df.collect()}


@pytest.mark.parametrize("count", [0, 3, 1003])
def test_folds_are_balanced_with_larger_folds_first(spark, count):
    rows = assign_folds(
        create_labelled_df(spark, count), "id", size_as="size"
    ).collect()
    sizes = Counter(row.fold for row in rows)
    assert [sizes[fold] for fold in range(1, 6)] == [
        count // 5 + (fold <= count % 5) for fold in range(1, 6)
    ]
    assert all(row.size == sizes[row.fold] for row in rows)


@pytest.mark.parametrize("stratify_by", [None, "label"])
def test_folds_depend_on_the_seed_but_not_on_partitioning(spark, stratify_by):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    df = create_labelled_df(spark, 500)
    repartitioned_df = create_labelled_df(other_session, 500).repartition(7)
    folds = collect_folds_by_id(assign_folds(df, "id", stratify_by=stratify_by))
    assert (
        collect_folds_by_id(
            assign_folds(repartitioned_df, "id", stratify_by=stratify_by)
        )
        == folds
    )

    reseeded = collect_folds_by_id(
        assign_folds(df, "id", stratify_by=stratify_by, seed=1)
    )
    assert sum(reseeded[key] == fold for key, fold in folds.items()) == approx(
        100, abs=40
    )
    assert sum(folds.get(key + 5) == fold for key, fold in folds.items()) == approx(
        100, abs=40
    )


def test_stratified_folds_are_balanced_per_class_and_overall(spark):
    rows = stratified_assign(spark, data_folder("sf0.001")).collect()
    for labels in ([0], [1], [0, 1]):
        sizes = [
            sum(row.fold == fold and row.target in labels for row in rows)
            for fold in range(1, 6)
        ]
        assert max(sizes) - min(sizes) <= 1


def test_fold_balance_matches_kfold_assignment(spark, awkward_dir):
    rows = kfold_assign(spark, awkward_dir).collect()
    report = fold_balance(spark, awkward_dir).collect()
    assert len(report) == 10
    for fold, split, n_rows, positive_rate in report:
        labels = [
            row.target for row in rows if (row.fold == fold) == (split == "valid")
        ]
        assert (n_rows, positive_rate) == (
            len(labels),
            approx(sum(labels) / len(labels)),
        )


def test_stable_folds_do_not_change_when_rows_are_added(spark):
    small, large = (
        collect_folds_by_id(assign_stable_folds(create_labelled_df(spark, n), "id"))
        for n in (50, 300)
    )
    assert small.items() <= large.items()
    assert small[42] == 948882366281748624 % 5 + 1


def test_split_fold_excludes_rows_with_null_fold(spark):
    train_df, valid_df = split_fold(
        spark.range(4).selectExpr("id", "nullif(id, 0) AS fold"), 2
    )
    assert (set(collect_folds_by_id(train_df)), set(collect_folds_by_id(valid_df))) == (
        {1, 3},
        {2},
    )


def test_single_fold_is_rejected(spark):
    with pytest.raises(ValueError, match="at least two folds"):
        assign_folds(create_labelled_df(spark, 5), "id", 1)
