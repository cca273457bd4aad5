"""Strategies for splitting labelled applications into cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT, count_where
from riskloom.functions.arithmetic import ratio
from riskloom.operators.columns import project
from riskloom.operators.folds import (
    FOLD,
    FOLDS,
    SHUFFLE_SEED,
    STRATIFIED_SEED,
    assign_folds,
    assign_stable_folds,
    explode_fold_roles,
)
from riskloom.operators.rollup import aggregate
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID, LABEL


def kfold_assign(
    spark: SparkSession,
    source_dir: str,
    *,
    folds: int = FOLDS,
    seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """Assign labelled applications to shuffled, reproducible folds of equal size."""
    return assign_folds(
        _read_labels(spark, source_dir),
        APPLICANT_ID,
        folds,
        seed=seed,
        size_as="fold_size",
    )


def stratified_assign(
    spark: SparkSession,
    source_dir: str,
    *,
    folds: int = FOLDS,
    seed: int = STRATIFIED_SEED,
) -> DataFrame:
    """Assign labelled applications to shuffled folds of equal size, stratified by label."""
    return assign_folds(
        _read_labels(spark, source_dir),
        APPLICANT_ID,
        folds,
        stratify_by=LABEL,
        seed=seed,
    )


def stable_fold_split(
    spark: SparkSession, source_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Return each fold's training and validation rows. Adding applications does not change existing assignments."""
    return explode_fold_roles(
        assign_stable_folds(_read_labels(spark, source_dir), APPLICANT_ID, folds), folds
    )


def fold_balance(
    spark: SparkSession, source_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Return the row count and positive rate of each shuffled fold's training and validation sets."""
    assignments = assign_folds(_read_labels(spark, source_dir), APPLICANT_ID, folds)
    per_fold = aggregate(
        assignments,
        [FOLD],
        {"n_rows": ROW_COUNT, "n_positive": count_where(f"{LABEL} = 1")},
    )
    return aggregate(
        explode_fold_roles(per_fold, folds),
        [FOLD, "used_for"],
        {
            "n_rows": "sum(n_rows)",
            "positive_rate": ratio("sum(n_positive)", "sum(n_rows)"),
        },
    )


def _read_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return project(
        Sources(spark, source_dir).table("application_train"), [APPLICANT_ID, LABEL]
    )
