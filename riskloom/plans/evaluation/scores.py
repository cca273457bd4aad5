"""Ranking metrics for external scores and individual features as predictors of payment difficulties.

Lower scores indicate higher risk. No model is fitted, so folds are assigned by applicant ID modulo the fold
count and only show how much a metric varies. Fold 0 pools all folds.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import quote
from riskloom.operators.columns import numeric_columns, project, string_columns
from riskloom.operators.encoding import CELL_COLUMNS, unpivot_categories
from riskloom.operators.folds import (
    FOLD,
    FOLDS,
    assign_remainder_folds,
    with_pooled_fold,
)
from riskloom.operators.ranking import (
    Ranking,
    downsample_curves,
    precision_recall_points,
    ranking_metrics,
    roc_points,
    summarise_folds,
)
from riskloom.operators.reshaping import POSITION, to_long, union_all, with_column_names
from riskloom.operators.top_rows import top_features
from riskloom.plans.features.applications import nullify_employment_sentinel
from riskloom.session import create_small_df, spread
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID, EXTERNAL_SCORES, LABEL
from riskloom.sources.workspace import materialize

MAIN_SCORE = "ext_source_2"
"""The external score that is populated for nearly every application."""

_SCORE_AND_FOLD = [POSITION, FOLD]


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve of each external score, per fold and pooled."""
    return _with_score_names(_rank_external_scores(spark, source_dir).auc())


def approx_roc_auc(
    spark: SparkSession, source_dir: str, *, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each external score's AUC to within ``tolerance``, for a quick check on large datasets."""
    return _with_score_names(
        _rank_external_scores(spark, source_dir).approximate_auc(tolerance)
    )


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the step-wise average precision of each external score, per fold and pooled."""
    return _score_metrics(spark, source_dir).drop("auc")


def fold_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each external score's pooled AUC and average precision, with their variation across folds."""
    score_names = create_small_df(
        spark, [(name,) for name in EXTERNAL_SCORES], "score_name string"
    )
    return summarise_folds(
        union_all([_score_metrics(spark, source_dir), score_names]), ["score_name"]
    )


def roc_curve(
    spark: SparkSession, source_dir: str, *, score: str = MAIN_SCORE
) -> DataFrame:
    """Return all points of a score's ROC curve, per fold and pooled."""
    return roc_points(_compute_thresholds(spark, source_dir, score), [FOLD])


def pr_curve(
    spark: SparkSession, source_dir: str, *, score: str = MAIN_SCORE
) -> DataFrame:
    """Return all points of a score's precision-recall curve, per fold and pooled."""
    return precision_recall_points(
        _compute_thresholds(spark, source_dir, score), [FOLD]
    )


def chart_curve_points(
    spark: SparkSession, source_dir: str, *, score: str = MAIN_SCORE
) -> DataFrame:
    """Downsample a score's ROC and precision-recall curves to a few hundred exact points per fold for plotting."""
    return downsample_curves(_compute_thresholds(spark, source_dir, score), [FOLD])


def auc_by_segment(
    spark: SparkSession, source_dir: str, *, score: str = MAIN_SCORE
) -> DataFrame:
    """Compute a score's AUC for each value of every categorical application column."""
    train = Sources(spark, source_dir).table("application_train")
    columns = string_columns(train)
    segments = unpivot_categories(train, columns, [LABEL, score])
    return with_column_names(
        Ranking(
            segments, quote(score), LABEL, CELL_COLUMNS, low_is_positive=True
        ).auc(),
        columns,
    )


def top_features_by_auc(
    spark: SparkSession, source_dir: str, *, count: int = 50
) -> DataFrame:
    """Return the top ``count`` numeric application columns, ranked by the distance of their univariate AUC from 0.5."""
    train = nullify_employment_sentinel(
        spread(Sources(spark, source_dir).table("application_train"), APPLICANT_ID)
    )
    features = numeric_columns(train, without=[APPLICANT_ID, LABEL])
    join_keys = ["feature", FOLD]
    long_df = to_long(
        assign_remainder_folds(train, APPLICANT_ID),
        [FOLD, LABEL],
        features,
        "value",
        "DOUBLE",
    )
    auc_df = with_column_names(
        Ranking(long_df, "value", LABEL, _SCORE_AND_FOLD).auc(), features, "feature"
    )
    feature_fold_pairs = create_small_df(
        spark, product(features, range(1, FOLDS + 1)), f"feature string, {FOLD} int"
    )
    joined_df = feature_fold_pairs.join(materialize(auc_df), join_keys, "left")
    return top_features(
        project(joined_df, join_keys, {"importance": "coalesce(abs(auc - 0.5), 0)"}),
        count,
    )


def _read_applications_with_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    return assign_remainder_folds(
        Sources(spark, source_dir).table("application_train"), APPLICANT_ID
    )


def _compute_thresholds(spark: SparkSession, source_dir: str, score: str) -> DataFrame:
    scores_df = with_pooled_fold(
        project(_read_applications_with_folds(spark, source_dir), [FOLD, LABEL, score])
    )
    return Ranking(
        scores_df, quote(score), LABEL, [FOLD], low_is_positive=True
    ).thresholds()


def _rank_external_scores(spark: SparkSession, source_dir: str) -> Ranking:
    long_df = to_long(
        _read_applications_with_folds(spark, source_dir),
        [FOLD, LABEL],
        EXTERNAL_SCORES,
        "score",
        "DOUBLE",
    )
    return Ranking(
        with_pooled_fold(long_df), "score", LABEL, _SCORE_AND_FOLD, low_is_positive=True
    )


def _score_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _with_score_names(
        ranking_metrics(
            _rank_external_scores(spark, source_dir).thresholds(), _SCORE_AND_FOLD
        )
    )


def _with_score_names(per_score: DataFrame) -> DataFrame:
    return with_column_names(per_score, EXTERNAL_SCORES, "score_name")
