"""Features from an applicant's previous applications to this lender."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import (
    StatisticsSpec,
    fraction_exprs,
    statistic_exprs,
)
from riskloom.functions.arithmetic import ratio
from riskloom.functions.categories import Categories, build_indicator_conditions
from riskloom.operators.cleaning import replace_sentinel_with_null
from riskloom.operators.columns import project, with_columns
from riskloom.operators.rollup import roll_up
from riskloom.plans.features.categories import CORE_CATEGORIES, STATUS, read_history
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, DAYS_SENTINEL, SCHEDULE_DAYS

IS_APPROVED = f"{STATUS} = 'Approved'"
SEGMENTS = {"approved_": IS_APPROVED, "refused_": f"{STATUS} = 'Refused'"}

# Per-applicant statistics over previous applications.
STATISTICS = {
    "amt_annuity": ["max", "mean"],
    "amt_application": ["max", "mean"],
    "amt_credit": ["max", "mean"],
    "app_credit_perc": ["max", "mean"],
    "amt_down_payment": ["max", "mean"],
    "amt_goods_price": ["max", "mean"],
    "hour_appr_process_start": ["max", "mean"],
    "rate_down_payment": ["max", "mean"],
    "days_decision": ["max", "mean"],
    "cnt_payment": ["mean", "sum"],
}
_MINOR_IN_SEGMENTS = {"amt_goods_price", "hour_appr_process_start"}


def build_previous_features(
    previous: DataFrame, categories: Categories, *, with_null: bool = True
) -> DataFrame:
    """Aggregate previous applications to one row per applicant."""
    df = replace_sentinel_with_null(previous, SCHEDULE_DAYS, DAYS_SENTINEL)
    df = with_columns(df, {"app_credit_perc": ratio("amt_application", "amt_credit")})
    return roll_up(df, [APPLICANT_ID], _measures(STATISTICS, categories, with_null))


def previous_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    with_null: bool = True,
    debug: bool = False,
) -> DataFrame:
    """Write per-applicant statistics for previous applications (all, approved, refused) and category fractions."""
    history = read_history(
        Sources.for_run(spark, source_dir, debug), "previous_application"
    )
    features = build_previous_features(*history, with_null=with_null)
    stored = Outputs(spark, output_dir, dry_run=debug).deliver(
        "previous_features", features
    )
    core_spec = {
        field: statistics
        for field, statistics in STATISTICS.items()
        if field not in _MINOR_IN_SEGMENTS
    }
    return project(
        stored,
        [
            APPLICANT_ID,
            *_measures(core_spec, CORE_CATEGORIES["previous_application"], with_null),
        ],
    )


def _measures(
    segment_spec: StatisticsSpec, categories: Categories, with_null: bool
) -> dict[str, str]:
    measures = statistic_exprs(STATISTICS, "prev_")
    for prefix, condition in SEGMENTS.items():
        measures |= statistic_exprs(segment_spec, prefix, where=condition)
    return measures | fraction_exprs(
        build_indicator_conditions(categories, with_null=with_null), "prev_", "_mean"
    )
