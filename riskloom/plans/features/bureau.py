"""Bureau features for credits with other lenders. Monthly balances are aggregated by credit, then by applicant."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import (
    StatisticsSpec,
    mean_from_sum,
    means_from_sums,
    fraction_exprs,
    statistic_exprs,
)
from riskloom.functions.categories import Categories, build_indicator_conditions
from riskloom.functions.missing import equals
from riskloom.functions.sql import quote
from riskloom.operators.columns import project
from riskloom.operators.joins import join_features
from riskloom.operators.rollup import roll_up
from riskloom.plans.features.categories import (
    CORE_CATEGORIES,
    Vocabulary,
    fit_history_categories,
)
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID

IS_ACTIVE = "credit_active = 'Active'"
# Use the same predicates as the category shares, so each segment's count is computed once and reused.
SEGMENTS = {
    "active_": equals("credit_active", "Active"),
    "closed_": equals("credit_active", "Closed"),
}
MONTH_SPAN = statistic_exprs({"months_balance": ["min", "max", "size"]})

# Per-applicant statistics over the credit columns. ALL_STATISTICS adds those over the monthly history.
CREDIT_STATISTICS = {
    "days_credit": ["mean", "var"],
    "days_credit_enddate": ["mean"],
    "days_credit_update": ["mean"],
    "credit_day_overdue": ["mean"],
    "amt_credit_max_overdue": ["mean"],
    "amt_credit_sum": ["mean", "sum"],
    "amt_credit_sum_debt": ["mean", "sum"],
    "amt_credit_sum_overdue": ["mean"],
    "amt_credit_sum_limit": ["mean", "sum"],
    "amt_annuity": ["max", "mean"],
    "cnt_credit_prolong": ["sum"],
}
ALL_STATISTICS = CREDIT_STATISTICS | {
    "months_balance_min": ["min"],
    "months_balance_max": ["max"],
    "months_balance_size": ["mean", "sum"],
}

# Mean-only columns are included in the core statistics over all credits, but not in the per-segment ones.
_CORE_SEGMENT_STATISTICS = {
    column: stats for column, stats in ALL_STATISTICS.items() if stats != ["mean"]
}


def applicant_statistics(
    segment_statistics: StatisticsSpec = ALL_STATISTICS,
) -> dict[str, str]:
    """Return aggregate expressions over all of an applicant's credits and over the active and closed segments."""
    agg_exprs = statistic_exprs(ALL_STATISTICS, "buro_") | means_from_sums(
        ALL_STATISTICS, "buro_"
    )
    for prefix, condition in SEGMENTS.items():
        agg_exprs |= statistic_exprs(
            segment_statistics, prefix, condition
        ) | means_from_sums(segment_statistics, prefix, condition)
    return agg_exprs


CORE_STATISTICS = list(applicant_statistics(_CORE_SEGMENT_STATISTICS))


def summarise_months(
    balance: DataFrame, categories: Categories, *, with_null: bool = True
) -> DataFrame:
    """Return the first and last month, monthly row count and status shares for each credit."""
    return roll_up(
        balance, [CREDIT_ID], MONTH_SPAN, _status_shares(categories, with_null)
    )


def build_bureau_features(
    credits: DataFrame,
    balance: DataFrame,
    vocabulary: Vocabulary,
    *,
    with_null: bool = True,
) -> DataFrame:
    """Return one feature row per applicant with bureau credits. Status shares weight all credits equally."""
    balance_summary = summarise_months(
        balance, vocabulary["bureau_balance"], with_null=with_null
    )
    enriched_credits = join_features(credits, [balance_summary], CREDIT_ID)
    return roll_up(
        enriched_credits,
        [APPLICANT_ID],
        applicant_statistics(),
        applicant_shares(vocabulary, with_null),
    )


def bureau_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    with_null: bool = True,
    debug: bool = False,
) -> DataFrame:
    """Write per-applicant bureau statistics (all, active and closed credits) and category shares."""
    sources = Sources.for_run(spark, source_dir, debug)
    vocabulary = fit_history_categories(sources, ["bureau", "bureau_balance"])
    features = build_bureau_features(
        *sources.tables(vocabulary).values(), vocabulary, with_null=with_null
    )
    output_df = Outputs(spark, output_dir, dry_run=debug).deliver(
        "bureau_features", features
    )
    return project(
        output_df,
        [APPLICANT_ID, *CORE_STATISTICS, *applicant_shares(CORE_CATEGORIES, with_null)],
    )


def applicant_shares(vocabulary: Vocabulary, with_null: bool) -> dict[str, str]:
    """Return aggregate expressions for an applicant's credit category shares and mean monthly status shares."""
    category_share_exprs = fraction_exprs(
        build_indicator_conditions(vocabulary["bureau"], with_null=with_null),
        "buro_",
        "_mean",
    )
    # A credit's status shares are all non-null if it has monthly rows, and all NULL otherwise.
    status_share_exprs = {
        f"buro_{name}_mean": mean_from_sum(quote(name), counted="months_balance_size")
        for name in _status_shares(vocabulary["bureau_balance"], with_null)
    }
    return category_share_exprs | status_share_exprs


def _status_shares(categories: Categories, with_null: bool) -> dict[str, str]:
    return fraction_exprs(
        build_indicator_conditions(categories, with_null=with_null), suffix="_mean"
    )
