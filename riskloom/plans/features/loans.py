"""Features from monthly snapshots of point-of-sale (POS) and cash loans."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT, fraction_exprs, statistic_exprs
from riskloom.functions.categories import Categories, build_indicator_conditions
from riskloom.operators.columns import project
from riskloom.operators.rollup import roll_up
from riskloom.plans.features.categories import CORE_CATEGORIES, read_history
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID

# Per-applicant statistics over monthly loan snapshots.
STATISTICS = {
    "months_balance": ["max", "mean", "size"],
    "sk_dpd": ["max", "mean"],
    "sk_dpd_def": ["max", "mean"],
}


def build_pos_features(
    states: DataFrame, categories: Categories, *, with_null: bool = True
) -> DataFrame:
    """Aggregate monthly loan snapshots to one row per applicant. ``states`` may be a streaming DataFrame."""
    return roll_up(states, [APPLICANT_ID], _measures(categories, with_null))


def pos_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    with_null: bool = True,
    debug: bool = False
) -> DataFrame:
    """Write each applicant's arrears and status fractions over the monthly loan snapshots."""
    history = read_history(
        Sources.for_run(spark, source_dir, debug), "pos_cash_balance"
    )
    features = build_pos_features(*history, with_null=with_null)
    stored = Outputs(spark, output_dir, dry_run=debug).deliver("pos_features", features)
    return project(
        stored,
        [APPLICANT_ID, *_measures(CORE_CATEGORIES["pos_cash_balance"], with_null)],
    )


def _measures(categories: Categories, with_null: bool) -> dict[str, str]:
    status_fractions = fraction_exprs(
        build_indicator_conditions(categories, with_null=with_null), "pos_", "_mean"
    )
    return (
        statistic_exprs(STATISTICS, "pos_")
        | status_fractions
        | {"pos_count": ROW_COUNT}
    )
