"""Instalment payment features measuring lateness and underpayment."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import (
    means_from_sums,
    segment_size,
    fraction_exprs,
    statistic_exprs,
)
from riskloom.functions.arithmetic import difference, positive_part, ratio
from riskloom.functions.categories import Categories, build_indicator_conditions
from riskloom.operators.columns import with_columns
from riskloom.operators.rollup import roll_up
from riskloom.plans.features.categories import read_history
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID

SCHEDULE_VERSION = "num_instalment_version"
DELAY = difference("days_entry_payment", "days_instalment")
"""Days from an instalment's due date to its payment date; negative for early payments."""

# Per-applicant statistics over payments.
VERSION_COUNT = statistic_exprs({SCHEDULE_VERSION: ["nunique"]}, "instal_")
STATISTICS = {
    "dpd": ["max", "mean", "sum", "min", "std"],
    "dbd": ["max", "mean", "sum", "min", "std"],
    "payment_perc": ["max", "mean", "var", "min", "std"],
    "payment_diff": ["max", "mean", "var", "min", "std"],
    "amt_instalment": ["max", "mean", "sum", "min", "std"],
    "amt_payment": ["min", "max", "mean", "sum", "std"],
    "days_entry_payment": ["max", "mean", "sum", "std"],
}


def payment_measures(where: str | None = None) -> dict[str, str]:
    """Return aggregate expressions for ``STATISTICS`` and the payment count, optionally filtered by ``where``."""
    return statistic_exprs(STATISTICS, "instal_", where) | {
        "instal_count": segment_size(where)
    }


def with_payment_features(payments: DataFrame) -> DataFrame:
    """Add the fraction paid, the shortfall, days past due (``dpd``) and days before due (``dbd``)."""
    return with_columns(
        payments,
        {
            "payment_perc": ratio("amt_payment", "amt_instalment"),
            "payment_diff": difference("amt_instalment", "amt_payment"),
            "dpd": positive_part(DELAY),
            "dbd": positive_part(difference("days_instalment", "days_entry_payment")),
        },
    )


def build_installment_features(
    payments: DataFrame, categories: Categories, *, with_null: bool = True
) -> DataFrame:
    """Aggregate payments to one row per applicant. Each partial payment is counted separately."""
    category_fractions = fraction_exprs(
        build_indicator_conditions(categories, with_null=with_null), "instal_", "_mean"
    )
    # The distinct version count shuffles all aggregation buffers twice, so means and sums share buffers. This stays out
    # of ``payment_measures`` because a streaming query can only resume with the state schema in its checkpoint.
    measures = payment_measures() | means_from_sums(STATISTICS, "instal_")
    return roll_up(
        with_payment_features(payments),
        [APPLICANT_ID],
        VERSION_COUNT,
        measures,
        category_fractions,
    )


def installment_features(
    spark: SparkSession, source_dir: str, *, with_null: bool = True, debug: bool = False
) -> DataFrame:
    """Compute each applicant's lateness and underpayment features over all instalment payments."""
    history = read_history(
        Sources.for_run(spark, source_dir, debug), "installments_payments"
    )
    return build_installment_features(*history, with_null=with_null)
