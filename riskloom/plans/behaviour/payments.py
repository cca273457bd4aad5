"""Per-applicant aggregates of installment payments."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import (
    ROW_COUNT,
    count_where,
    segment_size,
    fraction_where,
    statistic_exprs,
)
from riskloom.functions.arithmetic import difference, unbounded_ratio
from riskloom.functions.missing import nan_to_null
from riskloom.operators.columns import with_columns
from riskloom.operators.medians import compute_group_medians
from riskloom.operators.rollup import roll_up
from riskloom.plans.features.installments import DELAY, with_payment_features
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID

RECENT_DAYS = (730, 365, 90)
TREND_DAYS = 365

_PERIOD_STATISTICS = {
    "dpd": ["mean", "max"],
    "payment_diff": ["sum"],
    "amt_payment": ["sum"],
}


def payment_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact median payment amount, installment amount and payment delay per applicant."""
    value_exprs = {
        "payment_median": "amt_payment",
        "instalment_median": "amt_instalment",
        "delay_median": DELAY,
    }
    return compute_group_medians(
        _read_payments(spark, source_dir), [APPLICANT_ID], value_exprs
    )


def recent_payment_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute delinquency metrics overall and per due-date lookback window, plus the days-past-due trend."""
    period_filters = {"all_": None} | {
        f"d{days}_": f"days_instalment >= -{days}" for days in RECENT_DAYS
    }
    agg_exprs = [
        {f"{prefix}count": segment_size(condition)}
        | statistic_exprs(_PERIOD_STATISTICS, prefix, condition)
        for prefix, condition in period_filters.items()
    ]
    segments = roll_up(
        with_payment_features(_read_payments(spark, source_dir)),
        [APPLICANT_ID],
        *agg_exprs,
    )
    return with_columns(
        segments, {"dpd_trend": difference(f"d{TREND_DAYS}_dpd_mean", "all_dpd_mean")}
    )


def loan_level_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate delinquency by loan and then by applicant, so loans are weighted equally regardless of length."""
    per_loan = roll_up(
        with_payment_features(_read_payments(spark, source_dir)),
        [APPLICANT_ID, LOAN_ID],
        {
            "n_rows": ROW_COUNT,
            "worst_dpd": "max(dpd)",
            "late_share": fraction_where("dpd > 0"),
        },
    )
    return roll_up(
        per_loan,
        [APPLICANT_ID],
        {
            "n_loans": ROW_COUNT,
            "n_late_loans": count_where("late_share > 0"),
            "rows_per_loan": "avg(n_rows)",
        },
        statistic_exprs({"worst_dpd": ["sum"], "late_share": ["mean", "max"]}),
    )


def ratio_with_infinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the paid-to-due ratio with floating-point semantics, where division by zero can yield infinity.

    The regular features use NULL instead; this job is for reconciling them with results from other tools.
    """
    payments = with_columns(
        _read_payments(spark, source_dir),
        {"perc": unbounded_ratio("amt_payment", "amt_instalment")},
    )
    return roll_up(
        payments,
        [APPLICANT_ID],
        {
            "n_rows": ROW_COUNT,
            "n_infinite": count_where("abs(perc) = double('inf')"),
            "n_missing": count_where("perc IS NULL"),
        },
        statistic_exprs({"perc": ["max", "min"]}),
        {"perc_mean": nan_to_null("avg(perc)")},
    )


def _read_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).table("installments_payments")
