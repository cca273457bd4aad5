"""Credit card features from monthly statements: behaviour measures and summary statistics."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import (
    ROW_COUNT,
    count_below,
    count_nonzero,
    counts,
    statistic_expr,
    statistic_exprs,
    total,
)
from riskloom.functions.arithmetic import percent_ratio, ratio, truncated_ratio
from riskloom.functions.categories import Categories, build_indicator_conditions
from riskloom.functions.sql import quote
from riskloom.operators.columns import (
    numeric_columns,
    project,
    with_columns,
    with_prefix,
)
from riskloom.operators.rollup import aggregate, roll_up
from riskloom.plans.features.categories import CORE_CATEGORIES, read_history
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID

CARD_KEYS = [APPLICANT_ID, LOAN_ID]
"""Grouping keys for a card. NULL card ids form one extra group per applicant, which per-card measures exclude."""

BEHAVIOUR_PREFIX = "cc_bal_"
SUMMARY_PREFIX = "cc_"

CARD_TOTALS = {
    "statements": ROW_COUNT,
    "instalments_paid": "max(cnt_instalment_mature_cum)",
    "months_past_due": count_nonzero("sk_dpd"),
    "missed_minimums": count_below("amt_payment_current", "amt_inst_min_regularity"),
    **statistic_exprs(
        {
            "sk_dpd": ["sum", "count"],
            "amt_drawings_atm_current": ["sum"],
            "amt_drawings_current": ["sum"],
            "cnt_drawings_current": ["sum"],
        }
    ),
}
"""Partial aggregates per ``CARD_KEYS``, used to derive ``BEHAVIOUR_MEASURES`` without rescanning the statements."""

_HAS_CARD = f"{LOAN_ID} IS NOT NULL"
BEHAVIOUR_MEASURES = {
    "no_loans1": f"sum(if({_HAS_CARD}, statements, 0))",
    "instalments_per_loan": truncated_ratio(
        total("instalments_paid", _HAS_CARD), f"count({LOAN_ID})"
    ),
    "dpd_count": statistic_expr("mean", "months_past_due", _HAS_CARD),
    "avg_dpd": ratio("sum(sk_dpd_sum)", "sum(sk_dpd_count)"),
    "percentage_missed_payments": percent_ratio(
        "sum(missed_minimums)", "sum(statements)"
    ),
    "cash_card_ratio": percent_ratio(
        "sum(amt_drawings_atm_current_sum)", "sum(amt_drawings_current_sum)"
    ),
    "drawings_ratio": percent_ratio(
        "sum(amt_drawings_current_sum)", "sum(cnt_drawings_current_sum)"
    ),
}
"""Applicant-level card behaviour measures, aggregated from ``CARD_TOTALS``."""


def statement_fields(statements: DataFrame) -> list[str]:
    """Return the numeric statement columns, excluding the key columns."""
    return numeric_columns(statements, without=CARD_KEYS)


def build_card_behaviour(
    statements: DataFrame, categories: Categories, *, with_null: bool = False
) -> DataFrame:
    """Return statement means, status fractions and behaviour per applicant, using two aggregations and no join."""
    fields = statement_fields(statements)
    status_conditions = build_indicator_conditions(categories, with_null=with_null)
    sum_count_exprs = statistic_exprs(dict.fromkeys(fields, ["sum", "count"]))
    per_applicant = roll_up(
        aggregate(
            statements,
            CARD_KEYS,
            CARD_TOTALS | sum_count_exprs,
            counts(status_conditions),
        ),
        [APPLICANT_ID],
        {LOAN_ID: BEHAVIOUR_MEASURES["no_loans1"]},
        {
            name: ratio(
                f"sum({quote(name + '_sum')})", f"sum({quote(name + '_count')})"
            )
            for name in fields
        },
        {
            name: ratio(f"sum({quote(name)})", "sum(statements)")
            for name in status_conditions
        },
        BEHAVIOUR_MEASURES,
    )
    return with_prefix(per_applicant, BEHAVIOUR_PREFIX, without=[APPLICANT_ID])


def card_behaviour(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    with_null: bool = False,
    debug: bool = False,
) -> DataFrame:
    """Write each applicant's instalments per card, arrears, missed minimum payments, cash use and statement means."""
    statements, categories = read_history(
        Sources.for_run(spark, source_dir, debug), "credit_card_balance"
    )
    build_features = partial(build_card_behaviour, statements, with_null=with_null)
    stored = Outputs(spark, output_dir, dry_run=debug).deliver(
        "card_behaviour", build_features(categories)
    )
    return project(
        stored, build_features(CORE_CATEGORIES["credit_card_balance"]).columns
    )


def summary_statistics(fields: Iterable[str]) -> dict[str, str]:
    """Return aggregate expressions for the max, mean, sum and variance of each field, plus the statement count."""
    spec = dict.fromkeys(fields, ["max", "mean", "sum", "var"])
    return statistic_exprs(spec, SUMMARY_PREFIX) | {f"{SUMMARY_PREFIX}count": ROW_COUNT}


def build_card_summary(
    statements: DataFrame, categories: Categories, *, with_null: bool = True
) -> DataFrame:
    """Return per-applicant summary statistics for every numeric field and status indicator."""
    status_conditions = build_indicator_conditions(categories, with_null=with_null)
    encoded = with_columns(
        statements,
        {name: f"bigint({condition})" for name, condition in status_conditions.items()},
    )
    return roll_up(
        encoded, [APPLICANT_ID], summary_statistics(statement_fields(encoded))
    )


def card_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    with_null: bool = True,
    debug: bool = False,
) -> DataFrame:
    """Write the alternative card features: the max, mean, sum and variance of every statement column."""
    statements, categories = read_history(
        Sources.for_run(spark, source_dir, debug), "credit_card_balance"
    )
    summary = build_card_summary(statements, categories, with_null=with_null)
    stored = Outputs(spark, output_dir, dry_run=debug).deliver("card_summary", summary)
    status_conditions = build_indicator_conditions(
        CORE_CATEGORIES["credit_card_balance"], with_null=with_null
    )
    return project(
        stored,
        [
            APPLICANT_ID,
            *summary_statistics([*statement_fields(statements), *status_conditions]),
        ],
    )
