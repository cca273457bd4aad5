"""Aggregates per applicant, loan, card or credit."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import (
    ROW_COUNT,
    count_nonzero,
    counts,
    mean_exprs,
    percent_below,
    statistic_exprs,
    total,
)
from riskloom.functions.categories import build_indicator_conditions, merge_categories
from riskloom.operators.columns import numeric_columns
from riskloom.operators.encoding import fit_categories
from riskloom.operators.medians import compute_group_medians
from riskloom.operators.rollup import roll_up, value_counts
from riskloom.plans.features import previous
from riskloom.plans.features.bureau import CREDIT_STATISTICS
from riskloom.plans.features.cards import CARD_KEYS, statement_fields
from riskloom.plans.features.categories import CORE_CATEGORIES, STATUS
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, LOAN_ID


def credit_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the model's bureau credit statistics by credit type, across all applicants."""
    return roll_up(
        Sources(spark, source_dir).table("bureau"),
        ["credit_type"],
        statistic_exprs(CREDIT_STATISTICS),
    )


def reporting_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the first and the last month reported for each bureau credit."""
    balance_df = Sources(spark, source_dir).table("bureau_balance")
    return roll_up(
        balance_df, [CREDIT_ID], statistic_exprs({"months_balance": ["min", "max"]})
    )


def mean_card_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average the balance and credit limit across all cards by month."""
    statements = Sources(spark, source_dir).table("credit_card_balance")
    return roll_up(
        statements,
        ["months_balance"],
        mean_exprs(["amt_balance", "amt_credit_limit_actual"]),
    )


def outside_debt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each applicant's debt to other lenders; 0 if no amount is reported."""
    return roll_up(
        Sources(spark, source_dir).table("bureau"),
        [APPLICANT_ID],
        {"debt": total("amt_credit_sum_debt")},
    )


def payment_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the variance and standard deviation of payment amounts per loan."""
    payments = Sources(spark, source_dir).table("installments_payments")
    return roll_up(
        payments, [LOAN_ID], statistic_exprs({"amt_payment": ["var", "std"]})
    )


def months_per_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the monthly snapshots of each point-of-sale or cash loan."""
    return roll_up(
        Sources(spark, source_dir).table("pos_cash_balance"),
        [LOAN_ID],
        {"n_months": ROW_COUNT},
    )


def payments_received(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each applicant's instalment rows with a non-null payment amount."""
    payments = Sources(spark, source_dir).table("installments_payments")
    return roll_up(
        payments, [APPLICANT_ID], statistic_exprs({"amt_payment": ["count"]})
    )


def distinct_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the distinct loans in each applicant's payment history."""
    payments = Sources(spark, source_dir).table("installments_payments")
    return roll_up(payments, [APPLICANT_ID], statistic_exprs({LOAN_ID: ["nunique"]}))


def median_income_by_employer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact median applicant income by organization type."""
    applications = Sources(spark, source_dir).applications()
    return compute_group_medians(
        applications, ["organization_type"], {"median_income": "amt_income_total"}
    )


def amounts_by_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate requested amounts by loan purpose, separately for approved and refused applications."""
    agg_spec = {"amt_application": ["size", "mean", "sum"]}
    segment_exprs = [
        statistic_exprs(agg_spec, prefix, where=condition)
        for prefix, condition in previous.SEGMENTS.items()
    ]
    return roll_up(
        Sources(spark, source_dir).table("previous_application"),
        ["loan_purpose"],
        *segment_exprs
    )


def loan_state_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the max, mean, sum and variance of each numeric monthly loan snapshot column per applicant."""
    snapshots = Sources(spark, source_dir).table("pos_cash_balance")
    agg_spec = dict.fromkeys(
        numeric_columns(snapshots, without=[APPLICANT_ID, LOAN_ID]),
        ["max", "mean", "sum", "var"],
    )
    return roll_up(snapshots, [APPLICANT_ID], statistic_exprs(agg_spec))


def means_per_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average every numeric statement column for each card."""
    statements = Sources(spark, source_dir).table("credit_card_balance")
    return roll_up(statements, CARD_KEYS, mean_exprs(statement_fields(statements)))


def instalments_paid_on_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the card instalments paid per applicant, using each card's maximum cumulative count."""
    statements = Sources(spark, source_dir).table("credit_card_balance")
    cards = roll_up(statements, CARD_KEYS, {"paid": "max(cnt_instalment_mature_cum)"})
    return roll_up(
        cards, [APPLICANT_ID], {"n_cards": ROW_COUNT, "instalments_paid": total("paid")}
    )


def statuses_per_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the months that each bureau credit spent in each status."""
    return value_counts(
        Sources(spark, source_dir).table("bureau_balance"), [CREDIT_ID], "status"
    )


def decisions_per_applicant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each applicant's previous applications, pivoted by contract status."""
    previous_df = Sources(spark, source_dir).table("previous_application")
    categories = merge_categories(
        fit_categories(previous_df, [STATUS]), CORE_CATEGORIES["previous_application"]
    )
    return roll_up(
        previous_df,
        [APPLICANT_ID],
        counts(
            build_indicator_conditions(
                categories, with_null=False, prefixes={STATUS: "n"}
            )
        ),
    )


def months_in_arrears(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each card's statements with non-zero or missing days past due."""
    statements = Sources(spark, source_dir).table("credit_card_balance")
    return roll_up(statements, CARD_KEYS, {"n_months": count_nonzero("sk_dpd")})


def missed_minimums_per_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the percentage of each card's statements with a payment below the minimum due."""
    percent_missed = percent_below("amt_payment_current", "amt_inst_min_regularity")
    return roll_up(
        Sources(spark, source_dir).table("credit_card_balance"),
        CARD_KEYS,
        {"percent_missed": percent_missed},
    )
