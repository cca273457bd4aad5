"""Row-wise derived columns. None of these jobs shuffles its rows."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.arithmetic import (
    difference,
    percent_ratio,
    positive_part,
    ratio,
    smoothed_ratio,
    truncated_ratio,
)
from riskloom.functions.categories import map_values
from riskloom.functions.rowwise import row_mean, row_product, row_sum, strict_sum
from riskloom.operators.columns import project
from riskloom.operators.encoding import one_hot_encode
from riskloom.operators.row_moments import with_row_moments
from riskloom.plans.averages.histories import CREDIT_PREFIXES
from riskloom.plans.features.applications import YES_NO_CODES, document_flag_columns
from riskloom.plans.features.categories import read_history
from riskloom.plans.features.matrix import ROW_IDS
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, EXTERNAL_SCORES, LOAN_ID

_STATEMENT_KEYS = [APPLICANT_ID, LOAN_ID, "months_balance"]


def credit_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot encode the categorical columns of bureau credits, using short column prefixes."""
    credits, categories = read_history(Sources(spark, source_dir), "bureau")
    return one_hot_encode(
        credits, categories, with_null=False, prefixes=CREDIT_PREFIXES
    )


def ownership_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode the yes/no car and home ownership flags as 1/0. Any other value becomes NULL."""
    flags = {
        f"owns_{asset}": map_values(f"flag_own_{asset}", YES_NO_CODES, "INT")
        for asset in ("car", "realty")
    }
    return project(Sources(spark, source_dir).applications(), ROW_IDS, flags)


def asked_to_granted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the ratio of requested to granted amount for each previous application."""
    previous_df = Sources(spark, source_dir).table("previous_application")
    return project(
        previous_df,
        [LOAN_ID],
        {"asked_to_granted": ratio("amt_application", "amt_credit")},
    )


def income_per_child(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divide each applicant's income by one plus the number of children."""
    per_child = smoothed_ratio("amt_income_total", "cnt_children")
    return project(
        Sources(spark, source_dir).applications(),
        ROW_IDS,
        {"income_per_child": per_child},
    )


def card_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each card statement's balance as a percentage of its credit limit."""
    statements = Sources(spark, source_dir).table("credit_card_balance")
    return project(
        statements,
        _STATEMENT_KEYS,
        {"percent_used": percent_ratio("amt_balance", "amt_credit_limit_actual")},
    )


def whole_annuities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each application's credit-to-annuity ratio, truncated to a whole number."""
    annuity_count = truncated_ratio("amt_credit", "amt_annuity")
    return project(
        Sources(spark, source_dir).applications(),
        ROW_IDS,
        {"whole_annuities": annuity_count},
    )


def payment_shortfalls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the amount due minus the amount paid for each payment; negative for overpayments."""
    payments = Sources(spark, source_dir).table("installments_payments")
    shortfall = difference("amt_instalment", "amt_payment")
    return project(
        payments,
        [APPLICANT_ID, LOAN_ID, "num_instalment_number"],
        {"shortfall": shortfall},
    )


def amounts_over_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each card statement's over-limit amount; 0 unless the balance is known to exceed the limit."""
    excess = positive_part(difference("amt_balance", "amt_credit_limit_actual"))
    return project(
        Sources(spark, source_dir).table("credit_card_balance"),
        _STATEMENT_KEYS,
        {"over_limit": excess},
    )


def combined_external_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multiply each application's external scores; NULL if any is missing."""
    return project(
        Sources(spark, source_dir).applications(),
        ROW_IDS,
        {"product": row_product(EXTERNAL_SCORES)},
    )


def credit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each bureau credit's debt and unused limit; NULL if either is missing."""
    credit_line = strict_sum(["amt_credit_sum_debt", "amt_credit_sum_limit"])
    return project(
        Sources(spark, source_dir).table("bureau"),
        [CREDIT_ID],
        {"credit_line": credit_line},
    )


def documents_handed_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the documents submitted with each application."""
    applications = Sources(spark, source_dir).applications()
    return project(
        applications,
        ROW_IDS,
        {"n_documents": row_sum(document_flag_columns(applications))},
    )


def mean_external_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average each application's external scores, ignoring missing values."""
    return project(
        Sources(spark, source_dir).applications(),
        ROW_IDS,
        {"mean_score": row_mean(EXTERNAL_SCORES)},
    )


def score_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the standard deviation of each application's external scores."""
    applications = Sources(spark, source_dir).applications()
    return project(
        with_row_moments(applications, EXTERNAL_SCORES, std_as="score_std"),
        [*ROW_IDS, "score_std"],
    )


def document_kurtosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the kurtosis of each application's document flags, which is highest with a single document."""
    applications = Sources(spark, source_dir).applications()
    kurtosis_df = with_row_moments(
        applications, document_flag_columns(applications), kurtosis_as="kurtosis"
    )
    return project(kurtosis_df, [*ROW_IDS, "kurtosis"])
