"""The four join patterns: feature join, merge with suffixes, lookup join and semi join."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT, mean_exprs
from riskloom.operators.columns import project
from riskloom.operators.joins import (
    join_features,
    keep_matching,
    join_lookup,
    merge_with_suffixes,
)
from riskloom.operators.rollup import roll_up
from riskloom.plans.features.matrix import ROW_IDS
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID, LABEL, LOAN_ID


def history_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join bureau credit and previous application counts to each application; NULL where there is no match."""
    sources = Sources(spark, source_dir)
    history_counts = [
        roll_up(sources.table("bureau"), [APPLICANT_ID], {"n_credits": ROW_COUNT}),
        roll_up(
            sources.table("previous_application"),
            [APPLICANT_ID],
            {"n_previous": ROW_COUNT},
        ),
    ]
    return join_features(
        project(sources.applications(), ROW_IDS), history_counts, APPLICANT_ID
    )


def amounts_now_and_before(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each application's amounts (``_x``) with the applicant's means over previous applications (``_y``)."""
    sources = Sources(spark, source_dir)
    amount_columns = ["amt_credit", "amt_annuity"]
    previous_means = roll_up(
        sources.table("previous_application"),
        [APPLICANT_ID],
        mean_exprs(amount_columns),
    )
    return merge_with_suffixes(
        project(sources.applications(), ROW_IDS, amount_columns),
        [previous_means],
        APPLICANT_ID,
    )


def payments_with_loan_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each payment with its loan's contract type."""
    payments, loans = (
        Sources(spark, source_dir)
        .tables(["installments_payments", "previous_application"])
        .values()
    )
    return join_lookup(
        payments, project(loans, [LOAN_ID, "name_contract_type"]), [LOAN_ID]
    )


def payments_before_trouble(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the past payments of applicants with a positive label (payment difficulties on the new loan)."""
    payments, train_df = (
        Sources(spark, source_dir)
        .tables(["installments_payments", "application_train"])
        .values()
    )
    return keep_matching(payments, train_df.filter(f"{LABEL} = 1"), [APPLICANT_ID])
