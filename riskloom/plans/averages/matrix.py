"""Baseline feature matrix: ordinal-encoded applications joined with the means of the five history tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal
from riskloom.operators.columns import project, string_columns
from riskloom.operators.encoding import apply_ordinal_codes, fit_ordinal_codes
from riskloom.operators.joins import merge_with_suffixes
from riskloom.plans.averages.histories import (
    build_bureau_means,
    build_card_means,
    build_installment_means,
    build_pos_means,
    build_previous_means,
)
from riskloom.plans.features.categories import fit_history_categories
from riskloom.session import run_concurrently
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_TABLES, LABEL, ORIGIN
from riskloom.sources.workspace import checkpoint

CORE_FEATURES = """
    name_contract_type code_gender flag_own_car flag_own_realty amt_income_total amt_credit_x amt_annuity_x
    amt_goods_price_x income_type occupation_type organization_type days_birth days_employed ext_source_1
    ext_source_2 ext_source_3 apartments_avg flag_document_2

    sk_id_bureau days_credit amt_credit_sum amt_credit_sum_debt amt_annuity_y status_0 status_s months_count
    months_min months_mean bureau_count ca__active

    amt_annuity amt_application amt_credit_y amt_goods_price_y days_decision days_first_drawing
    name_contract_status_approved name_contract_status_refused nb_app

    sk_id_prev months_balance sk_dpd sk_dpd_def name_contract_status_active name_contract_status_completed

    cc_bal_sk_id_prev cc_bal_months_balance cc_bal_amt_balance cc_bal_sk_dpd cc_bal_name_contract_status_active

    inst_sk_id_prev inst_days_instalment inst_days_entry_payment inst_amt_instalment inst_amt_payment
""".split()
"""A subset of each feature group, used to preview the matrix."""

# A status can occur in both previous applications and POS loans. These suffixes select the core feature on a collision.
_SHARED_STATUS_SUFFIXES = {
    "name_contract_status_approved": "_x",
    "name_contract_status_refused": "_x",
    "name_contract_status_active": "_y",
    "name_contract_status_completed": "_y",
}


def build_means_matrix(sources: Sources) -> DataFrame:
    """Encode all applications with categories fitted on the training set, and join their history means.

    No filtering or cleaning is applied. Colliding column names get the suffixes ``_x`` and ``_y``.
    """

    def encode_applications() -> DataFrame:
        applications = sources.applications()
        train = sources.table("application_train")
        columns = string_columns(train)
        return apply_ordinal_codes(
            applications, fit_ordinal_codes(train, columns, [APPLICANT_ID]), columns
        )

    encoded_df, vocabulary = run_concurrently(
        sources.spark, [encode_applications, lambda: fit_history_categories(sources)]
    )
    single_table_builders = {
        "previous_application": build_previous_means,
        "pos_cash_balance": build_pos_means,
        "credit_card_balance": build_card_means,
        "installments_payments": build_installment_means,
    }
    feature_groups = [
        build_bureau_means(
            sources.table("bureau"), sources.table("bureau_balance"), vocabulary
        ),
        *(
            build_means(sources.table(name), vocabulary[name])
            for name, build_means in single_table_builders.items()
        ),
    ]
    return merge_with_suffixes(encoded_df, feature_groups, APPLICANT_ID)


def means_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``means_train`` and ``means_test``, which share a schema, and ``means_labels``."""
    sources = Sources(spark, source_dir)
    matrix = checkpoint(build_means_matrix(sources))
    tables = {
        f"means_{origin}": matrix.filter(f"{ORIGIN} = {literal(origin)}").drop(
            ORIGIN, LABEL
        )
        for origin in APPLICATION_TABLES
    }
    tables["means_labels"] = project(
        sources.table("application_train"), [APPLICANT_ID, LABEL]
    )
    Outputs(spark, output_dir).deliver_all(tables)

    suffixed_names = {
        name: name + suffix for name, suffix in _SHARED_STATUS_SUFFIXES.items()
    }
    core_columns = {
        name: name if name in matrix.columns else suffixed_names[name]
        for name in CORE_FEATURES
    }
    return project(matrix, [ORIGIN, APPLICANT_ID, LABEL], core_columns)
