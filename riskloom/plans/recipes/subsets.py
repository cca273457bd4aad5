"""Column selection, filtering, unions and sorting."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import split_labelled
from riskloom.operators.columns import (
    columns_except,
    project,
    string_columns,
    with_prefix,
)
from riskloom.operators.reshaping import union_with_tag
from riskloom.operators.top_rows import sort_descending, top_k
from riskloom.plans.features.applications import (
    DROPPED_DOCUMENTS,
    contact_flag_columns,
    document_flag_columns,
    filter_valid_applications,
)
from riskloom.plans.features.bureau import IS_ACTIVE
from riskloom.plans.recipes.groups import outside_debt
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, LABEL, LOAN_ID, ORIGIN


def loan_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select each application's requested loan terms. Other columns are pruned from the scan."""
    term_columns = [
        "name_contract_type",
        "amt_credit",
        "amt_annuity",
        "amt_goods_price",
    ]
    return project(
        all_applications(spark, source_dir), [ORIGIN, APPLICANT_ID, *term_columns]
    )


def without_rare_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the applications without the document flags that the model ignores."""
    return all_applications(spark, source_dir).drop(*DROPPED_DOCUMENTS)


def application_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select each application's contact and document flags, identified by column name."""
    applications = all_applications(spark, source_dir)
    return project(
        applications,
        [ORIGIN, APPLICANT_ID],
        contact_flag_columns(applications),
        document_flag_columns(applications),
    )


def application_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select each application's categorical columns, identified by their string type."""
    applications = all_applications(spark, source_dir)
    return project(applications, [APPLICANT_ID], string_columns(applications))


def anonymous_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the model inputs from the labelled applications: all columns except the IDs and the label."""
    train_df = Sources(spark, source_dir).table("application_train")
    return project(
        train_df, columns_except(train_df, [LABEL, APPLICANT_ID, CREDIT_ID, LOAN_ID])
    )


def prefixed_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bureau credits with all non-ID columns prefixed with ``buro_``, ready to be joined."""
    return with_prefix(
        Sources(spark, source_dir).table("bureau"),
        "buro_",
        without=[CREDIT_ID, APPLICANT_ID],
    )


def valid_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the applications with a valid or missing gender code."""
    return project(
        filter_valid_applications(all_applications(spark, source_dir)),
        [ORIGIN, APPLICANT_ID, "code_gender"],
    )


def active_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active bureau credits. The filter is pushed down to the scan."""
    return Sources(spark, source_dir).table("bureau").filter(IS_ACTIVE)


def applications_by_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag each valid application as training or scoring data, depending on whether it has a label."""
    valid_df = project(
        filter_valid_applications(all_applications(spark, source_dir)),
        [APPLICANT_ID, LABEL],
    )
    labelled_df, unlabelled_df = split_labelled(valid_df, LABEL)
    return union_with_tag(
        {"training": labelled_df, "scoring": unlabelled_df}, "used_for"
    )


def all_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the train and test applications by column name; unlabelled rows get a NULL label."""
    return Sources(spark, source_dir).applications()


def monthly_arrears(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the monthly days past due of loans and cards, tagged by source table."""
    tables = Sources(spark, source_dir).tables(
        ["pos_cash_balance", "credit_card_balance"]
    )
    columns = [APPLICANT_ID, LOAN_ID, "months_balance", "sk_dpd"]
    return union_with_tag(
        {name: project(df, columns) for name, df in tables.items()}, "table_name"
    )


def credits_by_debt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all bureau credits sorted by debt in descending order."""
    credits = project(
        Sources(spark, source_dir).table("bureau"),
        [CREDIT_ID, APPLICANT_ID, "amt_credit_sum_debt"],
    )
    return sort_descending(credits, "amt_credit_sum_debt", CREDIT_ID)


def largest_debtors(
    spark: SparkSession, source_dir: str, *, count: int = 50
) -> DataFrame:
    """Return the top ``count`` applicants, ranked by total debt to other lenders."""
    return top_k(
        outside_debt(spark, source_dir), "debt", APPLICANT_ID, count, "debt_rank"
    )
