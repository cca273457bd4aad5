"""Jobs that encode categorical columns and add group statistics to each row."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT, total
from riskloom.functions.arithmetic import percent_ratio, ratio
from riskloom.functions.categories import NULL_LABEL, build_indicator_conditions
from riskloom.functions.sql import array_expr, literal, quote, explode_rows_expr
from riskloom.operators import encoding
from riskloom.operators.columns import project, string_columns, with_columns
from riskloom.operators.joins import join_group_stats
from riskloom.plans.features.applications import filter_valid_applications
from riskloom.plans.features.categories import STATUS
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID, ORIGIN

# This accuracy limits the rank error of percentile_approx to 0.05% of the group size.
_MEDIAN_ACCURACY = 2_000


def one_hot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode previous applications, including NULL indicators, and write ``previous_indicators``.

    Returns one row per stored indicator value of 1, with its index (``slot``) and a readable ``label``.
    """
    previous_df = Sources(spark, source_dir).table("previous_application")
    categories = encoding.fit_categories(previous_df, string_columns(previous_df))
    encoded_df = encoding.one_hot_encode(previous_df, categories, with_null=True)
    stored_df = Outputs(spark, output_dir).deliver("previous_indicators", encoded_df)

    labels, active_indicators = [], []
    for column, values in categories.items():
        indexed_indicators = enumerate(
            build_indicator_conditions({column: values}, with_null=True),
            start=len(labels),
        )
        when_clauses = " ".join(
            f"WHEN {quote(name)} = 1 THEN {slot}" for slot, name in indexed_indicators
        )
        active_indicators.append(
            {"column_name": literal(column), "slot": f"CASE {when_clauses} END"}
        )
        labels += [literal(f"{column}_{value}") for value in [*values, NULL_LABEL]]
    return with_columns(
        stored_df.selectExpr(LOAN_ID, explode_rows_expr(active_indicators)),
        {"label": f"{array_expr(labels)}[slot]"},
    )


def factorize(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode previous applications' categories in order of first appearance, and write ``previous_codes``."""
    previous_df = Sources(spark, source_dir).table("previous_application")
    columns = string_columns(previous_df)
    codes = Outputs(spark, output_dir).deliver(
        "previous_codes", encoding.fit_ordinal_codes(previous_df, columns, [LOAN_ID])
    )
    return encoding.apply_ordinal_codes(
        project(previous_df, [LOAN_ID, *columns]), codes, columns
    )


def apply_vocabulary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the test applications with the training vocabulary, counting unseen values per row.

    The vocabulary is persisted as ``application_codes``, so later runs do not need the training data.
    """
    sources = Sources(spark, source_dir)
    codes = Outputs(spark, output_dir).table("application_codes")
    test_df = sources.table("application_test")
    columns = string_columns(test_df)
    if not codes.version:
        codes.replace(
            encoding.fit_ordinal_codes(
                sources.table("application_train"), columns, [APPLICANT_ID]
            )
        )
    categorical_df = project(test_df, [APPLICANT_ID, *columns])
    return encoding.apply_ordinal_codes(
        categorical_df, codes.read(), columns, count_unseen_as="n_unseen"
    )


def median_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exact median credit for each previous application's loan purpose, and its credit-to-median ratio."""
    previous_df = Sources(spark, source_dir).table("previous_application")
    encoded_df = encoding.median_encode(
        previous_df, "loan_purpose", "amt_credit", "purpose_median"
    )
    return project(
        encoded_df,
        [LOAN_ID, "purpose_median"],
        {"credit_to_median": ratio("amt_credit", "purpose_median")},
    )


def approx_median_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode each valid application's organization type as the approximate median income for that type."""
    applications = filter_valid_applications(Sources(spark, source_dir).applications())
    agg_exprs = {
        "n_values": "count(amt_income_total)",
        "inc_by_org": f"percentile_approx(amt_income_total, 0.5, {_MEDIAN_ACCURACY})",
    }
    encoded_df = join_group_stats(applications, {("organization_type",): agg_exprs})
    return project(encoded_df, [ORIGIN, APPLICANT_ID, *agg_exprs])


def count_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the loan row count per applicant and the row count per status to each monthly loan snapshot."""
    snapshots = Sources(spark, source_dir).table("pos_cash_balance")
    return join_group_stats(
        project(snapshots, [APPLICANT_ID, LOAN_ID, "months_balance", STATUS]),
        {
            (APPLICANT_ID,): {"n_loan_rows": f"count({LOAN_ID})"},
            (STATUS,): {"n_status_rows": ROW_COUNT},
        },
    )


def attach_group_stat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add applicant- and loan-level aggregates to each payment, with its percentage of the applicant's total paid."""
    payments = Sources(spark, source_dir).table("installments_payments")
    enriched_df = join_group_stats(
        project(
            payments, [APPLICANT_ID, LOAN_ID, "num_instalment_number", "amt_payment"]
        ),
        {
            (APPLICANT_ID,): {
                "n_loans": f"count(DISTINCT {LOAN_ID})",
                "applicant_paid": total("amt_payment"),
            },
            (APPLICANT_ID, LOAN_ID): {"loan_last_number": "max(num_instalment_number)"},
        },
    )
    return with_columns(
        enriched_df, {"paid_percent": percent_ratio("amt_payment", "applicant_paid")}
    )
