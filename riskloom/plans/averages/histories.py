"""Per-applicant aggregates of each history table: numeric column means, category shares and a record count."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT, counts, mean_exprs, fraction_exprs
from riskloom.functions.categories import (
    Categories,
    build_indicator_conditions,
    merge_categories,
)
from riskloom.functions.sql import literal
from riskloom.operators.columns import numeric_columns, project, with_prefix
from riskloom.operators.joins import join_features
from riskloom.operators.rollup import roll_up
from riskloom.plans.features.categories import (
    CORE_CATEGORIES,
    Vocabulary,
    fit_history_categories,
    read_history,
)
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, LOAN_ID

# Standard monthly status codes: on time, one to four months past due, settled and unreported.
MONTHLY_STATUSES = ["0", "1", "2", "3", "4", "S", "U"]

# Column name prefixes for the category shares of each categorical bureau column.
CREDIT_PREFIXES = {
    "credit_active": "ca_",
    "credit_currency": "cur_",
    "credit_type": "cty_",
}

_MONTH_STATISTICS = {
    "months_count": ROW_COUNT,
    "months_max": "max(months_balance)",
    "months_min": "min(months_balance)",
    "months_mean": "avg(months_balance)",
    "bureau_count": "count(months_balance)",
}


def build_status_pivot(
    balance: DataFrame, statuses: Sequence[str], others_as: str | None = None
) -> DataFrame:
    """Return status counts and month statistics for each credit with at least one non-null status.

    If set, ``others_as`` names an extra column that counts all statuses not in ``statuses``.
    """
    conditions = build_indicator_conditions({"status": statuses}, with_null=False)
    if others_as:
        conditions[others_as] = f"status NOT IN ({', '.join(map(literal, statuses))})"
    pivot = roll_up(
        balance,
        [CREDIT_ID],
        counts(conditions),
        _MONTH_STATISTICS,
        {"_statuses": "count(status)"},
    )
    return pivot.filter("_statuses > 0").drop("_statuses")


def build_history_means(
    history: DataFrame,
    id_column: str,
    categories: Categories,
    prefixes: dict[str, str] | None = None,
) -> DataFrame:
    """Return numeric means and category shares per applicant, with ``id_column`` holding its non-null count."""
    return roll_up(
        history,
        [APPLICANT_ID],
        {id_column: f"count({id_column})"},
        mean_exprs(numeric_columns(history, without=[APPLICANT_ID, id_column])),
        fraction_exprs(
            build_indicator_conditions(categories, with_null=False, prefixes=prefixes)
        ),
    )


def build_bureau_means(
    credits: DataFrame, balance: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return per-applicant means of bureau credits and their monthly status counts."""
    statuses = merge_categories(
        vocabulary["bureau_balance"], {"status": MONTHLY_STATUSES}
    )["status"]
    enriched_credits = join_features(
        credits, [build_status_pivot(balance, statuses)], CREDIT_ID
    )
    return build_history_means(
        enriched_credits, CREDIT_ID, vocabulary["bureau"], CREDIT_PREFIXES
    )


def build_previous_means(previous: DataFrame, categories: Categories) -> DataFrame:
    """Return per-applicant means of previous applications, with the application count as ``nb_app``."""
    return (
        build_history_means(previous, LOAN_ID, categories)
        .selectExpr("*", f"{LOAN_ID} AS nb_app")
        .drop(LOAN_ID)
    )


def build_pos_means(states: DataFrame, categories: Categories) -> DataFrame:
    """Return per-applicant means of monthly POS and cash loan balances."""
    return build_history_means(states, LOAN_ID, categories)


def build_card_means(statements: DataFrame, categories: Categories) -> DataFrame:
    """Return per-applicant means of credit card statements, prefixed with ``cc_bal_``."""
    return with_prefix(
        build_history_means(statements, LOAN_ID, categories),
        "cc_bal_",
        without=[APPLICANT_ID],
    )


def build_installment_means(payments: DataFrame, categories: Categories) -> DataFrame:
    """Return per-applicant means of installment payments, prefixed with ``inst_``."""
    return with_prefix(
        build_history_means(payments, LOAN_ID, categories),
        "inst_",
        without=[APPLICANT_ID],
    )


def bureau_status_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot monthly statuses into one row of status counts and month statistics per bureau credit."""
    balance = Sources(spark, source_dir).table("bureau_balance")
    return build_status_pivot(balance, MONTHLY_STATUSES, others_as="status_other")


def bureau_means(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-applicant means of bureau credits, including monthly status counts."""
    sources = Sources(spark, source_dir)
    tables = sources.tables(["bureau", "bureau_balance"])
    means = build_bureau_means(
        *tables.values(), fit_history_categories(sources, tables)
    )
    output_df = Outputs(spark, output_dir).deliver("bureau_means", means)
    return project(
        output_df, build_bureau_means(*tables.values(), CORE_CATEGORIES).columns
    )


def previous_means(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-applicant means of previous applications. Sentinel values are included in the means."""
    return _write_history_means(
        spark,
        source_dir,
        output_dir,
        "previous_application",
        build_previous_means,
        "previous_means",
    )


def pos_means(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-applicant means and status shares of monthly POS and cash loan balances."""
    return _write_history_means(
        spark, source_dir, output_dir, "pos_cash_balance", build_pos_means, "pos_means"
    )


def card_means(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-applicant means and status shares of credit card statements."""
    return _write_history_means(
        spark,
        source_dir,
        output_dir,
        "credit_card_balance",
        build_card_means,
        "card_means",
    )


def installment_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute per-applicant means of the installment payment columns."""
    return build_installment_means(
        *read_history(Sources(spark, source_dir), "installments_payments")
    )


def _write_history_means(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    source_table: str,
    build_means: Callable[[DataFrame, Categories], DataFrame],
    output_name: str,
) -> DataFrame:
    history, categories = read_history(Sources(spark, source_dir), source_table)
    output_df = Outputs(spark, output_dir).deliver(
        output_name, build_means(history, categories)
    )
    return project(
        output_df, build_means(history, CORE_CATEGORIES[source_table]).columns
    )
