"""Features that combine several history tables. Each table is aggregated before it is joined."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT, total
from riskloom.functions.arithmetic import ratio
from riskloom.functions.rowwise import row_sum
from riskloom.operators.columns import project, with_columns
from riskloom.operators.joins import join_features
from riskloom.operators.rollup import roll_up
from riskloom.plans.features.bureau import IS_ACTIVE
from riskloom.plans.features.cards import CARD_KEYS
from riskloom.plans.features.installments import with_payment_features
from riskloom.plans.features.previous import IS_APPROVED
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID, ORIGIN


def previous_loan_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each previous application with repayment metrics for the resulting loan or credit card."""
    table_names = [
        "previous_application",
        "installments_payments",
        "pos_cash_balance",
        "credit_card_balance",
    ]
    previous, payments, pos_balances, statements = (
        Sources(spark, source_dir).tables(table_names).values()
    )
    repayment_metrics = [
        roll_up(
            with_payment_features(payments),
            [LOAN_ID],
            {
                "instal_count": ROW_COUNT,
                "paid_sum": total("amt_payment"),
                "instal_dpd_max": "max(dpd)",
            },
        ),
        roll_up(
            pos_balances,
            [LOAN_ID],
            {
                "pos_count": ROW_COUNT,
                "pos_dpd_max": "max(sk_dpd)",
                "pos_last_month": "max(months_balance)",
            },
        ),
        roll_up(
            statements,
            [LOAN_ID],
            {
                "card_count": ROW_COUNT,
                "card_dpd_max": "max(sk_dpd)",
                "card_balance_mean": "avg(amt_balance)",
            },
        ),
    ]
    loans = join_features(
        project(previous, [LOAN_ID, APPLICANT_ID, "amt_credit"]),
        repayment_metrics,
        LOAN_ID,
    )
    return with_columns(
        loans, {"paid_to_credit": ratio("paid_sum", "amt_credit")}
    ).drop("amt_credit")


def debt_to_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each application's ratios of bureau and card debt to income, and of annuity to mean approved annuity."""
    sources = Sources(spark, source_dir)
    credits, statements, previous = sources.tables(
        ["bureau", "credit_card_balance", "previous_application"]
    ).values()
    card_balances = roll_up(statements, CARD_KEYS, {"mean_balance": "avg(amt_balance)"})
    obligations = [
        roll_up(
            credits.filter(IS_ACTIVE),
            [APPLICANT_ID],
            {"bureau_debt": total("amt_credit_sum_debt")},
        ),
        roll_up(card_balances, [APPLICANT_ID], {"card_debt": total("mean_balance")}),
        roll_up(
            previous.filter(IS_APPROVED),
            [APPLICANT_ID],
            {"approved_annuity": "avg(amt_annuity)"},
        ),
    ]
    return project(
        join_features(sources.applications(), obligations, APPLICANT_ID),
        [ORIGIN, APPLICANT_ID, "bureau_debt", "card_debt", "approved_annuity"],
        {
            "debt_to_income": ratio(
                row_sum(["bureau_debt", "card_debt"]), "amt_income_total"
            ),
            "annuity_to_approved": ratio("amt_annuity", "approved_annuity"),
        },
    )
