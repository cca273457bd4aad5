"""Referential integrity and join coverage reports."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT, count_where, statistic_expr, total
from riskloom.functions.sql import array_expr, literal, struct_of
from riskloom.operators.columns import project
from riskloom.operators.integrity import check_referential_integrity
from riskloom.operators.joins import join_features
from riskloom.operators.reshaping import union_all
from riskloom.operators.rollup import aggregate, roll_up
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import (
    APPLICANT_ID,
    CREDIT_ID,
    HISTORY_TABLES,
    LABEL,
    LOAN_ID,
    ORIGIN,
    SOURCE_SCHEMAS,
)

LOAN_HISTORY_TABLES = [
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
]
APPLICANT_HISTORY_TABLES = ["bureau", "previous_application", *LOAN_HISTORY_TABLES]


def key_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the nine foreign keys used by the aggregations for nulls, orphans, applicant mismatches and key skew."""
    sources = Sources(spark, source_dir)
    tables = sources.tables(SOURCE_SCHEMAS)
    return union_all(
        [
            check_referential_integrity(
                sources.applications(),
                sources.tables(APPLICANT_HISTORY_TABLES),
                APPLICANT_ID,
            ),
            check_referential_integrity(
                tables["bureau"], sources.tables(["bureau_balance"]), CREDIT_ID
            ),
            check_referential_integrity(
                tables["previous_application"],
                sources.tables(LOAN_HISTORY_TABLES),
                LOAN_ID,
                owner=APPLICANT_ID,
            ),
        ]
    )


def history_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each history table's application coverage and the positive label rate of covered and uncovered rows."""
    sources = Sources(spark, source_dir)
    tables = sources.tables(SOURCE_SCHEMAS)
    month_counts = roll_up(
        tables["bureau_balance"], [CREDIT_ID], {"bureau_balance": ROW_COUNT}
    )
    partial_counts = [
        project(tables[name], [APPLICANT_ID], {name: "1L"})
        for name in APPLICANT_HISTORY_TABLES
    ]
    partial_counts.append(
        project(
            month_counts.join(tables["bureau"], CREDIT_ID),
            [APPLICANT_ID, "bureau_balance"],
        )
    )
    row_counts = roll_up(
        union_all(partial_counts),
        [APPLICANT_ID],
        {name: f"sum({name})" for name in HISTORY_TABLES},
    )

    def build_coverage_exprs(table_name: str) -> dict[str, str]:
        is_positive = f"int({LABEL} = 1)"
        return {
            "table_name": literal(table_name),
            "n_applications": ROW_COUNT,
            "n_covered": count_where(f"{table_name} IS NOT NULL"),
            "n_history_rows": total(table_name),
            "max_rows": f"coalesce(max({table_name}), 0)",
            "rate_covered": statistic_expr(
                "mean", is_positive, f"{table_name} IS NOT NULL"
            ),
            "rate_uncovered": statistic_expr(
                "mean", is_positive, f"{table_name} IS NULL"
            ),
        }

    applications = project(sources.applications(), [ORIGIN, APPLICANT_ID, LABEL])
    reports_expr = array_expr(
        struct_of(build_coverage_exprs(table_name)) for table_name in HISTORY_TABLES
    )
    coverage_by_origin = aggregate(
        join_features(applications, [row_counts], APPLICANT_ID),
        [ORIGIN],
        {"_reports": reports_expr},
    )
    return coverage_by_origin.selectExpr(ORIGIN, "inline(_reports)")
