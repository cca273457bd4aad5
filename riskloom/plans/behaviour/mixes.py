"""Category distributions in long format, which need no fitted vocabulary regardless of cardinality."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT, statistic_exprs
from riskloom.functions.sql import over
from riskloom.operators import encoding
from riskloom.operators.columns import project, string_columns
from riskloom.operators.reshaping import union_with_tag
from riskloom.operators.rollup import aggregate
from riskloom.plans.features.bureau import CREDIT_STATISTICS
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID

_CATEGORICAL_HISTORY_TABLES = [
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
]


def category_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of each applicant's rows in each category, for every categorical history table."""
    tables = Sources(spark, source_dir).tables(_CATEGORICAL_HISTORY_TABLES)
    shares = {
        name: encoding.compute_category_shares(df, [APPLICANT_ID], string_columns(df))
        for name, df in tables.items()
    }
    return union_with_tag(shares, "table_name")


def bureau_status_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average the monthly status shares of each applicant's credits, weighting credits equally.

    Both windows run on pre-aggregated data, so each window partition holds one row per status.
    """
    credits, balance = (
        Sources(spark, source_dir).tables(["bureau", "bureau_balance"]).values()
    )
    per_credit = project(
        aggregate(balance, [CREDIT_ID, "status"], {"n_rows": ROW_COUNT}),
        [CREDIT_ID, "status"],
        {
            "share": f"n_rows / sum(n_rows) {over([CREDIT_ID])}",
            "stands_for_credit": f"row_number() {over([CREDIT_ID], ['status'])} = 1",
        },
    )
    per_applicant = aggregate(
        per_credit.join(credits, CREDIT_ID),
        [APPLICANT_ID, "status"],
        {
            "n_credits": ROW_COUNT,
            "share_sum": "sum(share)",
            "credits_stood_for": "count_if(stands_for_credit)",
        },
    )
    mean_share = f"share_sum / sum(credits_stood_for) {over([APPLICANT_ID])}"
    return project(
        per_applicant, [APPLICANT_ID, "status", "n_credits"], {"mean_share": mean_share}
    )


def credit_type_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute bureau statistics per applicant and credit type."""
    keys = [APPLICANT_ID, "credit_type"]
    agg_exprs = statistic_exprs(CREDIT_STATISTICS)
    segments = aggregate(
        Sources(spark, source_dir).table("bureau"),
        keys,
        {"n_credits": ROW_COUNT},
        agg_exprs,
    )
    share = {"credit_share": f"n_credits / sum(n_credits) {over([APPLICANT_ID])}"}
    return project(segments, [*keys, "n_credits"], share, list(agg_exprs)).filter(
        "credit_type IS NOT NULL"
    )
