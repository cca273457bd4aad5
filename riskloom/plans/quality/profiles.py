"""Column profiling reports."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import count_where
from riskloom.functions.arithmetic import ratio
from riskloom.functions.categories import map_values
from riskloom.functions.sql import over
from riskloom.operators.columns import project, string_columns, with_columns
from riskloom.operators.encoding import CELL_COLUMNS, unpivot_categories
from riskloom.operators.profiling import (
    estimate_distinct_counts,
    estimate_quantiles,
    profile_columns,
)
from riskloom.operators.reshaping import POSITION, union_with_tag, with_column_names
from riskloom.operators.rollup import aggregate
from riskloom.plans.features.applications import (
    contact_flag_columns,
    document_flag_columns,
)
from riskloom.session import spread
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import (
    APPLICANT_ID,
    HISTORY_TABLES,
    LABEL,
    ORIGIN,
    SOURCE_SCHEMAS,
)

PERCENTILES = [1, 5, 25, 50, 75, 95, 99]


def column_roles(applications: DataFrame) -> dict[str, str]:
    """Map each application column to its role: key, label, category, document, contact or number."""
    roles = {APPLICANT_ID: "key", LABEL: "label"}
    for role, columns in [
        ("category", string_columns(applications)),
        ("document", document_flag_columns(applications)),
        ("contact", contact_flag_columns(applications)),
    ]:
        roles |= dict.fromkeys(columns, role)
    return {name: roles.get(name, "number") for name in applications.columns}


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each application column's role, missing values, cardinality and range in train and test."""

    def build_profile(applications: DataFrame) -> DataFrame:
        stats_df = profile_columns(spread(applications, APPLICANT_ID))
        name_column, *stat_columns = stats_df.columns
        role_expr = map_values(name_column, column_roles(applications), "STRING")
        return project(
            stats_df, [name_column], {"column_role": role_expr}, stat_columns
        )

    tables = Sources(spark, source_dir).applications_by_origin()
    return union_with_tag(
        {origin: build_profile(df) for origin, df in tables.items()}, ORIGIN
    )


def label_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the train and test counts, positive label rate and lift of each application category."""
    applications = Sources(spark, source_dir).applications()
    columns = string_columns(applications, without=[ORIGIN])
    counts = aggregate(
        unpivot_categories(applications, columns, [ORIGIN, LABEL]),
        CELL_COLUMNS,
        {
            "n_train": count_where(f"{ORIGIN} = 'train'"),
            "n_test": count_where(f"{ORIGIN} = 'test'"),
            "n_positive": count_where(f"{LABEL} = 1"),
        },
    )
    # Each column's category counts sum to the table totals, so the overall rate needs no second scan.
    column_window = over([POSITION])
    overall_rate = ratio(
        f"sum(n_positive) {column_window}", f"sum(n_train) {column_window}"
    )
    positive_rate = ratio("n_positive", "n_train")
    return with_column_names(
        with_columns(
            counts,
            {
                "positive_rate": positive_rate,
                "lift": ratio(positive_rate, overall_rate),
            },
        ),
        columns,
    )


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cardinality of every source column, to size vocabularies and aggregations before a run."""
    tables = Sources(spark, source_dir).tables(SOURCE_SCHEMAS)
    return union_with_tag(
        {name: estimate_distinct_counts(df) for name, df in tables.items()},
        "table_name",
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the ``PERCENTILES`` of every amount column in the history tables."""
    amount_columns = {
        name: columns
        for name in HISTORY_TABLES
        if (
            columns := [
                column for column in SOURCE_SCHEMAS[name] if column.startswith("amt_")
            ]
        )
    }
    tables = Sources(spark, source_dir).tables(amount_columns)
    estimates = {
        name: estimate_quantiles(df, amount_columns[name], PERCENTILES)
        for name, df in tables.items()
    }
    return union_with_tag(estimates, "table_name")
