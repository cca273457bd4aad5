"""Jobs that handle sentinel values, missing values and sparse columns."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.missing import equals
from riskloom.functions.rowwise import (
    row_count,
    row_mean,
    row_product,
    row_sum,
    strict_sum,
)
from riskloom.operators.cleaning import (
    replace_sentinel_with_null,
    fill_missing,
    fit_means,
)
from riskloom.operators.columns import floating_columns, project, with_columns
from riskloom.operators.row_moments import with_row_moments
from riskloom.sources.catalog import Sources
from riskloom.sources.schemas import (
    APPLICANT_ID,
    BUILDING_MEASURES,
    DAYS_SENTINEL,
    LOAN_ID,
    ORIGIN,
    SCHEDULE_DAYS,
)


def sentinel_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the "not set" sentinel with NULL in previous applications' schedule days and count replacements per row."""
    previous_df = Sources(spark, source_dir).table("previous_application")
    n_cleared = strict_sum(
        [f"int({equals(name, DAYS_SENTINEL)})" for name in SCHEDULE_DAYS]
    )
    cleaned_df = replace_sentinel_with_null(
        with_columns(previous_df, {"n_cleared": n_cleared}),
        SCHEDULE_DAYS,
        DAYS_SENTINEL,
    )
    return project(cleaned_df, [LOAN_ID, APPLICANT_ID, *SCHEDULE_DAYS, "n_cleared"])


def mean_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing values in each floating-point application column with its mean over train and test combined."""
    applications = Sources(spark, source_dir).applications()
    columns = floating_columns(applications)
    imputed_df = fill_missing(
        applications, fit_means(applications, columns), count_as="n_filled"
    )
    return project(imputed_df, [ORIGIN, APPLICANT_ID, "n_filled", *columns])


def row_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute row-wise statistics over each application's sparse ``_avg`` building columns."""
    avg_columns = [name for name in BUILDING_MEASURES if name.endswith("_avg")]
    applications = Sources(spark, source_dir).applications()
    return project(
        with_row_moments(
            applications, avg_columns, std_as="row_std", kurtosis_as="row_kurtosis"
        ),
        [ORIGIN, APPLICANT_ID],
        {
            "n_present": row_count(avg_columns),
            "row_sum": row_sum(avg_columns),
            "strict_sum": strict_sum(avg_columns),
            "row_product": row_product(avg_columns),
            "row_mean": row_mean(avg_columns),
        },
        ["row_std", "row_kurtosis"],
    )
