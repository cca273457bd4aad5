"""Features derived from the application tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.arithmetic import ratio, smoothed_ratio
from riskloom.functions.categories import (
    Categories,
    ordinal_encode,
    build_indicator_conditions,
    map_values,
)
from riskloom.functions.rowwise import row_mean, row_product, row_sum, strict_sum
from riskloom.functions.sql import quote
from riskloom.operators.cleaning import (
    replace_sentinel_with_null,
    exclude_value,
    fill_missing,
    fit_means,
)
from riskloom.operators.columns import (
    names_containing,
    numeric_columns,
    project,
    string_columns,
    with_columns,
)
from riskloom.operators.encoding import (
    collect_categories,
    fit_ordinal_codes,
    get_max_categories,
    one_hot_encode,
)
from riskloom.operators.medians import compute_group_medians
from riskloom.operators.row_moments import with_row_moments
from riskloom.session import collect_bounded, run_concurrently
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    APPLICANT_ID,
    BUILDING_MEASURES,
    DAYS_SENTINEL,
    EXTERNAL_SCORES,
    INVALID_GENDER,
    LABEL,
    ORIGIN,
)
from riskloom.sources.workspace import materialize, scratch_scope

# Binary categorical columns, which are label encoded instead of one-hot encoded.
LABEL_ENCODED_COLUMNS = ["code_gender", "flag_own_car", "flag_own_realty"]

# Document flags that are constant across the applications to be scored.
DROPPED_DOCUMENTS = [
    f"flag_document_{number}" for number in (2, 10, 12, 13, 14, 15, 16, 17, 19, 20, 21)
]

EXTERNAL_SCORE_FEATURES = [
    *EXTERNAL_SCORES,
    "new_sources_prod",
    "new_ext_sources_mean",
    "new_scores_std",
]
"""The external scores and all features derived from them."""

YES_NO_CODES = {"N": 0, "Y": 1}


def filter_valid_applications(applications: DataFrame) -> DataFrame:
    """Drop the applications with the invalid gender code."""
    return exclude_value(applications, "code_gender", INVALID_GENDER)


def nullify_employment_sentinel(applications: DataFrame) -> DataFrame:
    """Replace the missing-value sentinel in ``days_employed`` with NULL."""
    return replace_sentinel_with_null(applications, ["days_employed"], DAYS_SENTINEL)


def document_flag_columns(applications: DataFrame) -> list[str]:
    """Return the flag columns that indicate which documents were submitted."""
    return names_containing(numeric_columns(applications), "flag_doc")


def contact_flag_columns(applications: DataFrame) -> list[str]:
    """Return the flag columns that indicate which contact methods were provided."""
    return names_containing(numeric_columns(applications), "flag_", but_not="flag_doc")


def fit_application_codes(
    applications: DataFrame, columns: Sequence[str] = LABEL_ENCODED_COLUMNS
) -> dict[str, list[str]]:
    """Return each column's distinct values in valid applications by first appearance: labelled rows first, then by ID."""
    valid_df = with_columns(
        filter_valid_applications(applications), {"_unlabelled": f"{LABEL} IS NULL"}
    )
    return collect_categories(
        fit_ordinal_codes(valid_df, columns, ["_unlabelled", APPLICANT_ID]),
        columns,
        "code",
    )


@dataclass(frozen=True)
class ApplicationEncoding:
    """Encodings and statistics fitted across applications. Their size depends only on the number of categories."""

    codes: dict[str, list[str]]
    categories: dict[str, list[str]]
    income_by_organization: dict[str, float | None]
    mean_scores_std: float | None

    @classmethod
    def fit(
        cls, applications: DataFrame, categories: Categories | None = None
    ) -> "ApplicationEncoding":
        """Fit on the valid ``applications`` with a single scan of the required columns.

        If ``categories`` is given, only those are one-hot encoded; label-encoded columns in it keep their value order.
        """
        columns = (
            string_columns(applications, without=[ORIGIN])
            if categories is None
            else LABEL_ENCODED_COLUMNS
        )
        required_columns = dict.fromkeys(
            [
                APPLICANT_ID,
                LABEL,
                *columns,
                "organization_type",
                "amt_income_total",
                *EXTERNAL_SCORES,
            ]
        )

        def fit_median_incomes() -> dict[str, float | None]:
            medians = compute_group_medians(
                valid_df, ["organization_type"], {"income": "amt_income_total"}
            )
            rows = collect_bounded(
                medians, get_max_categories(valid_df.sparkSession), "organization types"
            )
            return {row.organization_type: row.income for row in sorted(rows)}

        def fit_mean_scores_std() -> float | None:
            return fit_means(
                with_row_moments(valid_df, EXTERNAL_SCORES, std_as="_std"), ["_std"]
            )["_std"]

        with scratch_scope(applications.sparkSession):
            valid_df = materialize(
                project(filter_valid_applications(applications), list(required_columns))
            )
            fit_tasks = [
                lambda: fit_application_codes(valid_df, columns),
                fit_median_incomes,
                fit_mean_scores_std,
            ]
            fitted_categories, median_incomes, mean_scores_std = run_concurrently(
                valid_df.sparkSession, fit_tasks
            )
        fitted_categories |= categories or {}
        codes = {
            name: list(fitted_categories.pop(name)) for name in LABEL_ENCODED_COLUMNS
        }
        return cls(
            codes,
            {name: sorted(values) for name, values in fitted_categories.items()},
            median_incomes,
            mean_scores_std,
        )

    def code(self, column: str) -> str:
        """Return a SQL expression that label encodes ``column``."""
        return ordinal_encode(quote(column), self.codes[column])

    def organization_income(self) -> str:
        """Return a SQL expression that looks up the median income for the row's ``organization_type``."""
        return map_values("organization_type", self.income_by_organization, "DOUBLE")


def build_application_features(
    applications: DataFrame, encoding: ApplicationEncoding, *, with_null: bool = False
) -> DataFrame:
    """Return the valid applications with twenty derived features and all categorical columns encoded.

    With a fitted ``encoding`` this is only a filter and a projection, so it needs no shuffle and supports streaming.
    ``with_null`` adds a NULL indicator for each one-hot encoded column.
    """
    df = nullify_employment_sentinel(filter_valid_applications(applications))
    df = with_row_moments(
        df, document_flag_columns(df), kurtosis_as="_documents_kurtosis"
    )
    df = with_row_moments(
        df.drop(*DROPPED_DOCUMENTS), EXTERNAL_SCORES, std_as="_scores_std"
    )
    df = fill_missing(df, {"_scores_std": encoding.mean_scores_std})

    contact_count = row_sum([quote(name) for name in contact_flag_columns(df)])
    asset_count = strict_sum(
        [
            map_values(flag, YES_NO_CODES, "INT")
            for flag in ("flag_own_car", "flag_own_realty")
        ]
    )
    feature_exprs = {
        "new_credit_to_annuity_ratio": ratio("amt_credit", "amt_annuity"),
        "new_annuity_to_credit_ratio": ratio("amt_annuity", "amt_credit"),
        "new_credit_to_goods_ratio": ratio("amt_credit", "amt_goods_price"),
        "new_doc_ind_kurt": "_documents_kurtosis",
        "new_communication_channels": contact_count,
        "new_live_ind_sum": strict_sum([contact_count, asset_count]),
        "new_car_realty_sum": asset_count,
        "new_inc_per_child": smoothed_ratio("amt_income_total", "cnt_children"),
        "new_inc_per_person": ratio("amt_income_total", "cnt_fam_members"),
        "new_inc_by_org": encoding.organization_income(),
        "new_employ_to_birth_ratio": ratio("days_employed", "days_birth"),
        "new_annuity_to_income_ratio": smoothed_ratio(
            "amt_annuity", "amt_income_total"
        ),
        "new_sources_prod": row_product(EXTERNAL_SCORES),
        "new_ext_sources_mean": row_mean(EXTERNAL_SCORES),
        "new_scores_std": "_scores_std",
        "new_car_to_birth_ratio": ratio("own_car_age", "days_birth"),
        "new_car_to_employ_ratio": ratio("own_car_age", "days_employed"),
        "new_phone_to_birth_ratio": ratio("days_last_phone_change", "days_birth"),
        "new_phone_to_employ_ratio": ratio("days_last_phone_change", "days_employed"),
        "new_credit_to_income_ratio": ratio("amt_credit", "amt_income_total"),
    }
    encoding_exprs = {name: encoding.code(name) for name in LABEL_ENCODED_COLUMNS}
    df = with_columns(df, encoding_exprs | feature_exprs).drop(
        "_documents_kurtosis", "_scores_std"
    )
    return one_hot_encode(df, encoding.categories, with_null=with_null)


def application_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    with_null: bool = False,
    debug: bool = False,
) -> DataFrame:
    """Fit medians, means and encodings on all valid applications, and write their features."""
    applications = Sources.for_run(spark, source_dir, debug).applications()
    encoding = ApplicationEncoding.fit(applications)
    features = build_application_features(applications, encoding, with_null=with_null)
    output_df = Outputs(spark, output_dir, dry_run=debug).deliver(
        "application_features", features
    )
    return output_df.drop(
        *BUILDING_MEASURES,
        *build_indicator_conditions(encoding.categories, with_null=with_null),
    )
