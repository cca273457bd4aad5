"""The model's feature matrix: every valid application joined to its five history feature blocks."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import project, string_columns
from riskloom.operators.joins import join_features
from riskloom.plans.features.applications import (
    ApplicationEncoding,
    build_application_features,
)
from riskloom.plans.features.bureau import build_bureau_features
from riskloom.plans.features.cards import build_card_behaviour, build_card_summary
from riskloom.plans.features.categories import (
    APPLICATION,
    CORE_CATEGORIES,
    Vocabulary,
    fit_history_categories,
    read_vocabulary,
)
from riskloom.plans.features.installments import build_installment_features
from riskloom.plans.features.loans import build_pos_features
from riskloom.plans.features.previous import build_previous_features
from riskloom.session import run_concurrently
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, HISTORY_TABLES, LABEL, ORIGIN
from riskloom.sources.workspace import materialize

ROW_IDS = [ORIGIN, APPLICANT_ID]

_SINGLE_TABLE_BUILDERS = {
    "previous_application": build_previous_features,
    "pos_cash_balance": build_pos_features,
    "installments_payments": build_installment_features,
}
_CARD_BUILDERS = {
    "card_behaviour": build_card_behaviour,
    "card_summary": build_card_summary,
}
_CARDS = "credit_card_balance"
HISTORY_BLOCKS = ["bureau", *_SINGLE_TABLE_BUILDERS, _CARDS]

CORE_FEATURES = """
    code_gender flag_own_car amt_income_total amt_credit days_employed ext_source_2 apartments_avg
    flag_document_3 new_credit_to_annuity_ratio new_doc_ind_kurt new_live_ind_sum new_inc_by_org
    new_employ_to_birth_ratio new_ext_sources_mean new_scores_std

    buro_days_credit_mean buro_days_credit_var buro_amt_credit_sum_debt_sum buro_months_balance_min_min
    buro_months_balance_size_sum active_days_credit_mean active_amt_credit_sum_sum closed_days_credit_mean
    closed_amt_credit_sum_sum buro_credit_active_active_mean buro_status_nan_mean_mean

    prev_amt_annuity_max prev_app_credit_perc_mean prev_days_decision_max prev_cnt_payment_sum
    approved_amt_credit_mean approved_cnt_payment_sum refused_amt_credit_mean refused_cnt_payment_sum
    prev_name_contract_status_refused_mean

    pos_months_balance_max pos_sk_dpd_max pos_sk_dpd_def_mean pos_name_contract_status_active_mean pos_count

    instal_num_instalment_version_nunique instal_dpd_mean instal_dbd_max instal_payment_perc_mean
    instal_payment_diff_std instal_amt_payment_sum instal_count

    cc_bal_amt_balance cc_bal_name_contract_status_active cc_bal_no_loans1 cc_bal_instalments_per_loan
    cc_bal_dpd_count cc_bal_percentage_missed_payments cc_bal_cash_card_ratio cc_bal_drawings_ratio
""".split()
"""Selected features from each block, used to preview the matrix."""


@dataclass(frozen=True)
class MatrixOptions:
    """Options controlling which columns the feature matrix includes.

    ``card_block`` is "card_behaviour" or "card_summary". ``null_columns`` lists the blocks that encode NULL categories
    in a separate column; "application" and "card_behaviour" can be added. ``drop_columns`` lists columns to exclude.
    """

    card_block: str = "card_behaviour"
    null_columns: tuple[str, ...] = ("bureau", *_SINGLE_TABLE_BUILDERS, "card_summary")
    drop_columns: tuple[str, ...] = ()

    def __post_init__(self):
        valid_blocks = [APPLICATION, "bureau", *_SINGLE_TABLE_BUILDERS, *_CARD_BUILDERS]
        if self.card_block not in _CARD_BUILDERS or not set(self.null_columns) <= set(
            valid_blocks
        ):
            raise ValueError(f"The blocks are {', '.join(valid_blocks)}")


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted state needed to build the matrix. The same encoding always produces the same columns."""

    applications: ApplicationEncoding
    histories: Vocabulary

    @classmethod
    def fit(
        cls,
        sources: Sources,
        applications: DataFrame | None = None,
        vocabulary: Vocabulary | None = None,
    ) -> "FeatureEncoding":
        """Fit on the history tables and ``applications``, which defaults to both labelled and unlabelled applications.

        If given, ``vocabulary`` is used instead of the categories observed in the data.
        """
        applications_df = (
            sources.applications() if applications is None else applications
        )
        if vocabulary is not None:
            return cls(
                ApplicationEncoding.fit(applications_df, vocabulary[APPLICATION]),
                vocabulary,
            )
        tasks = [
            partial(ApplicationEncoding.fit, applications_df),
            partial(fit_history_categories, sources),
        ]
        return cls(*run_concurrently(sources.spark, tasks))

    @classmethod
    def from_document(cls, document: dict) -> "FeatureEncoding":
        """Deserialize an encoding from a dictionary of its fields."""
        return cls(
            ApplicationEncoding(**document["applications"]), document["histories"]
        )

    def without_minor_categories(self) -> "FeatureEncoding":
        """Return an encoding limited to the core columns, which exist regardless of the input data."""
        return FeatureEncoding(
            replace(self.applications, categories={}), CORE_CATEGORIES
        )


def build_history_blocks(
    sources: Sources, vocabulary: Vocabulary, options: MatrixOptions = MatrixOptions()
) -> dict[str, DataFrame]:
    """Build the feature blocks in ``HISTORY_BLOCKS``, each with one row per applicant."""
    tables = sources.tables(HISTORY_TABLES)
    builders = {
        "bureau": partial(
            build_bureau_features,
            tables["bureau"],
            tables["bureau_balance"],
            vocabulary,
        ),
        **{
            name: partial(builder, tables[name], vocabulary[name])
            for name, builder in _SINGLE_TABLE_BUILDERS.items()
        },
        options.card_block: partial(
            _CARD_BUILDERS[options.card_block], tables[_CARDS], vocabulary[_CARDS]
        ),
    }
    tasks = [
        partial(builder, with_null=block in options.null_columns)
        for block, builder in builders.items()
    ]
    return dict(
        zip(HISTORY_BLOCKS, run_concurrently(sources.spark, tasks), strict=True)
    )


def assemble_matrix(
    applications: DataFrame,
    history_blocks: Mapping[str, DataFrame],
    encoding: FeatureEncoding,
    options: MatrixOptions = MatrixOptions(),
) -> DataFrame:
    """Build the matrix for batch or streaming ``applications``. The history joins neither add nor drop rows."""
    # The joins need this shuffle anyway; repartitioning before adding feature columns shuffles less data.
    features = build_application_features(
        applications.repartition(APPLICANT_ID),
        encoding.applications,
        with_null=APPLICATION in options.null_columns,
    )
    matrix = join_features(features, history_blocks.values(), APPLICANT_ID)
    if unknown_columns := set(options.drop_columns) - set(matrix.columns):
        raise ValueError(
            f"The matrix has no columns {', '.join(sorted(unknown_columns))}"
        )
    return matrix.drop(*options.drop_columns) if options.drop_columns else matrix


def build_feature_matrix(
    sources: Sources,
    encoding: FeatureEncoding | None = None,
    options: MatrixOptions = MatrixOptions(),
) -> DataFrame:
    """Build the full feature matrix for both application tables.

    Each block is already partitioned by applicant after aggregation, so the five joins shuffle only the applications.
    """
    encoding = encoding or FeatureEncoding.fit(sources)
    blocks = build_history_blocks(sources, encoding.histories, options)
    return assemble_matrix(sources.applications(), blocks, encoding, options)


def build_core_matrix(sources: Sources) -> DataFrame:
    """Materialize the matrix of features that exist regardless of which categories occur in the data."""
    application_encoding = ApplicationEncoding.fit(
        sources.applications(), categories={}
    )
    matrix = build_feature_matrix(
        sources, FeatureEncoding(application_encoding, CORE_CATEGORIES)
    )
    return materialize(matrix.drop(*string_columns(matrix, without=[ORIGIN])))


def feature_matrix(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
    options: MatrixOptions = MatrixOptions(),
    debug: bool = False,
) -> DataFrame:
    """Write the full feature matrix. ``vocabulary_dir`` pins its category columns to a stored vocabulary."""
    sources = Sources.for_run(spark, source_dir, debug)
    vocabulary = read_vocabulary(spark, vocabulary_dir) if vocabulary_dir else None
    matrix = build_feature_matrix(
        sources, FeatureEncoding.fit(sources, vocabulary=vocabulary), options
    )
    stored = Outputs(spark, output_dir, dry_run=debug).deliver("feature_matrix", matrix)
    return project(
        stored,
        [*ROW_IDS, LABEL],
        [name for name in CORE_FEATURES if name in stored.columns],
    )
