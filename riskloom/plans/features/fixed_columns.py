"""Feature matrix with a fixed training schema, unaffected by categories that appear later."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.categories import build_indicator_conditions
from riskloom.functions.sql import quote
from riskloom.operators.columns import project, string_columns
from riskloom.operators.joins import keep_matching
from riskloom.plans.features.applications import (
    LABEL_ENCODED_COLUMNS,
    filter_valid_applications,
)
from riskloom.plans.features.categories import (
    APPLICATION,
    Vocabulary,
    read_vocabulary,
    write_vocabulary,
)
from riskloom.plans.features.matrix import (
    ROW_IDS,
    FeatureEncoding,
    MatrixOptions,
    build_feature_matrix,
)
from riskloom.session import run_concurrently
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, HISTORY_TABLES, LABEL

# Table name -> (feature block, column prefix, column suffix, column that is NULL when the applicant has no history).
_CATEGORY_COLUMNS = {
    APPLICATION: (APPLICATION, "", "", APPLICANT_ID),
    "bureau": ("bureau", "buro_", "_mean", "buro_amt_credit_sum_sum"),
    "bureau_balance": (
        "bureau",
        "buro_",
        "_mean_mean",
        "buro_months_balance_size_mean",
    ),
    "previous_application": (
        "previous_application",
        "prev_",
        "_mean",
        "prev_cnt_payment_sum",
    ),
    "pos_cash_balance": ("pos_cash_balance", "pos_", "_mean", "pos_count"),
    "installments_payments": (
        "installments_payments",
        "instal_",
        "_mean",
        "instal_count",
    ),
    "credit_card_balance": ("card_behaviour", "cc_bal_", "", "cc_bal_no_loans1"),
}
_PREVIEW_FEATURES = """
    days_employed new_credit_to_annuity_ratio new_doc_ind_kurt new_inc_by_org new_scores_std
    buro_days_credit_mean buro_months_balance_size_sum active_amt_credit_sum_sum closed_amt_credit_sum_sum
    buro_credit_active_nan_mean buro_status_nan_mean_mean
    prev_app_credit_perc_mean approved_amt_credit_mean refused_amt_credit_mean prev_name_contract_status_nan_mean
    pos_sk_dpd_max pos_name_contract_status_nan_mean pos_count instal_dpd_mean instal_amt_payment_sum instal_count
    cc_bal_amt_balance cc_bal_dpd_count cc_bal_percentage_missed_payments
""".split()


def write_training_vocabulary(sources: Sources, outputs: Outputs) -> DataFrame:
    """Write the vocabulary of the valid training applications and those applicants' histories."""
    train = filter_valid_applications(sources.table("application_train"))
    histories = sources.tables(HISTORY_TABLES)
    join_args = dict.fromkeys(histories, (train, [APPLICANT_ID]))
    train_credits = keep_matching(
        project(histories["bureau"], [CREDIT_ID, APPLICANT_ID]), train, [APPLICANT_ID]
    )
    join_args["bureau_balance"] = (train_credits, [CREDIT_ID])
    names = [name for name, table in histories.items() if string_columns(table)]
    filtered = run_concurrently(
        sources.spark,
        [partial(keep_matching, histories[name], *join_args[name]) for name in names],
    )
    return write_vocabulary(
        {APPLICATION: train, **dict(zip(names, filtered, strict=True))}, outputs
    )


def feature_matrix_from_vocabulary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
    null_columns: tuple[str, ...] = MatrixOptions.null_columns,
) -> DataFrame:
    """Write the full ``feature_matrix`` using the label codes and category columns of a stored vocabulary.

    Without ``vocabulary_dir``, the training vocabulary is written first. An out-of-vocabulary value is encoded as 0
    in every column but still counts as a row. Each returned ``..._total``, the sum of a field's category columns,
    therefore measures vocabulary coverage of the applicant's data. See ``MatrixOptions`` for ``null_columns``.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    if not vocabulary_dir:
        write_training_vocabulary(sources, outputs)
    vocabulary = read_vocabulary(
        spark, vocabulary_dir or outputs.path, with_headline=False
    )
    options = MatrixOptions(null_columns=tuple(null_columns))
    matrix = build_feature_matrix(
        sources, FeatureEncoding.fit(sources, vocabulary=vocabulary), options
    )
    stored = outputs.deliver("feature_matrix", matrix)
    preview_columns = [name for name in _PREVIEW_FEATURES if name in stored.columns]
    return project(
        stored,
        [*ROW_IDS, LABEL, *LABEL_ENCODED_COLUMNS],
        _coverage_measures(vocabulary, options),
        preview_columns,
    )


def _coverage_measures(
    vocabulary: Vocabulary, options: MatrixOptions
) -> dict[str, str]:
    totals, n_columns = {}, 0
    for table, (block, prefix, suffix, presence_column) in _CATEGORY_COLUMNS.items():
        for field, values in vocabulary[table].items():
            if table != APPLICATION or field not in LABEL_ENCODED_COLUMNS:
                indicators = build_indicator_conditions(
                    {field: values}, with_null=block in options.null_columns
                )
                sum_expr = " + ".join(
                    [
                        "0D" if prefix else "0",
                        *(quote(prefix + name + suffix) for name in indicators),
                    ]
                )
                totals[f"{prefix or 'app_'}{field}_total"] = (
                    f"if({presence_column} IS NULL, NULL, {sum_expr})"
                )
                n_columns += len(indicators)
    return {"n_category_columns": str(n_columns), **totals}
