"""Incremental updates of the stored feature matrix and risk scores from new bureau reports."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.cross_validation import PREDICTION
from riskloom.model.settings import BoostingSettings
from riskloom.operators.columns import columns_except, project
from riskloom.operators.incremental import refresh_columns, refresh_rollup
from riskloom.operators.joins import join_features
from riskloom.plans.features.matrix import (
    FeatureEncoding,
    assemble_matrix,
    build_history_blocks,
)
from riskloom.plans.maintenance.credits import REFRESHED, StoredBureauFeatures
from riskloom.plans.modelling.scoring import MODEL_FOLDER, RiskModel
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, ORIGIN

_ENCODING = "encoding"
_FIRST_SCORES = "first_predictions"
_IS_SCORED = f"{ORIGIN} = 'test'"
_PREVIEW_FEATURES = """
    buro_days_credit_mean buro_days_credit_var buro_amt_credit_sum_debt_sum buro_months_balance_size_sum
    buro_credit_active_nan_mean buro_status_nan_mean_mean active_amt_credit_sum_debt_sum closed_amt_credit_sum_sum
""".split()


def rescore_after_updates(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Update ``current_matrix`` and ``current_predictions`` for the applicants affected by new bureau reports.

    The first run persists a baseline matrix, model and predictions before applying any reports. Later runs do not
    refit or read other history tables: they update only the bureau columns and rescore only the affected rows.
    Returns every unlabelled application with its baseline and current predictions.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    state = Outputs(spark, outputs.child("rescoring"))
    matrix = outputs.table("current_matrix", [APPLICANT_ID, ORIGIN])
    predictions = outputs.table("current_predictions", [APPLICANT_ID])

    if not state.has(_ENCODING):
        state.deliver_document(_ENCODING, asdict(FeatureEncoding.fit(sources)))
    encoding = FeatureEncoding.from_document(state.read_document(_ENCODING))
    bureau = StoredBureauFeatures(sources, state, encoding.histories)
    bureau_columns = columns_except(bureau.table.read(), [APPLICANT_ID, REFRESHED])
    if not matrix.version:
        blocks = build_history_blocks(sources, encoding.histories) | {
            "bureau": bureau.table.read().drop(REFRESHED)
        }
        matrix.replace(
            assemble_matrix(sources.applications(), blocks, encoding),
            str(bureau.table.version),
        )
    if not RiskModel.is_saved(spark, state.child(MODEL_FOLDER)):
        RiskModel.fit(matrix.read(), encoding, settings).save(
            spark, state.child(MODEL_FOLDER)
        )
    model = RiskModel.load(spark, state.child(MODEL_FOLDER))

    def rescore() -> None:
        refresh_rollup(
            matrix, predictions, lambda df: model.score_matrix(df.filter(_IS_SCORED))
        )

    if not state.has(_FIRST_SCORES):
        rescore()
        state.deliver(
            _FIRST_SCORES,
            predictions.read().withColumnRenamed(PREDICTION, "prediction_before"),
        )

    bureau.apply_reports()
    refresh_columns(bureau.table, matrix, bureau_columns)
    rescore()

    preview_df = project(
        matrix.read().filter(_IS_SCORED), [APPLICANT_ID, *_PREVIEW_FEATURES]
    )
    dfs_to_join = [
        project(bureau.marks(), [APPLICANT_ID, REFRESHED]),
        state.table(_FIRST_SCORES).read(),
        predictions.read(),
    ]
    return project(
        join_features(preview_df, dfs_to_join, APPLICANT_ID),
        [APPLICANT_ID],
        {REFRESHED: f"coalesce({REFRESHED}, false)"},
        [*_PREVIEW_FEATURES, "prediction_before", PREDICTION],
    )
