"""Streaming feature computation and scoring for incoming applications.

All fitted artifacts and history aggregates are persisted on the first run. A restarted stream reuses
them, so an application gets the same result regardless of when it arrives.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT, total
from riskloom.functions.arithmetic import ratio
from riskloom.functions.categories import UNKNOWN_CODE
from riskloom.functions.rowwise import row_mean
from riskloom.model.settings import BoostingSettings
from riskloom.operators.columns import project
from riskloom.operators.encoding import fit_ordinal_codes
from riskloom.operators.joins import join_features, join_lookup
from riskloom.operators.medians import compute_group_medians
from riskloom.operators.rollup import roll_up
from riskloom.plans.features.applications import filter_valid_applications
from riskloom.plans.features.installments import with_payment_features
from riskloom.plans.features.matrix import (
    HISTORY_BLOCKS,
    FeatureEncoding,
    assemble_matrix,
    build_history_blocks,
)
from riskloom.plans.modelling.scoring import MODEL_FOLDER, RiskModel
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, EXTERNAL_SCORES
from riskloom.streaming.runner import StreamingTable, TriggerOptions

_EMPLOYER = "organization_type"
_EMPLOYERS = "organization_types"
_SUMMARIES = ["bureau_summary", "payment_summary"]
_FEATURE_INPUTS = [
    APPLICANT_ID,
    "code_gender",
    _EMPLOYER,
    "amt_credit",
    "amt_annuity",
    *EXTERNAL_SCORES,
]


def stream_application_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Append a compact feature row for each valid incoming application to ``live_application_features``."""
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    artifacts = Outputs(spark, outputs.child("fitted_for_features"))
    if not artifacts.has(_EMPLOYERS):
        _fit_feature_lookups(sources, artifacts)
    employer_lookup = artifacts.table(_EMPLOYERS, [_EMPLOYER])
    summaries = [artifacts.table(name, [APPLICANT_ID]) for name in _SUMMARIES]
    feature_exprs = {
        "organization_code": f"coalesce(code, {UNKNOWN_CODE})",
        "inc_by_org": "income",
        "credit_to_annuity": ratio("amt_credit", "amt_annuity"),
        "ext_sources_mean": row_mean(EXTERNAL_SCORES),
    }

    def build_features(batch_df: DataFrame) -> DataFrame:
        df = join_lookup(
            filter_valid_applications(batch_df),
            employer_lookup.rows_for(batch_df),
            [_EMPLOYER],
        )
        df = project(df, [APPLICANT_ID], feature_exprs)
        return join_features(
            df, [summary.rows_for(batch_df) for summary in summaries], APPLICANT_ID
        )

    stream_df = project(
        sources.stream("application_test", pace.files_per_batch), _FEATURE_INPUTS
    )
    return StreamingTable(outputs, "live_application_features", pace).append_from(
        stream_df, build_features
    )


def stream_application_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = BoostingSettings(),
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Append a risk probability for each valid incoming application to ``live_predictions``.

    The model and its encoding are fitted on the labelled applications only.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    artifacts = Outputs(spark, outputs.child("fitted_for_scoring"))
    model_dir = artifacts.child(MODEL_FOLDER)
    if not RiskModel.is_saved(spark, model_dir):
        train_df = sources.table("application_train")
        encoding = FeatureEncoding.fit(sources, train_df)
        blocks = artifacts.deliver_all(
            build_history_blocks(sources, encoding.histories), [APPLICANT_ID]
        )
        RiskModel.fit(
            assemble_matrix(train_df, blocks, encoding), encoding, settings
        ).save(spark, model_dir)

    model = RiskModel.load(spark, model_dir)
    history_tables = {
        name: artifacts.table(name, [APPLICANT_ID]) for name in HISTORY_BLOCKS
    }

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.score(
            batch_df,
            {name: table.rows_for(batch_df) for name, table in history_tables.items()},
        )

    stream_df = sources.stream("application_test", pace.files_per_batch)
    return StreamingTable(outputs, "live_predictions", pace).append_from(
        stream_df, score_batch
    )


def _fit_feature_lookups(sources: Sources, artifacts: Outputs) -> None:
    """Write the history summaries, then the employer code and income lookup, which acts as the completion marker."""
    bureau, payments = sources.tables(["bureau", "installments_payments"]).values()
    summaries = [
        roll_up(
            bureau,
            [APPLICANT_ID],
            {"buro_count": ROW_COUNT, "buro_debt_sum": total("amt_credit_sum_debt")},
        ),
        roll_up(
            with_payment_features(payments),
            [APPLICANT_ID],
            {"instal_count": ROW_COUNT, "instal_dpd_mean": "avg(dpd)"},
        ),
    ]
    artifacts.deliver_all(dict(zip(_SUMMARIES, summaries, strict=True)), [APPLICANT_ID])
    train_df = filter_valid_applications(sources.table("application_train"))
    codes_df = project(
        fit_ordinal_codes(train_df, [_EMPLOYER], [APPLICANT_ID]),
        {_EMPLOYER: "category"},
        ["code"],
    )
    median_income_df = compute_group_medians(
        train_df, [_EMPLOYER], {"income": "amt_income_total"}
    ).drop("n_rows")
    artifacts.deliver(
        _EMPLOYERS, codes_df.join(median_income_df, _EMPLOYER), [_EMPLOYER]
    )
