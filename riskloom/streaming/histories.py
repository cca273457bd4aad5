"""Streaming features over the lender's internal loan histories, using the same measures as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import quote
from riskloom.operators.rollup import aggregate, roll_up
from riskloom.plans.features.cards import BEHAVIOUR_MEASURES, CARD_KEYS, CARD_TOTALS
from riskloom.plans.features.categories import CORE_CATEGORIES, read_vocabulary
from riskloom.plans.features.installments import (
    SCHEDULE_VERSION,
    VERSION_COUNT,
    with_payment_features,
    payment_measures,
)
from riskloom.plans.features.loans import build_pos_features
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.streaming.runner import StreamingTable, TriggerOptions


def stream_pos_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain each applicant's arrears and status distribution in ``live_pos_features``.

    The schema is fixed when the stream starts, using either the core statuses or those in a stored vocabulary.
    """
    vocabulary = (
        read_vocabulary(spark, vocabulary_dir) if vocabulary_dir else CORE_CATEGORIES
    )
    balances_df = Sources(spark, source_dir).stream(
        "pos_cash_balance", pace.files_per_batch
    )
    sink = StreamingTable(
        Outputs(spark, output_dir), "live_pos_features", pace, [APPLICANT_ID]
    )
    return sink.upsert_from(
        build_pos_features(balances_df, vocabulary["pos_cash_balance"])
    )


def stream_card_behaviour(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain per-card totals in ``live_card_totals`` and per-applicant measures in ``live_card_behaviour``."""
    statements_df = Sources(spark, source_dir).stream(
        "credit_card_balance", pace.files_per_batch
    )
    outputs = Outputs(spark, output_dir)
    return StreamingTable(
        outputs, "live_card_behaviour", pace, [APPLICANT_ID]
    ).roll_up_from(
        aggregate(statements_df, CARD_KEYS, CARD_TOTALS),
        detail=outputs.table("live_card_totals", CARD_KEYS),
        summarise=lambda cards_df: roll_up(
            cards_df, [APPLICANT_ID], BEHAVIOUR_MEASURES
        ),
    )


def stream_installment_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain each applicant's late payment and underpayment features in ``live_installment_features``.

    Streaming aggregations do not support exact distinct counts, and a set per applicant could grow without bound.
    The state instead holds a placeholder row per applicant and schedule version, plus one row per applicant with
    a NULL version that carries the measures.
    """
    payments_df = Sources(spark, source_dir).stream(
        "installments_payments", pace.files_per_batch
    )
    version_expr = (
        f"explode(array_distinct(array(NULL, {SCHEDULE_VERSION} + 0D))) AS version"
    )
    keys = [APPLICANT_ID, "version"]
    measures = payment_measures(where="version IS NULL")

    def aggregate_by_applicant(versions_df: DataFrame) -> DataFrame:
        applicant_measures = {name: f"max({quote(name)})" for name in measures}
        return roll_up(
            versions_df,
            [APPLICANT_ID],
            dict.fromkeys(VERSION_COUNT, "count(version)"),
            applicant_measures,
        )

    outputs = Outputs(spark, output_dir)
    return StreamingTable(
        outputs, "live_installment_features", pace, [APPLICANT_ID]
    ).roll_up_from(
        aggregate(
            with_payment_features(payments_df).selectExpr("*", version_expr),
            keys,
            measures,
        ),
        detail=outputs.table("live_schedule_versions", keys),
        summarise=aggregate_by_applicant,
    )
