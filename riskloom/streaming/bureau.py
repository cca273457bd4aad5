"""Streaming jobs for credit bureau data: monthly balances, report corrections and raw CSV lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import ROW_COUNT, count_where, total
from riskloom.operators.columns import project
from riskloom.operators.incremental import add_totals, refresh_copy, refresh_rollup
from riskloom.operators.rollup import roll_up
from riskloom.plans.features.bureau import IS_ACTIVE
from riskloom.plans.ingest.bureau_lines import (
    IS_ACCEPTED,
    IS_RECORD,
    IS_REJECTED,
    parse_credit_lines,
    split_accepted_and_quarantined,
)
from riskloom.plans.maintenance.credits import upsert_reports, sync_credits_table
from riskloom.session import run_concurrently, spread
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID
from riskloom.sources.workspace import materialize
from riskloom.streaming.runner import StreamingTable, TriggerOptions

DEBT_MEASURES = {
    "n_credits": ROW_COUNT,
    "n_active": count_where(IS_ACTIVE),
    "active_debt": total("amt_credit_sum_debt", IS_ACTIVE),
    "active_overdue": total("amt_credit_sum_overdue", IS_ACTIVE),
}
_DEBT_INPUTS = ["credit_active", "amt_credit_sum_debt", "amt_credit_sum_overdue"]

FILE_LINE_COUNTS = {
    "n_skipped": count_where(f"NOT {IS_RECORD}"),
    "n_accepted": count_where(IS_ACCEPTED),
    "n_rejected": count_where(IS_REJECTED),
    "credit_total": total(f"if({IS_ACCEPTED}, amt_credit_sum, NULL)"),
}


def stream_bureau_status(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain row counts and month ranges per applicant and status in ``live_bureau_status``.

    Monthly balances are pre-aggregated per credit before the join to avoid skew. The credit-to-applicant
    lookup is stored by credit ID at job startup, and each micro-batch reads only the entries it needs.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    owners_table = outputs.table("credit_owners", [CREDIT_ID])
    owners_table.replace(
        project(
            sources.table("bureau"), [CREDIT_ID, APPLICANT_ID], {"is_active": IS_ACTIVE}
        )
    )
    credit_measures = {
        "n_rows": ROW_COUNT,
        "first_month": "min(months_balance)",
        "last_month": "max(months_balance)",
    }
    applicant_measures = {
        "n_rows": "sum(n_rows)",
        "n_active_rows": "sum(if(is_active, n_rows, 0))",
        "first_month": "min(first_month)",
        "last_month": "max(last_month)",
    }

    def join_owners(counts_df: DataFrame) -> DataFrame:
        counts_df = materialize(counts_df)
        return counts_df.join(owners_table.rows_for(counts_df), CREDIT_ID)

    return StreamingTable(
        outputs, "live_bureau_status", pace, [APPLICANT_ID, "status"]
    ).roll_up_from(
        roll_up(
            sources.stream("bureau_balance", pace.files_per_batch),
            [CREDIT_ID, "status"],
            credit_measures,
        ),
        enrich=join_owners,
        detail=outputs.table("live_credit_status", [APPLICANT_ID, CREDIT_ID, "status"]),
        summarise=lambda credits_df: roll_up(
            credits_df, [APPLICANT_ID, "status"], applicant_measures
        ),
    )


def stream_bureau_debt(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain each applicant's active external debt in ``live_bureau_debt`` as bureau reports arrive.

    State is held in the stored credits table. Reassigning a credit refreshes both the old and new applicant,
    and applicants with no remaining credits are deleted.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    credits_table = sync_credits_table(sources, outputs)
    debt_sink = StreamingTable(outputs, "live_bureau_debt", pace, [APPLICANT_ID])
    debts_by_applicant = outputs.table("debts_by_applicant", [APPLICANT_ID, CREDIT_ID])

    def refresh_debt_tables() -> None:
        refresh_copy(
            [credits_table],
            debts_by_applicant,
            lambda df: project(df, debts_by_applicant.keys, _DEBT_INPUTS),
        )
        refresh_rollup(
            debts_by_applicant,
            debt_sink.table,
            lambda df: roll_up(df, [APPLICANT_ID], DEBT_MEASURES),
        )

    def process_batch(reports_df: DataFrame, batch_name: str) -> None:
        upsert_reports(credits_table, reports_df, batch_name)
        refresh_debt_tables()

    debt_sink.run(sources.stream("bureau_updates", pace.files_per_batch), process_batch)
    refresh_debt_tables()
    return debt_sink.table.read()


def stream_csv_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Append incoming bureau CSV lines to the accepted or quarantine table, and update ``file_tallies``."""
    lines_df = Sources(spark, source_dir).stream(
        "bureau_csv_lines", pace.files_per_batch
    )
    outputs = Outputs(spark, output_dir)
    file_stats_sink = StreamingTable(outputs, "file_tallies", pace, ["file_name"])

    def aggregate_by_file(parsed_df: DataFrame) -> DataFrame:
        return roll_up(parsed_df, ["file_name"], FILE_LINE_COUNTS)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        parsed_df = parse_credit_lines(spread(batch_df, "line_id")).persist()
        append_tasks = [
            partial(outputs.table(table_name).append, df, batch_name)
            for table_name, df in split_accepted_and_quarantined(parsed_df).items()
        ]
        try:
            run_concurrently(
                spark,
                [
                    *append_tasks,
                    partial(
                        add_totals,
                        file_stats_sink.table,
                        aggregate_by_file(parsed_df),
                        batch_name,
                    ),
                ],
            )
        finally:
            parsed_df.unpersist()

    file_stats_sink.run(lines_df, process_batch)
    return file_stats_sink.result(
        lines_df, lambda df: aggregate_by_file(parse_credit_lines(df))
    )
