"""Incremental updates to the stored card summary from batches of statements."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import project
from riskloom.operators.incremental import merge_statistics
from riskloom.plans.features.cards import (
    SUMMARY_PREFIX,
    statement_fields,
    summary_statistics,
)
from riskloom.sources.catalog import Sources
from riskloom.sources.deliveries import FileBatch, iter_new_batches
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID

MONTHLY_BATCHES = {
    "opening-history": "months_balance IS NULL OR months_balance < -3",
    "three-months-ago": "months_balance = -3",
    "two-months-ago": "months_balance = -2",
    "last-month": "months_balance > -2",
}

_SOURCE = "credit_card_balance"
_SUMMARY = "running_card_summary"


def card_summary_monthly_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    delivery_id: str | None = None,
) -> DataFrame:
    """Merge new statements into ``running_card_summary``: older history first, then each recent month.

    By default the source is the full table and only new files are read. If it was rewritten, the summary is rebuilt.
    With a ``delivery_id``, the source contains only new statements, which are merged exactly once under that id.
    """
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    summary = outputs.table(_SUMMARY, [APPLICANT_ID])
    fields = statement_fields(sources.table(_SOURCE))
    if delivery_id:
        batches = [
            FileBatch(f"named-{delivery_id}", sources.table(_SOURCE), is_whole=False)
        ]
    else:
        batches = iter_new_batches(sources, _SOURCE, outputs, _SUMMARY)
    for batch in batches:
        for index, (period, condition) in enumerate(MONTHLY_BATCHES.items()):
            statements = batch.rows.filter(condition)
            full_refresh = batch.is_whole and index == 0
            merge_statistics(
                summary,
                statements,
                fields,
                SUMMARY_PREFIX,
                f"{batch.name}-{period}",
                afresh=full_refresh,
            )
    return project(summary.read(), [APPLICANT_ID, *summary_statistics(fields)])
