"""Upserts of bureau reports into the stored credits, and incremental refresh of the derived features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.aggregates import counts
from riskloom.functions.categories import build_indicator_conditions
from riskloom.functions.sql import quote
from riskloom.operators.columns import columns_except, project, with_columns
from riskloom.operators.incremental import add_totals, refresh_copy, refresh_rollup
from riskloom.operators.joins import join_features
from riskloom.operators.rollup import get_latest_rows, roll_up
from riskloom.plans.features.bureau import (
    CORE_STATISTICS,
    MONTH_SPAN,
    applicant_shares,
    applicant_statistics,
)
from riskloom.plans.features.categories import Vocabulary
from riskloom.session import run_concurrently
from riskloom.sources.catalog import Sources
from riskloom.sources.deliveries import iter_new_batches
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID
from riskloom.sources.stored_table import StoredTable

REPORT_ORDER = ["reported_at", "update_id"]
"""Sort keys for selecting the latest report. Timestamp ties are broken by the highest ``update_id``."""

REFRESHED = "refreshed"

_IS_REFRESHED = {REFRESHED: "any(outcome <> 'kept')"}
_FIRST_OWNER = "first_owner"
_UNREPORTED_DEFAULTS = {
    "reported_at": "CAST(NULL AS TIMESTAMP_NTZ)",
    "update_id": "bigint(NULL)",
    "outcome": "'kept'",
    _FIRST_OWNER: APPLICANT_ID,
}
_EMPTY_VOCABULARY: Vocabulary = {"bureau": {}, "bureau_balance": {}}


def sync_credits_table(sources: Sources, outputs: Outputs) -> StoredTable:
    """Upsert new or changed ``bureau`` source files into the stored credits table and return it.

    Each credit also has the ``REPORT_ORDER`` columns of its latest report, a ``first_owner`` (its applicant in the
    source), and an ``outcome`` relative to the source: 'kept', 'updated' or 'inserted'.
    Source rows never overwrite a report, and stored credits are never deleted.
    """
    credits = outputs.table("credits", [CREDIT_ID])
    for batch in iter_new_batches(sources, "bureau", outputs, "credits"):
        incoming = with_columns(batch.rows, _UNREPORTED_DEFAULTS)
        if credits.version:
            reported = credits.rows_for(incoming).filter("update_id IS NOT NULL")
            preserved = reported.drop(_FIRST_OWNER).join(
                project(incoming, [CREDIT_ID, _FIRST_OWNER]), CREDIT_ID
            )
            preserved = with_columns(preserved, {"outcome": "'updated'"})
            incoming = incoming.join(reported, CREDIT_ID, "left_anti").unionByName(
                preserved
            )
        credits.upsert(incoming, batch.name)
    return credits


def upsert_reports(
    credits: StoredTable, reports: DataFrame, batch_id: str = ""
) -> None:
    """Upsert the latest report for each credit that is new or whose stored row is older.

    Stale and duplicate reports are ignored, so the result is independent of arrival order and batching.
    """
    stored = credits.rows_for(reports)
    existing = project(stored, [CREDIT_ID, *REPORT_ORDER, _FIRST_OWNER]).alias("stored")
    candidates = (
        get_latest_rows(reports, [CREDIT_ID], REPORT_ORDER)
        .alias("report")
        .join(existing, CREDIT_ID, "left")
    )
    report_version, stored_version = (
        ", ".join(f"{alias}.{name}" for name in REPORT_ORDER)
        for alias in ("report", "stored")
    )
    newer_reports = candidates.filter(
        f"stored.update_id IS NULL OR ({report_version}) > ({stored_version})"
    )
    columns = {name: f"report.{quote(name)}" for name in stored.columns} | {
        "reported_at": "CAST(report.reported_at AS TIMESTAMP_NTZ)",
        "outcome": f"if(stored.{_FIRST_OWNER} IS NULL, 'inserted', 'updated')",
        _FIRST_OWNER: f"stored.{_FIRST_OWNER}",
    }
    credits.upsert(project(newer_reports, columns), batch_id)


class StoredBureauFeatures:
    """The stored ``table`` of per-applicant bureau features, with intermediate tables for incremental refresh.

    ``credit_months`` aggregates each credit's monthly rows so they are read only once. ``credits_by_applicant`` keys
    credits and monthly aggregates by applicant, so recomputing an applicant reads only their rows. ``refreshed`` flags
    applicants who own a credit with a report, or owned it in the source.
    """

    def __init__(
        self,
        sources: Sources,
        outputs: Outputs,
        vocabulary: Vocabulary = _EMPTY_VOCABULARY,
    ):
        self.table = outputs.table("bureau_statistics", [APPLICANT_ID])
        self._sources = sources
        self._outputs = outputs
        self._vocabulary = vocabulary
        self._statuses = build_indicator_conditions(
            vocabulary["bureau_balance"], with_null=True
        )
        self._months = outputs.table("credit_months", [CREDIT_ID])
        self._by_applicant = outputs.table(
            "credits_by_applicant", [APPLICANT_ID, CREDIT_ID]
        )
        self._credits, _ = run_concurrently(
            sources.spark,
            [lambda: sync_credits_table(sources, outputs), self._take_in_months],
        )
        if not self.table.version:
            self._refresh()

    def apply_reports(self) -> None:
        """Upsert ``bureau_updates`` and recompute the applicants whose credits or monthly balances have changed."""
        upsert_reports(self._credits, self._sources.table("bureau_updates"))
        self._refresh()

    def marks(self) -> DataFrame:
        """Return the ``refreshed`` flag for current and original credit owners, even if no longer in ``table``."""
        return roll_up(self._by_applicant.read(), [APPLICANT_ID], _IS_REFRESHED)

    def _take_in_months(self) -> None:
        merge_functions = {
            "months_balance_min": "least",
            "months_balance_max": "greatest",
        }
        for batch in iter_new_batches(
            self._sources, "bureau_balance", self._outputs, "credit_months"
        ):
            totals = roll_up(
                batch.rows, [CREDIT_ID], MONTH_SPAN, counts(self._statuses)
            )
            add_totals(
                self._months,
                totals,
                batch.name,
                extremes=merge_functions,
                afresh=batch.is_whole,
            )

    def _refresh(self) -> None:
        refresh_copy(
            [self._credits, self._months], self._by_applicant, self._under_applicants
        )
        refresh_rollup(self._by_applicant, self.table, self._summarise)

    def _under_applicants(
        self, credits: DataFrame, monthly_totals: DataFrame
    ) -> DataFrame:
        """Key each credit by its current and original owners, so that a reassignment refreshes both."""
        fractions = {
            f"{name}_mean": f"{quote(name)} / months_balance_size"
            for name in self._statuses
        }
        enriched = join_features(
            credits,
            [project(monthly_totals, [CREDIT_ID, *MONTH_SPAN], fractions)],
            CREDIT_ID,
        )
        owners = f"explode(array_distinct(array({APPLICANT_ID}, coalesce({_FIRST_OWNER}, {APPLICANT_ID}))))"
        return project(
            enriched,
            {APPLICANT_ID: owners, "owner": APPLICANT_ID},
            columns_except(enriched, [APPLICANT_ID]),
        )

    def _summarise(self, credits: DataFrame) -> DataFrame:
        owned_credits = credits.filter(f"owner = {APPLICANT_ID}")
        fractions = applicant_shares(self._vocabulary, with_null=True)
        features = roll_up(
            owned_credits, [APPLICANT_ID], applicant_statistics(), fractions
        )
        return join_features(
            features, [roll_up(credits, [APPLICANT_ID], _IS_REFRESHED)], APPLICANT_ID
        )


def bureau_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newer bureau reports into the stored ``credits`` table, writing only the changed rows."""
    sources = Sources(spark, source_dir)
    credits = sync_credits_table(sources, Outputs(spark, output_dir))
    upsert_reports(credits, sources.table("bureau_updates"))
    return credits.read().drop("reported_at", _FIRST_OWNER)


def bureau_features_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh ``bureau_statistics`` from new reports and monthly balances, recomputing only affected applicants.

    The first run writes the statistics of the original credits before merging any reports.
    """
    features = StoredBureauFeatures(
        Sources(spark, source_dir), Outputs(spark, output_dir)
    )
    features.apply_reports()
    return project(features.table.read(), [APPLICANT_ID, REFRESHED, *CORE_STATISTICS])
