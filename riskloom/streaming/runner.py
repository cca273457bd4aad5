"""Write streaming queries to stored tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.operators.incremental import refresh_rollup
from riskloom.sources.outputs import Outputs
from riskloom.sources.stored_table import StoredTable
from riskloom.sources.workspace import scratch_scope

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and rate limit settings for a streaming query.

    Each micro-batch reads at most ``files_per_batch`` files. Without an ``interval``, the job stops after
    processing all available data. With one, such as "1 minute", it keeps polling for new files.
    """

    files_per_batch: int | None = 10_000
    interval: str | None = None


class StreamingTable:
    """A streaming sink backed by the stored table ``name``. The checkpoint is stored under the same name."""

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        pace: TriggerOptions,
        keys: Sequence[str] = (),
    ):
        self.table = outputs.table(name, keys)
        self._name = name
        self._pace = pace
        self._progress = outputs.child(f"progress/{name}")

    def run(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``batch_handler`` with each micro-batch and its name. The last batch may be replayed on restart."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.table.spark):
                batch_handler(rows, f"{self._name}-{batch_id}")

        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self._progress)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append_from(self, stream_df: DataFrame, transform: Transform) -> DataFrame:
        """Apply ``transform`` to each micro-batch, append the result, and return the full table."""
        self.run(
            stream_df,
            lambda rows, batch_name: self.table.append(transform(rows), batch_name),
        )
        return self.result(stream_df, transform)

    def upsert_from(self, aggregated_df: DataFrame) -> DataFrame:
        """Upsert the aggregate rows updated by each micro-batch, and return the table."""
        self.run(
            aggregated_df,
            lambda rows, batch_name: _idempotent_upsert(self.table, rows, batch_name),
        )
        return self.result(aggregated_df, _identity)

    def roll_up_from(
        self,
        aggregated_df: DataFrame,
        *,
        detail: StoredTable,
        summarise: Transform,
        enrich: Transform | None = None,
    ) -> DataFrame:
        """Maintain a streaming aggregation in ``detail`` and its rollup in this table, and return the rollup.

        Spark allows only one aggregation per stream in update mode. Each micro-batch's updated rows are therefore
        passed through ``enrich`` and upserted into ``detail``, then ``summarise`` recomputes only the affected groups.
        """
        enrich = enrich or _identity

        def process_batch(rows: DataFrame, batch_name: str) -> None:
            _idempotent_upsert(detail, enrich(rows), batch_name)
            refresh_rollup(detail, self.table, summarise)

        self.run(aggregated_df, process_batch)
        return self.result(aggregated_df, lambda rows: summarise(enrich(rows)))

    def result(self, stream_df: DataFrame, transform: Transform) -> DataFrame:
        """Return the table or, before its first batch, ``transform`` applied to empty input with the stream's schema."""
        if self.table.version:
            return self.table.read()
        return transform(stream_df.sparkSession.createDataFrame([], stream_df.schema))


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _idempotent_upsert(table: StoredTable, rows: DataFrame, batch_name: str) -> None:
    if batch_name in table.batches:
        # A replayed batch must still be computed, or Spark would not commit its state.
        rows.write.format("noop").mode("append").save()
    else:
        table.upsert(rows, batch_name)
