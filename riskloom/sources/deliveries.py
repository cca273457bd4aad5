"""Incremental file ingestion: tracks which source files a job has processed and which are new."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.operators.columns import with_columns
from riskloom.sources.catalog import Sources
from riskloom.sources.outputs import Outputs

_FILE_METADATA_COLUMNS = ["path", "length", "modificationTime"]


@dataclass(frozen=True)
class FileBatch:
    """The ``rows`` read from a batch of files, with a ``name`` that is stable across retries.

    If ``is_whole`` is true, the batch is a full refresh of the source and supersedes all earlier batches.
    """

    name: str
    rows: DataFrame
    is_whole: bool


def iter_new_batches(
    sources: Sources, table_name: str, outputs: Outputs, consumer: str
) -> Iterator[FileBatch]:
    """Yield the batches that ``consumer`` has not processed: new files, or all files if an existing one changed.

    A batch is logged before it is yielded and acknowledged when the next is requested. If the job stops in
    between, the batch is replayed under the same name, so writes that use this batch name are idempotent.
    """
    log = outputs.table(f"deliveries/{consumer}/files")
    acks = outputs.folder(f"deliveries/{consumer}/taken")
    files_df = sources.files(table_name).select(_FILE_METADATA_COLUMNS)
    logged_df = log.read() if log.version else None
    is_append_only = (
        logged_df is not None
        and logged_df.select(_FILE_METADATA_COLUMNS).exceptAll(files_df).isEmpty()
    )

    def emit_pending_batch() -> Iterator[FileBatch]:
        batch_name = f"delivery-{log.version}"
        latest_entries = log.read().filter(f"delivery = {log.version}").collect()
        if not acks.has(batch_name):
            is_full = all(entry.is_whole for entry in latest_entries)
            yield FileBatch(
                batch_name,
                sources.rows_in(table_name, [entry.path for entry in latest_entries]),
                is_full,
            )
            acks.mark(batch_name)

    if is_append_only:
        yield from emit_pending_batch()
        files_df = files_df.exceptAll(logged_df.select(_FILE_METADATA_COLUMNS))
        if files_df.isEmpty():
            return
    entries_df = with_columns(
        files_df,
        {"delivery": str(log.version + 1), "is_whole": str(not is_append_only)},
    )
    (log.append if is_append_only else log.replace)(entries_df)
    yield from emit_pending_batch()
