"""Exact substring deduplication (Lee et al., 2022) using a suffix array partitioned by anchor.

1. Assign an anchor to every window. A window whose anchor occurs only once in the corpus cannot be a duplicate.
2. Extract the remaining windows as runs and deduplicate them, keeping the earliest position. To avoid task skew, runs
   with a hot anchor are re-anchored on longer strings, and finally on whole windows.
3. Each task builds its partition of the suffix array by deep-shallow sorting and emits the earliest suffix per rank.
4. Every extracted window that was not emitted has an earlier occurrence, and its bytes are removed.

Hashes are only used for partitioning. Windows are compared for equality byte by byte.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import concat_ranges, find_true_runs
from riskloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    join_document_column,
    identified_texts,
    phase,
)
from riskloom.llm.dedup.anchors import MIN_WINDOW_BYTES, iter_anchored_runs
from riskloom.llm.dedup.deep_shallow import compute_suffix_ranks
from riskloom.llm.texts import Texts
from riskloom.session import shuffle_partitions
from riskloom.sources.workspace import materialize

HOT_ANCHOR_RUNS = 1024
WINDOWS_PER_PARTITION = 1 << 19

_BytesJoiner = Callable[[Iterable[bytes]], bytes]
_RUN_SCHEMA = "doc_id long, version int, start int, n_windows int"
_EXCERPT_ROWS = 8192
_CUT_RESULT_SCHEMA = (
    "struct<kept: binary, spans: array<struct<start: long, end: long>>>"
)
_CUT_RESULT_ARROW_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def cut_repeated_substrings(
    docs: DataFrame, *, window: int = 100, result: str = "deduplicated"
) -> DataFrame:
    """Add a struct column ``result`` with each text's removed UTF-8 byte ``spans`` and remaining bytes (``kept``).

    A byte is removed if it is part of a ``window``-byte substring that has an earlier occurrence, either in a document
    with a smaller ``doc_id`` or at a lower offset in the same text. Substrings are matched on the original input, may
    overlap and never cross document boundaries. Spans are maximal and end-exclusive. NULL text is treated as empty.
    Rows without an id keep their text and are excluded from matching. Identical rows are treated as a single document.
    """
    return _add_cut_result(docs, window, result, b"".join)


def remove_repeated_substrings(docs: DataFrame, *, window: int = 100) -> DataFrame:
    """Replace ``text`` with the bytes that ``cut_repeated_substrings`` keeps, dropping partial UTF-8 characters."""

    def join_valid_utf8(segments: Iterable[bytes]) -> bytes:
        return "".join(segment.decode(errors="ignore") for segment in segments).encode()

    return _add_cut_result(docs, window, "text", join_valid_utf8).withColumn(
        "text", F.col("text.kept").cast("string")
    )


def _add_cut_result(
    docs: DataFrame, window: int, result: str, join_bytes: _BytesJoiner
) -> DataFrame:
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"The window must have at least {MIN_WINDOW_BYTES} bytes")
    joined, temp_name = join_document_column(
        docs, _find_repeated_windows(docs, window), "runs"
    )

    @F.arrow_udf(_CUT_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts, runs, strict=True)
        results = [
            (
                _remove_spans(text.as_py(), doc_runs.values, window, join_bytes)
                if doc_runs.is_valid
                else None
            )
            for text, doc_runs in pairs
        ]
        return pa.array(results, _CUT_RESULT_ARROW_TYPE)

    content = F.coalesce("text", F.lit("")).cast("binary")
    unchanged = F.struct(content, F.array()).cast(_CUT_RESULT_SCHEMA)
    edited = remove_spans_udf(
        F.when(F.col(temp_name).isNotNull(), content), F.col(temp_name)
    )
    return joined.withColumn(result, F.coalesce(edited, unchanged)).drop(temp_name)


def _find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each document's candidate and first-occurrence ``runs`` as ``(start, n_windows, is_earliest)``."""
    spark = docs.sparkSession
    texts = identified_texts(docs).withColumn("text", F.col("text").cast("binary"))
    with phase(spark) as persist:
        initial_anchor_bytes = max(
            1 << (window // 3).bit_length() - 1, MIN_WINDOW_BYTES
        )
        candidates = _find_candidate_runs(texts, window, initial_anchor_bytes)
        n_windows = candidates.agg(F.sum("n_windows")).first()[0] or 0
        n_partitions = max(
            n_windows // WINDOWS_PER_PARTITION, 4 * shuffle_partitions(spark)
        )
        excerpts, unskewed_excerpts = (
            _extract_distinct_excerpts(texts, candidates, window),
            [],
        )
        for anchor_bytes in ((initial_anchor_bytes + window) // 2, window):
            unskewed_excerpts.append(excerpts.filter("NOT hot"))
            excerpts = _reanchor_excerpts(excerpts.filter("hot"), window, anchor_bytes)
        excerpts = reduce(DataFrame.unionByName, unskewed_excerpts, excerpts)
        partitions = excerpts.withColumn(
            "part", F.pmod("anchor", F.lit(n_partitions))
        ).groupBy("part")
        earliest_runs = partitions.applyInArrow(
            lambda part: _find_earliest_windows(part, window), _RUN_SCHEMA
        )

        runs = candidates.selectExpr(
            *DOCUMENT_KEY_COLUMNS, "array(start, n_windows, 0) AS run"
        )
        runs = runs.unionByName(
            earliest_runs.selectExpr(
                *DOCUMENT_KEY_COLUMNS, "array(start, n_windows, 1) AS run"
            )
        )
        return persist(
            runs.groupBy(*DOCUMENT_KEY_COLUMNS).agg(F.collect_list("run").alias("runs"))
        )


def _find_candidate_runs(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return the runs whose anchor occurs more than once, with very frequent anchors flagged as ``hot``."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in iter_anchored_runs(
                Texts.of(batch["text"]), window, anchor_bytes
            ):
                doc_keys = batch.select(DOCUMENT_KEY_COLUMNS).take(runs.pop("row"))
                yield pa.record_batch(
                    {name: doc_keys[name] for name in DOCUMENT_KEY_COLUMNS} | runs
                )

    with phase(texts.sparkSession) as persist:
        runs = materialize(
            texts.mapInArrow(find_runs, f"{_RUN_SCHEMA}, anchor long, weight int")
        )
        counts = runs.groupBy("anchor").agg(F.sum("weight").alias("n")).filter("n > 1")
        repeated_anchors = materialize(
            counts.select("anchor", (F.col("n") > HOT_ANCHOR_RUNS).alias("hot"))
        )
        return persist(runs.drop("weight").join(repeated_anchors, "anchor"))


def _extract_distinct_excerpts(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the ``anchor``, bytes and earliest position of every distinct candidate run."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = Texts.of(batch["text"])
            all_runs = batch["runs"].flatten()
            parent_indices = batch["runs"].value_parent_indices().to_numpy()
            for chunk_start in range(0, len(parent_indices), _EXCERPT_ROWS):
                row_indices = parent_indices[chunk_start : chunk_start + _EXCERPT_ROWS]
                starts, n_windows, anchors, is_hot = all_runs.slice(
                    chunk_start, len(row_indices)
                ).flatten()
                excerpts = content.excerpts(
                    content.offsets[row_indices] + starts,
                    n_windows.to_numpy() + window - 1,
                )
                columns = [
                    *batch.select(DOCUMENT_KEY_COLUMNS).take(row_indices).columns,
                    starts,
                    anchors,
                    is_hot,
                    excerpts.to_arrow(),
                ]
                yield pa.record_batch(
                    columns,
                    [*DOCUMENT_KEY_COLUMNS, "start", "anchor", "hot", "excerpt"],
                )

    runs_agg = F.collect_list(F.struct("start", "n_windows", "anchor", "hot")).alias(
        "runs"
    )
    excerpts = texts.join(
        candidates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(runs_agg), DOCUMENT_KEY_COLUMNS
    ).mapInArrow(
        extract_excerpts,
        "doc_id long, version int, start int, anchor long, hot boolean, excerpt binary",
    )
    # Materialize first so the shuffle data for the texts is released before the excerpts are shuffled.
    with phase(texts.sparkSession) as persist:
        return persist(
            _deduplicate_excerpts(materialize(excerpts), "anchor", "excerpt", "hot")
        )


def _reanchor_excerpts(
    excerpts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split excerpts into runs with longer anchors, which distinguish occurrences of a common phrase by context."""

    def split_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = Texts.of(batch["excerpt"])
            for runs in iter_anchored_runs(content, window, anchor_bytes):
                source_rows = batch.select([*DOCUMENT_KEY_COLUMNS, "start"]).take(
                    runs["row"]
                )
                segments = content.excerpts(
                    content.offsets[runs["row"]] + runs["start"],
                    runs["n_windows"] + window - 1,
                )
                run_columns = {
                    "start": source_rows["start"].to_numpy() + runs["start"],
                    "anchor": runs["anchor"],
                }
                yield pa.record_batch(
                    {name: source_rows[name] for name in DOCUMENT_KEY_COLUMNS}
                    | run_columns
                    | {"excerpt": segments.to_arrow()}
                )

    if excerpts.isEmpty():
        return excerpts
    reanchored = excerpts.mapInArrow(
        split_excerpts,
        "doc_id long, version int, start int, anchor long, excerpt binary",
    )
    reanchored = materialize(_deduplicate_excerpts(reanchored, "anchor", "excerpt"))
    hot_flags = reanchored.groupBy("anchor").agg(
        (F.count("*") > HOT_ANCHOR_RUNS).alias("hot")
    )
    return reanchored.join(
        materialize(hot_flags.filter("hot")), "anchor", "left"
    ).fillna({"hot": False})


def _deduplicate_excerpts(excerpts: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate excerpts by ``keys``, keeping the earliest occurrence."""
    return (
        excerpts.groupBy(*keys)
        .agg(F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("first"))
        .select(*keys, "first.*")
    )


def _find_earliest_windows(part: pa.Table, window: int) -> pa.Table:
    """Sort one partition's suffixes and return the runs of windows that are first occurrences in the corpus."""
    part = part.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
    )
    excerpts = Texts.of(part["excerpt"])
    n_windows = np.diff(excerpts.offsets) - window + 1
    starts = concat_ranges(excerpts.offsets[:-1], n_windows)
    anchor_ids = np.repeat(
        np.unique(part["anchor"].to_numpy(), return_inverse=True)[1], n_windows
    )
    ranks = compute_suffix_ranks(excerpts.data, starts, window, anchor_ids)

    earliest_starts = np.full(len(ranks), len(excerpts.data))
    np.minimum.at(earliest_starts, ranks, starts)
    is_earliest = np.zeros(len(excerpts.data), bool)
    is_earliest[earliest_starts[ranks]] = True
    run_starts, run_ends = find_true_runs(is_earliest)
    row_indices = np.searchsorted(excerpts.offsets, run_starts, "right") - 1
    text_offsets = (
        part["start"].to_numpy()[row_indices]
        + run_starts
        - excerpts.offsets[row_indices]
    )
    runs = {
        "start": text_offsets.astype(np.int32),
        "n_windows": (run_ends - run_starts).astype(np.int32),
    }
    return pa.table(
        {name: part[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS} | runs
    )


def _remove_spans(
    text: bytes, runs: pa.Array, window: int, join_bytes: _BytesJoiner
) -> tuple[bytes, list[tuple[int, int]]]:
    starts, n_windows, is_earliest = runs.flatten().to_numpy().reshape(-1, 3).T
    deltas = np.zeros((2, len(text)), np.int32)
    np.add.at(deltas, (is_earliest, starts), 1)
    np.add.at(deltas, (is_earliest, starts + n_windows), -1)
    is_candidate, is_first_occurrence = deltas.cumsum(axis=1, out=deltas) > 0
    span_starts, span_ends = find_true_runs(is_candidate & ~is_first_occurrence)
    span_ends = span_ends + window - 1
    merge_indices = np.flatnonzero(span_starts[1:] <= span_ends[:-1])
    span_starts, span_ends = (
        np.delete(span_starts, merge_indices + 1).tolist(),
        np.delete(span_ends, merge_indices).tolist(),
    )
    remaining_bytes = join_bytes(
        text[start:end]
        for start, end in zip([0, *span_ends], [*span_starts, len(text)], strict=True)
    )
    return remaining_bytes, list(zip(span_starts, span_ends, strict=True))
