"""Line deduplication: remove later occurrences of repeated runs of lines and keep the first occurrence.

Lines are split on line feeds, trimmed of spaces, tabs and carriage returns, and compared by 128-bit digest. Blank
lines are ignored and do not interrupt a run. Runs never cross document boundaries. Occurrences are ordered by
``doc_id``, then by start position within the document, and may overlap.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    join_document_column,
    identified_texts,
    phase,
)
from riskloom.llm.dedup.lcp_intervals import BLOCK_SLOTS, find_longest_previous_matches
from riskloom.llm.dedup.prefix_doubling import POSITION_COLUMNS, build_suffix_array
from riskloom.sources.workspace import materialize

_PADDING = " \t\r"
_EDIT_RESULT_SCHEMA = "struct<text: binary, n_removed: long, n_runs: long>"
_EDIT_RESULT_ARROW_TYPE = pa.struct(
    {"text": pa.binary(), "n_removed": pa.int64(), "n_runs": pa.int64()}
)


def find_repeated_line_runs(
    docs: DataFrame, block_slots: int = BLOCK_SLOTS
) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of every maximal run of lines that has an earlier occurrence.

    ``start`` and ``end`` are zero-based indices into the document's non-blank lines, and ``end`` is exclusive.
    """
    with phase(docs.sparkSession) as persist:
        suffix_array = build_suffix_array(materialize(_hash_lines(docs)))
        matches = find_longest_previous_matches(suffix_array, block_slots).withColumn(
            "end", F.col("pos") + F.col("matched")
        )
        return persist(
            matches.groupBy(*DOCUMENT_KEY_COLUMNS, "end").agg(
                F.min("pos").alias("start")
            )
        )


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 1,
    min_bytes: int = 0,
    report: str | None = None
) -> DataFrame:
    """Return all rows and columns of ``docs``, with later occurrences of repeated runs removed from ``text``.

    By default, duplicate runs of any length are removed. Raise ``min_lines`` or ``min_bytes`` to preserve short runs,
    such as a closing brace in source code. Blank lines inside a removed run are also removed. Duplicates are detected
    on the original input, not on the edited text. A fully duplicated document becomes empty. Rows with a NULL id or
    text are returned unchanged and excluded from matching. Identical rows are treated as a single document.

    If set, ``report`` names an added struct column that counts the removed lines (``n_removed``) and the
    contiguous ranges they form (``n_runs``).
    """
    runs = (
        find_repeated_line_runs(docs)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(F.array("start", "end")).alias("runs"))
    )
    joined, temp_name = join_document_column(docs, runs, "runs")
    delete_runs = partial(_delete_runs, min_lines=min_lines, min_bytes=min_bytes)

    @F.arrow_udf(_EDIT_RESULT_SCHEMA)
    def delete_runs_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts, runs.to_pylist(), strict=True)
        return pa.array(
            [
                doc_runs and delete_runs(text.as_py(), doc_runs)
                for text, doc_runs in pairs
            ],
            _EDIT_RESULT_ARROW_TYPE,
        )

    # Mark the UDF nondeterministic so a filter on the result is not pushed down, which would evaluate it twice per row.
    temp_col = F.col(temp_name)
    edit_udf = delete_runs_udf.asNondeterministic()
    edited = joined.withColumn(
        temp_name,
        edit_udf(F.when(temp_col.isNotNull(), F.col("text").cast("binary")), temp_col),
    )
    columns = {"text": F.coalesce(temp_col["text"].cast("string"), "text")}
    if report:
        columns[report] = F.struct(
            *(
                F.zeroifnull(temp_col[metric]).alias(metric)
                for metric in ("n_removed", "n_runs")
            )
        )
    return edited.withColumns(columns).drop(temp_name)


def _hash_lines(docs: DataFrame) -> DataFrame:
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    lines = identified_texts(docs).select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.array_remove(trimmed, "")).alias("pos", "line")
    )
    return lines.select(
        *POSITION_COLUMNS,
        F.unhex(F.substring(F.sha2("line", 256), 1, 32)).alias("symbol")
    ).distinct()


def _delete_runs(
    text: bytes, runs: list[list[int]], min_lines: int, min_bytes: int
) -> tuple[bytes, int, int]:
    lines = text.split(b"\n")
    sizes = [len(line.strip(_PADDING.encode())) for line in lines]
    nonblank_indices = [index for index, size in enumerate(sizes) if size]
    byte_offsets = lengths_to_offsets([size for size in sizes if size])

    output_lines, position, n_runs = [], 0, 0
    for start, end in sorted(runs):
        if (
            end - start >= min_lines
            and byte_offsets[end] - byte_offsets[start] >= min_bytes
        ):
            n_runs += nonblank_indices[start] > position or not n_runs
            output_lines += lines[position : nonblank_indices[start]]
            position = nonblank_indices[end - 1] + 1
    output_lines += lines[position:]
    return b"\n".join(output_lines), len(lines) - len(output_lines), n_runs
