"""Find each suffix's longest previous match using the intervals of a longest-common-prefix (LCP) array.

Suffixes that share a prefix form a contiguous interval of the suffix array, and these intervals nest. A bottom-up
traversal (Abouelhoda, Kurtz and Ohlebusch, 2004) tracks each interval's earliest position. When two intervals merge,
the length of the later position's longest previous match is the LCP value of the enclosing interval.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.dedup.prefix_doubling import POSITION_COLUMNS, SuffixArray
from riskloom.sources.workspace import materialize

BLOCK_SLOTS = 1 << 14
BLOCK_GROWTH = 256


def find_longest_previous_matches(
    suffix_array: SuffixArray, block_slots: int = BLOCK_SLOTS
) -> DataFrame:
    """Return ``POSITION_COLUMNS`` and ``matched``, the length in symbols of each position's longest previous match.

    Each task scans ``block_slots`` slots. Intervals that reach a block boundary are carried over, one entry each,
    to another pass with larger blocks, so no task ever processes all suffixes of a large interval.
    """
    entries = materialize(suffix_array.lcp_array())
    earliest = entries.select("rank", F.struct(*POSITION_COLUMNS).alias("first"))
    duplicates = (
        suffix_array.suffixes()
        .join(earliest, "rank")
        .filter(F.struct(*POSITION_COLUMNS) != F.col("first"))
    )
    matches = [
        duplicates.select(*POSITION_COLUMNS, F.col("remaining").alias("matched"))
    ]

    is_last = False
    while not is_last:
        is_last = block_slots >= suffix_array.n_slots
        blocks = entries.withColumn("block", F.expr(f"rank DIV {block_slots}")).groupBy(
            "block"
        )
        scanned = materialize(
            blocks.applyInArrow(
                lambda block: _scan_block_intervals(block, is_last), entries.schema
            )
        )
        matches.append(
            scanned.filter("rank IS NULL").select(
                *POSITION_COLUMNS, F.col("lcp").alias("matched")
            )
        )
        entries = scanned.filter("rank IS NOT NULL")
        block_slots *= BLOCK_GROWTH
    return reduce(DataFrame.unionByName, matches)


def _scan_block_intervals(block: pa.Table, is_last: bool) -> pa.Table:
    """Merge the LCP intervals within one block. Return the matches (with NULL rank) and the unresolved entries."""
    block = block.select(["rank", "lcp", *POSITION_COLUMNS]).sort_by("rank")
    stack: list[tuple] = []
    matches: list[tuple] = []

    def merge_intervals(min_lcp: int) -> None:
        while len(stack) > 1 and stack[-1][1] >= max(min_lcp, stack[-2][1]):
            right, left = stack.pop(), stack.pop()
            earlier, later = sorted((left[2:], right[2:]))
            stack.append((*left[:2], *earlier))
            if right[1]:
                matches.append((None, right[1], *later))

    for entry in zip(
        *(column.to_numpy().tolist() for column in block.columns), strict=True
    ):
        merge_intervals(entry[1])
        stack.append(entry)
    if is_last:
        merge_intervals(0)
    return pa.table(
        [list(column) for column in zip(*matches, *stack, strict=True)], block.schema
    )
