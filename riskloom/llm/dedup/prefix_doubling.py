"""Suffix array and longest-common-prefix (LCP) array construction for symbol sequences by distributed prefix doubling.

A suffix's rank is the number of suffixes that sort strictly before it, so the rank is its slot in the suffix array and
equal suffixes share a rank. The rank of a fully sorted suffix therefore never changes (Larsson and Sadakane, 2007),
and a sequence is excluded from further iterations once the compared prefix covers its full length.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.corpus import DOCUMENT_KEY_COLUMNS
from riskloom.operators.ordering import BUCKET, with_running_totals
from riskloom.sources.workspace import materialize

POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "pos"]


@dataclass(frozen=True)
class SuffixArray:
    """``levels[width]`` ranks suffixes by their first ``width`` symbols, for sequences longer than ``width / 2``."""

    levels: dict[int, DataFrame]
    n_slots: int

    def suffixes(self) -> DataFrame:
        """Return ``POSITION_COLUMNS``, the final ``rank`` and the length in symbols (``remaining``) of every suffix.

        ``shared`` is the width at which the suffix diverged from its predecessor: their common prefix has at least
        that many symbols, and fewer than twice as many.
        """
        max_width = max(self.levels)
        final_ranks = [
            level if width == max_width else level.filter(F.col("length") <= width)
            for width, level in self.levels.items()
        ]
        return reduce(DataFrame.unionByName, final_ranks).select(
            *POSITION_COLUMNS, "rank", "remaining", "shared"
        )

    def lcp_array(self) -> DataFrame:
        """Return each distinct suffix's ``rank``, earliest position and ``lcp`` with the preceding distinct suffix."""
        entries = self.suffixes().groupBy("rank", "remaining", "shared")
        entries = materialize(
            entries.agg(
                F.min(F.struct(*POSITION_COLUMNS)).alias("own"),
                F.count("*").alias("copies"),
            )
        )
        predecessors = entries.selectExpr(
            "rank + copies AS rank", "own AS other", "remaining AS other_remaining"
        )
        pairs = entries.join(predecessors, "rank", "left").selectExpr(
            "rank",
            "own",
            "other",
            "shared",
            "shared AS lcp",
            "least(remaining, other_remaining) AS room",
        )
        pairs = materialize(pairs)

        # Resolve the lower bits of each LCP from most to least significant by comparing ranks at smaller widths.
        is_resolved = (F.col("shared") <= 1) | (F.col("shared") == F.col("room"))
        max_width = pairs.filter(~is_resolved).agg(F.max("shared")).first()[0] or 0
        active_pairs = pairs.limit(0)
        for width in sorted(
            (width for width in self.levels if width < max_width), reverse=True
        ):
            new_pairs = pairs.filter(~is_resolved & (F.col("shared") == 2 * width))
            active_pairs = materialize(
                self._extend(active_pairs.unionByName(new_pairs), width)
            )
        return (
            pairs.filter(is_resolved)
            .unionByName(active_pairs)
            .select("rank", "lcp", "own.*")
        )

    def _extend(self, pairs: DataFrame, width: int) -> DataFrame:
        """Add ``width`` to the ``lcp`` of each pair whose next ``width`` symbols match."""
        with_ranks = pairs
        for side in ("own", "other"):
            lookup_key = {
                name: F.col(f"{side}.{name}") for name in DOCUMENT_KEY_COLUMNS
            } | {"pos": F.col(f"{side}.pos") + F.col("lcp")}
            ranks = self.levels[width].select(
                *POSITION_COLUMNS, F.col("rank").alias(f"{side}_ahead")
            )
            with_ranks = with_ranks.withColumns(lookup_key).join(
                ranks, POSITION_COLUMNS, "left"
            )
        is_match = (F.col("lcp") + width <= F.col("room")) & (
            F.col("own_ahead") == F.col("other_ahead")
        )
        return with_ranks.withColumn(
            "lcp", F.col("lcp") + F.when(is_match, width).otherwise(0)
        ).select(*pairs.columns)


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from a materialized DataFrame of ``POSITION_COLUMNS`` and ``symbol``.

    ``symbol`` is a uniformly distributed binary id. A symbol that occurs only once cannot be part of a repeat, so it
    is dropped and, like any gap in ``pos``, ends a sequence.
    """
    width = 1
    levels = {width: materialize(_add_lookahead_rank(_rank_symbols(symbols), width))}
    n_slots = levels[width].count()
    while not levels[width].filter("ahead IS NOT NULL").isEmpty():
        next_level = _double_prefix_ranks(levels[width], width, math.isqrt(n_slots))
        width *= 2
        levels[width] = materialize(_add_lookahead_rank(next_level, width))
    return SuffixArray(levels, n_slots)


def _rank_symbols(symbols: DataFrame) -> DataFrame:
    """Rank the suffixes by their first symbol. ``tied`` counts the suffixes that have the same rank."""
    counts = (
        symbols.groupBy("symbol").agg(F.count("*").alias("tied")).filter("tied > 1")
    )
    counts = materialize(counts.withColumn(BUCKET, F.substring(F.hex("symbol"), 1, 3)))
    ranks = with_running_totals(counts, [], "symbol", ["tied"]).selectExpr(
        "symbol", "running_tied - tied AS rank", "tied"
    )
    suffixes = symbols.join(ranks, "symbol").drop("symbol")

    sequence_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "sequence")
    return suffixes.withColumn(
        "sequence", F.col("pos") - _over_document_window(F.row_number())
    ).select(
        *suffixes.columns,
        F.lit(0).alias("shared"),
        (F.max("pos").over(sequence_window) - F.col("pos") + 1).alias("remaining"),
        F.count("*").over(sequence_window).alias("length"),
    )


def _add_lookahead_rank(suffixes: DataFrame, width: int) -> DataFrame:
    """Add ``ahead``, the rank of the suffix ``width`` positions later, for tied suffixes longer than ``width``."""
    is_unresolved = (F.col("tied") > 1) & (F.col("remaining") > width)
    return suffixes.withColumn(
        "ahead", F.when(is_unresolved, _over_document_window(F.lead("rank", width)))
    )


def _double_prefix_ranks(level: DataFrame, width: int, bucket_slots: int) -> DataFrame:
    """Re-rank each group of tied suffixes by ``ahead``. Suffixes that end within ``width`` symbols sort first.

    Only distinct rank pairs are sorted, and the sort is bucketed, to avoid task skew from a heavily duplicated run
    or a very frequent symbol.
    """
    unresolved = level.filter("ahead IS NOT NULL")
    pairs = unresolved.groupBy("rank", "ahead").agg(F.count("*").alias("n"))
    pairs = with_running_totals(
        pairs.withColumn(BUCKET, F.expr(f"ahead DIV {bucket_slots}")),
        ["rank"],
        "ahead",
        ["n"],
    )
    pairs = pairs.selectExpr(
        "rank", "ahead", "n", "total_n - running_n + n AS from_end"
    )
    rank_offset = F.col("tied") - F.col("from_end")
    reranked = unresolved.join(pairs, ["rank", "ahead"]).withColumns(
        {
            "rank": F.col("rank") + rank_offset,
            "tied": F.col("n"),
            "shared": F.when(rank_offset > 0, width).otherwise(F.col("shared")),
        }
    )
    resolved = level.filter(F.col("ahead").isNull() & (F.col("length") > width))
    return resolved.unionByName(reranked.select(*level.columns)).drop("ahead")


def _over_document_window(window_function: Column) -> Column:
    return window_function.over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("pos")
    )
