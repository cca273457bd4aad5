"""Exact final pass of near-duplicate detection, for buckets that span multiple components after the star pass.

A node outside its bucket's largest component is an outlier (``is_stray``). It can only be linked through shingles that
also occur in another component, and most outliers are pruned for having too few of those, such as documents that quote
a common passage or heavily edited copies. Buckets that still have outliers are partitioned into tiles of bounded size.
Within a tile, each node in turn acts as a star centre and is compared with the nodes it is not yet connected to. A tile
emits only edges that merge two components, so its output has fewer rows than its input.
"""

from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import flat_lists, lengths_to_offsets, concat_ranges
from riskloom.sources.workspace import materialize

BLOCK_NODES = 256
BLOCK_SHINGLES = 1 << 20

Counts = TypeVar("Counts", np.ndarray, Column)


def is_similar(
    overlap: Counts, size: Counts, other_size: Counts, min_percent: int
) -> Counts:
    """Return whether two sets of the given sizes that share ``overlap`` elements meet the Jaccard threshold."""
    return 100 * overlap >= min_percent * (size + other_size - overlap)


def find_cross_component_edges(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return label pairs that connect all components that have a similar pair of nodes in the same bucket.

    ``members`` has ``bucket``, ``node`` and the component ``label``; ``shingle_sets`` has ``node`` and ``shingles``.
    """
    members = materialize(members)
    with_stats = members.join(_mixed(members.withColumn("size", F.lit(0))), "bucket")
    members = materialize(
        with_stats.selectExpr(*members.columns, "label != main.label AS is_stray")
    )
    nodes = members.groupBy("node", "label").agg(
        F.bool_or("is_stray").alias("is_stray")
    )
    nodes = materialize(
        nodes.join(shingle_sets, "node").withColumn(
            "size", F.size("shingles").cast("long")
        )
    )

    def can_meet_threshold(other_size: Column) -> Column:
        return is_similar(
            F.col("contested"),
            F.col("size"),
            F.greatest("contested", other_size),
            min_percent,
        )

    members = materialize(
        members.join(
            _compute_overlap_bounds(nodes).filter(can_meet_threshold(F.lit(0))), "node"
        )
    )
    min_sizes = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    members = materialize(
        members.join(min_sizes.hint("rebalance"), "bucket").filter(
            can_meet_threshold(F.col("smallest"))
        )
    )

    tiles = _assign_tiles(_merge_buckets_by_centre(members)).join(
        nodes.select("node", "shingles"), "node"
    )
    return tiles.groupBy("bucket", "low_block", "high_block").applyInArrow(
        lambda tile: _find_star_edges(tile, min_percent), "label long, other_label long"
    )


def _mixed(members: DataFrame) -> DataFrame:
    """Return the node count ``n``, ``total`` size and largest component's stats (``main``) per multi-label bucket.

    The result is rebalanced because a skew join can only split a hot key when both inputs come directly from shuffles.
    """
    component_stats = members.groupBy("bucket", "label").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("n", "size", "label")).alias("main"),
        F.sum("n").alias("n"),
        F.sum("size").alias("total"),
    )
    return bucket_stats.filter("n > main.n").hint("rebalance")


def _compute_overlap_bounds(nodes: DataFrame) -> DataFrame:
    """Return each node's ``size`` and an upper bound (``contested``) on its shingle overlap with other components."""
    node_shingles = nodes.select(
        "node", "label", "is_stray", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg((F.min("label") != F.max("label")).alias("spans"))
        .filter("spans")
    )
    counts = (
        node_shingles.filter("is_stray")
        .join(shared_shingles.hint("rebalance"), "shingle", "left_semi")
        .groupBy("node")
        .count()
    )
    with_counts = nodes.select("node", "size", "is_stray").join(counts, "node", "left")
    return with_counts.selectExpr(
        "node",
        "size",
        "if(is_stray, least(coalesce(count, 0), size), size) AS contested",
    )


def _merge_buckets_by_centre(members: DataFrame) -> DataFrame:
    """Merge mixed buckets with the same minimum node id. They are LSH bands of the same star and mostly overlap."""
    centres = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.expr("min(label) != max(label) AS spans")
    )
    merged = members.join(centres.filter("spans").hint("rebalance"), "bucket")
    return materialize(
        merged.selectExpr(
            "centre AS bucket", "node", "label", "size", "contested"
        ).distinct()
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate each node to the tiles (block pairs) containing its block.

    The bucket's largest component gets dedicated blocks, which are never paired with each other. The cost of a very
    large near-duplicate group with a few outliers is therefore linear in its size.
    """
    layout = _mixed(members).select(
        "bucket",
        F.col("main.label").alias("main_label"),
        _block_count(F.col("main.n"), F.col("main.size")).alias("main_blocks"),
        _block_count(F.expr("n - main.n"), F.expr("total - main.size")).alias(
            "stray_blocks"
        ),
    )
    assignments = members.join(layout, "bucket").selectExpr(
        "bucket",
        "node",
        "label",
        "contested",
        "if(label = main_label, stray_blocks + pmod(hash(node), main_blocks), pmod(hash(node), stray_blocks)) AS block",
        "explode(sequence(0, stray_blocks + if(label = main_label, 0, main_blocks) - 1)) AS other",
    )
    tile_key = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return assignments.withColumns(tile_key).drop("block", "other")


def _block_count(n_nodes: Column, n_shingles: Column) -> Column:
    return F.ceil(F.greatest(n_nodes / BLOCK_NODES, n_shingles / BLOCK_SHINGLES))


def _find_star_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare each node in a tile with the later nodes of other components and return the label pairs to merge."""
    hashes, offsets = flat_lists(tile["shingles"])
    vocabulary, shingle_ids = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    overlap_bounds = tile["contested"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    source_labels, target_labels = [], []
    for centre in range(len(labels) - 1):
        can_match = is_similar(
            np.minimum(overlap_bounds, overlap_bounds[centre]),
            sizes,
            sizes[centre],
            min_percent,
        )
        candidates = centre + np.flatnonzero(
            (can_match & (labels != labels[centre]))[centre:]
        )
        if not len(candidates):
            continue
        in_centre = np.zeros(len(vocabulary), bool)
        in_centre[shingle_ids[offsets[centre] : offsets[centre + 1]]] = True
        hits = in_centre[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matched_labels = np.unique(
            labels[
                candidates[
                    is_similar(overlaps, sizes[candidates], sizes[centre], min_percent)
                ]
            ]
        )
        source_labels += [labels[centre]] * len(matched_labels)
        target_labels += matched_labels.tolist()
        labels[np.isin(labels, matched_labels)] = labels[centre]
    return pa.table(
        {
            "label": pa.array(source_labels, pa.int64()),
            "other_label": pa.array(target_labels, pa.int64()),
        }
    )
