"""Near-duplicate detection using MinHash LSH buckets and star-graph candidate edges verified on full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates cost as much as one document.
2. Instead of all pairs, each bucket generates a star: an edge from its minimum node id to every other node. Each node
   is compared with the two centres it shares the most buckets with. This connects most groups at linear cost.
3. A star misses similar pairs in which neither node is similar to the centre. Buckets that still span multiple
   components are therefore resolved exactly by ``mixed_buckets``.

The result is the connected components of all similar pairs that share a bucket, regardless of bucket size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import flat_lists
from riskloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    join_document_column,
    document_key,
    phase,
)
from riskloom.llm.dedup.components import connected_components, relabel
from riskloom.llm.dedup.minhash import MinHash
from riskloom.llm.dedup.mixed_buckets import is_similar, find_cross_component_edges
from riskloom.sources.workspace import materialize

_MAX_INITIAL_CENTRES = 2


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), min_percent: int = 80
) -> DataFrame:
    """Return ``DOCUMENT_KEY_COLUMNS``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and only that document is marked ``kept``.
    Documents with no words, text or id are never linked and always kept. Identical rows get the same result.
    """
    with phase(docs.sparkSession) as persist:
        with_sketch = docs.select(
            *document_key(), minhash.sketch(F.col("text")).alias("sketch")
        )
        sketches = materialize(with_sketch.select(*DOCUMENT_KEY_COLUMNS, "sketch.*"))
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        nodes = sketches.filter(is_eligible).groupBy("set_id")
        nodes = materialize(
            nodes.agg(
                F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
            )
        )

        members = materialize(_find_candidate_buckets(nodes))
        texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
        texts = texts.join(_assign_star_centres(members), "node")
        shingle_sets = materialize(
            texts.withColumn("shingles", minhash.shingles(F.col("text"))).drop("text")
        )

        star_components = connected_components(
            _verify_candidate_edges(shingle_sets, min_percent)
        )
        labelled = relabel(
            members.selectExpr("bucket", "node", "node AS label"),
            "label",
            star_components,
        )
        cross_edges = find_cross_component_edges(
            labelled, shingle_sets.select("node", "shingles"), min_percent
        )
        merged_components = connected_components(cross_edges)

        labels = nodes.selectExpr("set_id", "node AS component_id")
        labels = relabel(
            relabel(labels, "component_id", star_components),
            "component_id",
            merged_components,
        )
        ineligible = sketches.filter(~is_eligible).withColumn(
            "component_id", F.col("doc_id")
        )
        groups = (
            sketches.filter(is_eligible).join(labels, "set_id").unionByName(ineligible)
        )
        return persist(
            groups.selectExpr(
                *DOCUMENT_KEY_COLUMNS,
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), min_percent: int = 80
) -> DataFrame:
    """Return one row, with all columns, for each document that ``find_near_duplicate_groups`` marks as ``kept``."""
    groups = find_near_duplicate_groups(docs, minhash, min_percent)
    joined, temp_name = join_document_column(
        docs, groups.filter("NOT kept").distinct(), "component_id"
    )
    document_window = Window.partitionBy(*document_key()).orderBy(F.lit(0))
    numbered = joined.filter(F.col(temp_name).isNull()).withColumn(
        temp_name, F.row_number().over(document_window)
    )
    return numbered.filter(F.col(temp_name) == 1).drop(temp_name)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``centre`` and ``node`` for multi-node buckets, deduplicating buckets by their member set."""
    node_bands = nodes.select("node", F.explode("buckets").alias("band"))
    centres = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("centre"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        node_bands.join(centres.drop("size").hint("rebalance"), "band")
    )
    bucket_ids = members.groupBy("band").agg(
        F.bit_xor(F.xxhash64("node")).alias("bucket")
    )
    return (
        members.join(bucket_ids.hint("rebalance"), "band")
        .select("bucket", "centre", "node")
        .distinct()
    )


def _assign_star_centres(members: DataFrame) -> DataFrame:
    """Return each node with its initial candidate ``centres`` and whether it is a bucket centre (``is_centre``)."""
    edges = members.groupBy("node", "centre").count()
    ranked_centres_sql = "array_sort(collect_list(struct(-count AS order, centre)) FILTER (WHERE node != centre)).centre"
    return edges.groupBy("node").agg(
        F.slice(F.expr(ranked_centres_sql), 1, _MAX_INITIAL_CENTRES).alias("centres"),
        F.expr("any(node = centre) AS is_centre"),
    )


def _verify_candidate_edges(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = [
            np.split(values, offsets[1:-1])
            for values, offsets in map(flat_lists, (left, right))
        ]
        sizes = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in zip(*sides, strict=True)
        ]
        return pa.array(is_similar(*np.array(sizes).T, min_percent))

    centres = shingle_sets.filter("is_centre").selectExpr(
        "node AS centre", "shingles AS centre_shingles"
    )
    pairs = shingle_sets.select(
        "node", "shingles", F.explode("centres").alias("centre")
    ).join(centres, "centre")
    return pairs.filter(is_similar_udf("centre_shingles", "shingles")).select(
        "node", "centre"
    )
