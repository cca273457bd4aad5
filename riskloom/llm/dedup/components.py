"""Connected components of an edge table, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. Every step is an aggregation or a join, so no task collects a node's adjacency
    list, and the number of edges never grows.
    """
    directed = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    current_edges = materialize(directed.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component roots."""
    roots = components.toDF(column, "root")
    return (
        df.join(roots, column, "left")
        .withColumn(column, F.coalesce("root", column))
        .drop("root")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour, rebalanced so a join can split partitions skewed by high-degree nodes."""
    return edges.groupBy("node").agg(F.min("root").alias("lowest")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    nodes = edges.selectExpr(
        "inline(array(struct(node, true AS has_root), struct(root AS node, false AS has_root)))"
    )
    return (
        nodes.groupBy("node")
        .agg(F.expr("any(has_root) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
