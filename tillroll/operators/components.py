"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with
the logarithm of a component's size, not with its diameter, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import IterationMaterializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the minimum reachable node id.

    ``edges`` has the columns ``node`` and ``neighbour`` and is treated as undirected.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS parent"
    )
    materializer = IterationMaterializer(edges.sparkSession)
    parent_edges = materializer.store(oriented_edges.where("node != parent").distinct())
    # A checkpoint would retain the plan's size estimate, which the self-joins would square on every iteration.
    while not _is_forest_of_stars(parent_edges):
        parent_edges = materializer.store(_small_star(_large_star(parent_edges)))
    return parent_edges.union(parent_edges.select("parent", "parent").distinct()).toDF(
        "node", "component"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    min_parents = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("parent").alias("lowest")
    )
    joined = edges.withColumnRenamed("parent", "via").join(min_parents, "via", "left")
    return joined.selectExpr("node", "coalesce(lowest, via) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = edges.join(min_parents, "node")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(has_parent) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
