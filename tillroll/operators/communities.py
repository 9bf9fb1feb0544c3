"""Community detection on a weighted graph using the Louvain method (Blondel et al., 2008).

Each node starts in its own community and moves to the one with the highest modularity gain, until convergence.
The communities are then aggregated into the nodes of a smaller graph, and the process repeats until no node moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import IterationMaterializer, materialize


def find_communities(
    edges: DataFrame, resolution: float, max_passes: int = 500
) -> DataFrame:
    """Return each ``node`` with its ``community`` (a node id) and the intra-community ``share`` of its edge weight.

    ``edges`` has ``node``, ``neighbour`` and a positive ``weight``, with one row per direction, and is scanned on
    every pass. Nodes are grouped when their edge weight exceeds ``resolution`` times the weight expected by chance.
    Raises RuntimeError if a level does not converge within ``max_passes``.
    """
    nodes = materialize(edges.groupBy("node").agg(F.sum("weight").alias("strength")))
    penalty = resolution / (nodes.agg(F.sum("strength")).first()[0] or 1)
    assignments = nodes.selectExpr("node", "node AS community")
    level_edges = edges
    while (
        level_assignments := _run_local_moves(nodes, level_edges, penalty, max_passes)
    ) is not None:
        mapping = level_assignments.selectExpr(
            "node AS community", "community AS merged"
        )
        assignments = materialize(
            assignments.join(mapping, "community").selectExpr(
                "node", "merged AS community"
            )
        )
        nodes = materialize(
            level_assignments.groupBy(F.expr("community AS node")).agg(
                F.sum("strength").alias("strength")
            )
        )
        cross_edges = _with_communities(level_edges, level_assignments).where(
            "community != other"
        )
        cross_edges = cross_edges.groupBy("community", "other").agg(F.sum("weight"))
        level_edges = materialize(cross_edges.toDF("node", "neighbour", "weight"))
    share = F.expr("sum(if(community = other, weight, 0)) / sum(weight) AS share")
    return _with_communities(edges, assignments).groupBy("node", "community").agg(share)


def _with_communities(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join edges to the assignments on ``node`` and add the neighbour's community as ``other``."""
    return edges.join(
        assignments.selectExpr("node AS neighbour", "community AS other"), "neighbour"
    ).join(assignments, "node")


def _run_local_moves(
    nodes: DataFrame, edges: DataFrame, penalty: float, max_passes: int
) -> DataFrame | None:
    """Return the nodes with their ``community`` after the local moving phase, or None if no move has a gain."""
    materializer = IterationMaterializer(nodes.sparkSession)
    assignments = nodes.withColumn("community", F.col("node"))
    best_quality = None
    for iteration in range(max_passes):
        proposals, metrics = materializer.store_and_measure(
            _propose_moves(assignments, edges, penalty),
            n_restless="count(urge)",
            quality="sum(stay)",
        )
        if not metrics["n_restless"]:
            return assignments if iteration else None
        # Optimistic passes nearly always improve modularity. If one fails to, conflict-free moves guarantee a gain.
        is_improving = best_quality is None or metrics["quality"] > best_quality + 1e-6
        best_quality = metrics["quality"] if is_improving else best_quality
        decisions = (
            _select_moves_by_worst_case_gain(proposals, edges)
            if is_improving
            else _select_conflict_free_moves(proposals)
        )
        assignments = materializer.store(
            decisions.selectExpr(
                "node", "strength", "if(moves, target, community) AS community"
            )
        )
    raise RuntimeError(f"The communities did not settle in {max_passes} passes.")


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, penalty: float
) -> DataFrame:
    """Return each node's current modularity score (``stay``), best ``target`` community and move priority (``urge``).

    The priority is the gain plus a tie-breaker that makes it unique per node, or null if no move has a gain.
    """
    volumes = assignments.groupBy(F.expr("community AS other")).agg(
        F.sum("strength").alias("volume")
    )
    labelled_edges = edges.join(
        assignments.selectExpr("node AS neighbour", "community AS other"), "neighbour"
    )
    score_expr = f"round(weight - {penalty!r}D * strength * (volume - if(other = community, strength, 0)), 8) AS worth"
    priority_expr = "struct(round(best.worth - stay, 8) AS gain, xxhash64(node) AS lot)"
    return (
        labelled_edges.select("node", "other", "weight")
        .union(assignments.selectExpr("node", "community", "0D"))
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
        .join(volumes, "other")
        .join(assignments, "node")
        .selectExpr("node", "strength", "community", "other", score_expr)
        .groupBy("node", "strength", "community")
        .agg(
            F.expr("max(struct(worth, other)) AS best"),
            F.expr("max(if(other = community, worth, NULL)) AS stay"),
        )
        .selectExpr(
            "*",
            "best.other AS target",
            f"if(best.worth > stay + 1e-7, {priority_expr}, NULL) AS urge",
        )
        .drop("best")
    )


def _select_moves_by_worst_case_gain(
    proposals: DataFrame, edges: DataFrame
) -> DataFrame:
    """Flag ``moves`` that still gain if higher-priority neighbours leave the target or join the source community."""
    candidates = proposals.where("urge IS NOT NULL")
    neighbour_moves = candidates.selectExpr(
        "node AS neighbour",
        "community AS leaves",
        "target AS joins",
        "urge AS their_urge",
    )
    worst_case_loss = (
        edges.join(candidates, "node")
        .join(neighbour_moves, "neighbour")
        .where("their_urge > urge")
        .groupBy("node")
        .agg(
            F.expr(
                "sum(weight * (int(leaves = target) + int(joins = community))) AS at_risk"
            )
        )
    )
    return proposals.join(worst_case_loss, "node", "left").withColumn(
        "moves", F.expr("urge.gain > nvl(at_risk, 0)")
    )


def _select_conflict_free_moves(proposals: DataFrame) -> DataFrame:
    """Flag ``moves`` with the highest priority among all proposals affecting their source or target community."""
    affected = proposals.where("urge IS NOT NULL").selectExpr(
        "explode(array(community, target)) AS touched", "urge"
    )
    max_priorities = affected.groupBy("touched").agg(F.max("urge").alias("urge"))
    decisions = max_priorities.groupBy("urge").agg(F.expr("count(*) = 2 AS moves"))
    return proposals.join(decisions, "urge", "left")
