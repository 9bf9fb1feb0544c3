"""Weighted PageRank on an undirected graph.

The scores solve a linear system that is symmetric once each node is scaled by its weighted degree. That allows
the conjugate gradient method, which needs far fewer passes over the edges than power iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import IterationMaterializer, cached

# Convergence metrics, plus the inner products needed for the next conjugate gradient step.
_ITERATION_METRICS = {
    "n_nodes": "count(*)",
    "largest_residual": "max(abs(residual))",
    "residual_residual": "sum(residual * residual / strength)",
    "residual_image": "sum(residual * image / strength)",
    "direction_image": "sum(direction * image / strength)",
    "image_image": "sum(image * image / strength)",
}


def pagerank(
    edges: DataFrame,
    cliques: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 200,
) -> DataFrame:
    """Compute a ``score`` per ``node``. Scores sum to 1, each with a relative error of at most ``tolerance``.

    ``edges`` has ``node``, ``neighbour`` and a positive ``weight``, with one row per direction. ``cliques`` has
    ``clique``, ``weight`` and ``node``, and adds an implicit edge of that weight between all nodes of a clique.
    """
    weights = edges.select("node", "weight")
    if cliques is not None:
        cliques_with_size = cliques.join(cliques.groupBy("clique").count(), "clique")
        weights = weights.union(
            cliques_with_size.selectExpr("node", "weight * (count - 1)")
        )
    # Scores are scaled to a mean of 1, so every node's teleport term is 1 - damping.
    state = weights.groupBy("node").agg(F.sum("weight").alias("strength"))
    state = state.selectExpr(
        "*",
        "0D AS score",
        f"{1 - damping!r}D AS residual",
        f"{1 - damping!r}D AS direction",
    )
    # Repartition and cache the edges once, so each iteration shuffles only a few values per node.
    with cached(
        edges.repartition(edges.sparkSession.sparkContext.defaultParallelism, "node")
    ) as edges:
        materializer = IterationMaterializer(edges.sparkSession)
        for _ in range(max_iterations):
            state, metrics = materializer.store_and_measure(
                _with_matvec_product(state, edges, cliques, damping),
                **_ITERATION_METRICS,
            )
            if not metrics["n_nodes"] or metrics["largest_residual"] <= tolerance * (
                1 - damping
            ):
                return state.selectExpr(
                    "node", f"try_divide(score, {metrics['n_nodes']}) AS score"
                )
            state = _conjugate_gradient_step(state, metrics)
    raise RuntimeError(f"PageRank did not converge in {max_iterations} passes.")


def _with_matvec_product(
    state: DataFrame, edges: DataFrame, cliques: DataFrame | None, damping: float
) -> DataFrame:
    """Add ``image``, the matrix-vector product: each node's direction minus its incoming contributions."""
    contributions = state.selectExpr(
        "node", f"{damping!r}D * direction / strength AS share"
    ).hint("shuffle_hash")
    messages = edges.join(contributions, "node").selectExpr(
        "neighbour AS node", "-weight * share AS image"
    )
    if cliques is not None:
        # Each node receives its clique's total contribution minus its own.
        member_contributions = cliques.join(contributions, "node")
        with_clique_totals = member_contributions.join(
            member_contributions.groupBy("clique").agg(F.sum("share").alias("pool")),
            "clique",
        )
        messages = messages.union(
            with_clique_totals.selectExpr("node", "-weight * (pool - share)")
        )
    state_aggregates = [
        F.expr(f"max({name}) AS {name}") for name in state.columns if name != "node"
    ]
    return (
        state.selectExpr("*", "direction AS image")
        .unionByName(messages, allowMissingColumns=True)
        .groupBy("node")
        .agg(*state_aggregates, F.expr("sum(image) AS image"))
    )


def _conjugate_gradient_step(state: DataFrame, metrics: dict[str, float]) -> DataFrame:
    """Update the score, residual and search direction by one conjugate gradient step."""
    residual_norm_sq = metrics["residual_residual"]
    step_size = residual_norm_sq / metrics["direction_image"]
    next_residual_norm_sq = max(
        residual_norm_sq
        - 2 * step_size * metrics["residual_image"]
        + step_size**2 * metrics["image_image"],
        0.0,
    )
    residual_expr = f"residual - {step_size!r}D * image"
    return state.selectExpr(
        "node",
        "strength",
        f"score + {step_size!r}D * direction AS score",
        f"{residual_expr} AS residual",
        f"{residual_expr} + {next_residual_norm_sq / residual_norm_sq!r}D * direction AS direction",
    )
