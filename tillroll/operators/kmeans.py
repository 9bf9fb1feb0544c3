"""k-means with multiple random initializations that share each pass over the data.

A single run often converges to a poor local optimum, and MLlib does one run per fit with results that depend
on partitioning. Here all randomness comes from hashing the point id, so results are deterministic. Only centres
are collected to the driver: ``starts * k`` vectors per pass.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = list[list[float]]

# Only the best run continues after this many passes.
_SHARED_PASSES = 6

_SQUARED_DISTANCES = """transform(centres, centre ->
    aggregate(zip_with(features, centre, (x, y) -> (x - y) * (x - y)), 0D, (total, term) -> total + term))"""


@dataclass(frozen=True)
class _KMeansRun:
    centres: Centres
    n_empty: int = 0
    cost: float = float("inf")
    settled: bool = False

    def badness(self) -> tuple[int, float]:
        """Return a sort key that ranks runs by fewest empty clusters, then lowest cost."""
        # Round the cost, since runs that converge to the same clusters differ by floating-point error.
        return self.n_empty, float(f"{self.cost:.10e}")


def cluster(
    points: DataFrame, id_column: str, k: int, starts: int = 32, max_passes: int = 1000
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its ``distance`` to the cluster centre.

    ``points`` is scanned repeatedly, so it should be checkpointed. It needs a unique id and a ``features`` column of
    equal-length double arrays. Fewer than ``k`` clusters result only if there are fewer than ``k`` distinct points.
    Raises RuntimeError if the clusters do not converge within ``max_passes``.
    """
    runs = [
        _KMeansRun(centres) for centres in _init_centres(points, id_column, k, starts)
    ]
    for iteration in count():
        if iteration == _SHARED_PASSES:
            runs = [min(runs, key=_KMeansRun.badness)]
        if not runs[0].centres or all(run.settled for run in runs):
            break
        if iteration == max_passes:
            raise RuntimeError(f"k-means did not settle in {max_passes} passes.")
        runs = _update_centres(points, runs)
    best_run = min(runs, key=_KMeansRun.badness)
    return _assign_clusters(points, [best_run.centres]).selectExpr(
        *points.columns, "cluster", "sqrt(squared_distance) AS distance"
    )


def _init_centres(
    points: DataFrame, id_column: str, k: int, starts: int
) -> list[Centres]:
    """Initialize centres with k-means++, sampling each with probability proportional to its squared distance."""
    uniform_expr = f"(shiftrightunsigned(xxhash64({id_column}, start, size(centres)), 12) + 0.5D) / {2**52}"
    centres_by_run: list[Centres] = [[] for _ in range(starts)]
    for _ in range(k):
        sampled = (
            _assign_clusters(points, centres_by_run)
            .groupBy("start")
            .agg(
                F.expr(
                    f"min_by(features, try_divide(-ln({uniform_expr}), coalesce(squared_distance, 1)))"
                )
            )
        )
        for run_id, centre in sampled.collect():
            if centre is not None:
                centres_by_run[run_id].append(centre)
    return centres_by_run


def _update_centres(points: DataFrame, starts: list[_KMeansRun]) -> list[_KMeansRun]:
    """Apply one iteration of Lloyd's algorithm to every run. Empty clusters keep their previous centre."""
    mean_exprs = ", ".join(
        f"avg(features[{index}])" for index in range(len(starts[0].centres[0]))
    )
    cluster_stats = (
        _assign_clusters(points, [run.centres for run in starts])
        .groupBy("start", "cluster")
        .agg(
            F.expr(f"array({mean_exprs}) AS mean"),
            F.expr("sum(squared_distance) AS cost"),
        )
    )
    stats_by_run = defaultdict(dict)
    for row in cluster_stats.collect():
        stats_by_run[row.start][row.cluster] = row

    updated = []
    for run_id, run in enumerate(starts):
        rows = stats_by_run[run_id]
        centres = [
            rows[index].mean if index in rows else previous
            for index, previous in enumerate(run.centres)
        ]
        converged = np.allclose(centres, run.centres, rtol=1e-12, atol=1e-12)
        updated.append(
            _KMeansRun(
                centres,
                len(centres) - len(rows),
                sum(row.cost for row in rows.values()),
                converged,
            )
        )
    return updated


def _assign_clusters(points: DataFrame, centres_by_run: list[Centres]) -> DataFrame:
    """Return one row per point and run (``start``), with the nearest ``cluster`` and its ``squared_distance``."""
    return (
        points.select(
            "*",
            F.posexplode(_centres_literal(centres_by_run)).alias("start", "centres"),
        )
        .selectExpr("*", f"{_SQUARED_DISTANCES} AS distances")
        .selectExpr(
            "*",
            "array_min(distances) AS squared_distance",
            "int(array_position(distances, array_min(distances))) - 1 AS cluster",
        )
    )


def _centres_literal(centres_by_run: list[Centres]) -> Column:
    # A JSON string needs a single JVM call, whereas a nested literal needs one call per element.
    return F.from_json(F.lit(json.dumps(centres_by_run)), "array<array<array<double>>>")
