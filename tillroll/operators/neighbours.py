"""Approximate nearest neighbour search over sparse vectors by cosine similarity, using an inverted file (IVF) index.

About sqrt(n) of the vectors serve as pivots. Each vector is indexed in the cell of its nearest pivot and probes
only the closest cells, so the search can miss neighbours, but the reported similarities are exact.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_k_per_group
from tillroll.workspace import checkpoint, checkpoint_and_measure

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pivots are feature-hashed to a fixed length, which caps their broadcast size at 16 MB.
MAX_PIVOTS = 1024
HASH_DIMENSIONS = 4096

# Large cells are split into tiles of about this many candidates (residents) by this many queries (visitors).
TILE_SIDE = 512

# Similarities equal to this many decimal places are ties, broken by the lower id.
_DECIMAL_PLACES = 12


def nearest_neighbours(
    entries: DataFrame, k: int, probe_factor: float = 3.0
) -> DataFrame:
    """Return up to ``k`` other ids as ``neighbour`` per ``id``, with a positive ``similarity`` and 1-based ``rank``.

    ``entries`` has one row per string ``id`` and bigint ``feature``, with a positive ``value``. Each vector probes
    ``probe_factor * sqrt(c)`` of the ``c`` cells.
    """
    vectors, metrics = checkpoint_and_measure(
        entries.groupBy("id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(feature, double(value) AS value))) AS entries"
            )
        )
        .selectExpr("id", "entries.feature AS features", "entries.value AS values"),
        n_vectors="count(*)",
    )
    n_cells = min(math.isqrt(metrics["n_vectors"]) + 1, MAX_PIVOTS)
    assigned = checkpoint(
        _assign_cells(vectors, n_cells, math.ceil(probe_factor * math.sqrt(n_cells)))
    )
    matches = (
        _replicate_to_tiles(assigned)
        .groupBy("cell", "resident_tile", "visitor_tile")
        .applyInPandas(
            lambda tile: _search_tile(tile, k),
            "id string, neighbour string, similarity double",
        )
    )
    return top_k_per_group(
        matches,
        ["id"],
        [F.round("similarity", _DECIMAL_PLACES).desc(), "neighbour"],
        k,
        "rank",
    )


def _assign_cells(vectors: DataFrame, n_cells: int, n_probes: int) -> DataFrame:
    """Add a ``cells`` column listing the cells each vector probes, starting with its own."""
    # Vectors with the most features are the least noisy, so they make the best pivots.
    pivot_vectors = vectors.orderBy(F.size("features").desc(), "id").limit(n_cells)
    pivots = vectors.sparkSession.sparkContext.broadcast(
        _hash_features(pivot_vectors.toArrow().to_pandas())
    )

    def add_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nearest = np.argsort(
                -_hash_features(batch) @ pivots.value.T, axis=1, kind="stable"
            )
            yield batch.assign(cells=list(nearest[:, :n_probes].astype(np.int32)))

    return vectors.mapInPandas(
        add_cells,
        "id string, features array<bigint>, values array<double>, cells array<int>",
    )


def _replicate_to_tiles(vectors: DataFrame) -> DataFrame:
    """Replicate vectors so that each query-candidate pair within a cell appears in exactly one tile."""
    candidates = vectors.selectExpr(
        "id", "features", "values", "cells[0] AS cell", "true AS resident"
    )
    queries = vectors.selectExpr(
        "id", "features", "values", "explode(cells) AS cell", "false AS resident"
    )
    cell_vectors = candidates.unionByName(queries)
    tile_counts = cell_vectors.groupBy("cell").agg(
        F.expr(f"ceil(count_if(resident) / {TILE_SIDE}) AS resident_tiles"),
        F.expr(f"ceil(count_if(NOT resident) / {TILE_SIDE}) AS visitor_tiles"),
    )
    tile_expr = "explode(if({own}, array(pmod(xxhash64(id), {tiles})), sequence(0, {tiles} - 1)))"
    # Safe to broadcast: tile_counts has one row per cell, so at most MAX_PIVOTS rows.
    return (
        cell_vectors.join(F.broadcast(tile_counts.where("resident_tiles > 0")), "cell")
        .withColumn(
            "resident_tile",
            F.expr(tile_expr.format(own="resident", tiles="resident_tiles")),
        )
        .withColumn(
            "visitor_tile",
            F.expr(tile_expr.format(own="NOT resident", tiles="visitor_tiles")),
        )
    )


def _search_tile(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return the ``k`` most similar candidates for each query vector in the tile."""
    candidates = tile[tile["resident"]].sort_values("id")
    queries = tile[~tile["resident"]]
    candidate_ids = candidates["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    features = np.unique(
        np.concatenate([np.empty(0, np.int64), *candidates["features"]])
    )
    similarities = (
        _to_normalized_matrix(queries, features)
        @ _to_normalized_matrix(candidates, features).T
    )
    similarities[query_ids[:, None] == candidate_ids] = 0
    top_k_idx = np.argsort(-similarities.round(_DECIMAL_PLACES), axis=1, kind="stable")[
        :, :k
    ]
    matches = pd.DataFrame(
        {
            "id": np.repeat(query_ids, top_k_idx.shape[1]),
            "neighbour": candidate_ids[top_k_idx].ravel(),
            "similarity": np.minimum(
                np.take_along_axis(similarities, top_k_idx, axis=1).ravel(), 1.0
            ),
        }
    )
    return matches[matches["similarity"] > 0]


def _to_normalized_matrix(vectors: pd.DataFrame, columns: np.ndarray) -> np.ndarray:
    """Return the L2-normalized vectors as a dense matrix over the features in ``columns``."""
    matrix = np.zeros((len(vectors), len(columns)))
    column_index = pd.Index(columns)
    for row, features, values in zip(
        matrix, vectors["features"], vectors["values"], strict=True
    ):
        indices = column_index.get_indexer(features)
        row[indices[indices >= 0]] = values[indices >= 0] / np.linalg.norm(values)
    return matrix


def _hash_features(vectors: pd.DataFrame) -> np.ndarray:
    """Hash each vector's features into ``HASH_DIMENSIONS`` buckets and L2-normalize the result."""
    matrix = np.zeros((len(vectors), HASH_DIMENSIONS), np.float32)
    for row, features, values in zip(
        matrix, vectors["features"], vectors["values"], strict=True
    ):
        buckets = (pd.util.hash_array(features) % HASH_DIMENSIONS).astype(np.int64)
        row[:] = np.bincount(buckets, values, HASH_DIMENSIONS)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
