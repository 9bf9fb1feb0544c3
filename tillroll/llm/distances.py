"""Euclidean distances between the queries and vectors of one task, either exact or bounded from quantized vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import to_binary_array, run_start_mask, utf8_bytes

# Tolerance for float64 rounding error, relative to the magnitude of the operands.
_ROUNDING_TOLERANCE = 1e-12


class CandidatePairs(NamedTuple):
    """Pairs of a query (``row``) and a vector (``column``), with distance bounds ``least`` and ``most``."""

    row: np.ndarray
    column: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def take(self, indices: np.ndarray) -> CandidatePairs:
        return CandidatePairs(*(field[indices] for field in self))


def _quantized_dtype(n_dims: int) -> np.dtype:
    return np.dtype(
        [("step", np.float64), ("error", np.float32), ("levels", np.int8, (n_dims,))]
    )


def encode(vectors: np.ndarray) -> pa.Array:
    """Quantize each vector to one byte per component and store its quantization error."""
    codes = np.empty(len(vectors), _quantized_dtype(vectors.shape[1]))
    codes["step"] = np.maximum(
        np.abs(vectors).max(axis=1) / 127, np.finfo(np.float64).tiny
    )
    scaled = vectors / codes["step"][:, None]
    codes["levels"] = np.rint(scaled)
    codes["error"] = np.linalg.norm(scaled - codes["levels"], axis=1) * 1.0001 + 1e-6
    return to_binary_array(codes, np.arange(len(codes) + 1))


def dequantize(
    column: pa.Array | pa.ChunkedArray, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reconstructed vectors and an upper bound on the distance from each to its original."""
    codes = np.frombuffer(utf8_bytes(column)[0], _quantized_dtype(n_dims))
    return codes["levels"] * codes["step"][:, None], codes["error"] * codes["step"]


def find_candidate_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    errors: np.ndarray | float,
    allowed: np.ndarray,
    k: int,
) -> CandidatePairs:
    """Return all ``allowed`` pairs that could be among a query's ``k`` nearest, given each vector's error bound."""
    shifted_queries = queries - vectors[0]
    shifted_vectors = vectors - vectors[0]
    sq_norm_sums = (shifted_queries**2).sum(axis=1)[:, None] + (
        shifted_vectors**2
    ).sum(axis=1)
    sq_dists = np.where(
        allowed, sq_norm_sums - 2 * shifted_queries @ shifted_vectors.T, np.inf
    )
    tolerance = _ROUNDING_TOLERANCE * sq_norm_sums
    lower = np.sqrt(np.maximum(sq_dists - tolerance, 0)) - errors
    upper = np.sqrt(sq_dists + tolerance) + errors
    kth = min(k, len(vectors)) - 1
    row, column = np.nonzero(
        allowed & (lower <= np.partition(upper, kth, axis=1)[:, kth, None])
    )
    return CandidatePairs(row, column, lower[row, column], upper[row, column])


def find_nearest_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    tie_breaker: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> CandidatePairs:
    """Return each query's ``k`` nearest ``allowed`` vectors, with both bounds set to the exact distance."""
    row, column, *_ = find_candidate_pairs(queries, vectors, 0.0, allowed, k)
    # Sum the dimensions in a fixed order so a pair's distance is bit-identical wherever it is computed.
    sq_dists = np.zeros(len(row))
    for query_coords, vector_coords in zip(queries.T, vectors.T, strict=True):
        sq_dists += (query_coords[row] - vector_coords[column]) ** 2
    dists = np.sqrt(sq_dists)
    order = np.lexsort((tie_breaker[column], dists, row))
    positions = np.arange(len(order))
    return CandidatePairs(row, column, dists, dists).take(
        order[
            positions - np.maximum.accumulate(positions * run_start_mask(row[order]))
            < k
        ]
    )
