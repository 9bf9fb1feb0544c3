"""Compute sort keys for vectors along randomly rotated and shifted Hilbert curves."""

from __future__ import annotations

import numpy as np

AXES, BITS = 8, 16


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Return the Hilbert index of each grid cell (a row of coordinates), as bytes that sort in curve order.

    See Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = np.array(cells.T, np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            # If this bit is set, invert the low bits of the first axis; otherwise swap the low bits of the two axes.
            invert_mask = ((axis >> level) & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    carry = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        carry ^= ((axes[-1] >> level) & 1) * np.uint16((1 << level) - 1)
    axes ^= carry
    interleaved = np.concatenate(
        [((axes >> level) & 1).astype(np.uint8) for level in range(bits - 1, -1, -1)]
    )
    return np.packbits(interleaved, axis=0).T


def curve_keys(
    vectors: np.ndarray, centre: np.ndarray, scale: float, curve_id: int, seed: int
) -> np.ndarray:
    """Return the Hilbert keys of vectors on one curve. Each curve has its own random projection and grid shift."""
    rng = np.random.default_rng([seed, curve_id])
    n_dims = vectors.shape[1]
    projection = np.linalg.qr(rng.normal(size=(n_dims, min(AXES, n_dims))))[0]
    shift = rng.uniform(-0.4, 0.4, projection.shape[1])
    # The arctangent maps outliers into the grid while preserving the order along each axis.
    unit_coords = (
        0.5
        + np.arctan((vectors - np.resize(centre, n_dims)) @ projection / scale + shift)
        / np.pi
    )
    return hilbert_keys(
        np.minimum(np.nan_to_num(unit_coords) * (1 << BITS), (1 << BITS) - 1)
    )
