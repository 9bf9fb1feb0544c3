"""Vectorised 64-bit hashing of words and word n-grams across batches of texts."""

from __future__ import annotations

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
# Polynomial hashes modulo 2^64 collide on certain long, regular strings, so longer spans fall back to xxHash.
_MAX_POLYNOMIAL_HASH_LENGTH = 64


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans of bytes or code points. Equal spans get equal hashes regardless of position."""
    powers = np.cumprod(np.full(len(units), _GOLDEN, np.uint64))
    prefix_sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(powers * units + powers, out=prefix_sums[1:])
    # Shift each span to the end of the array, so a single modular inverse shifts them all back to the start.
    inverse_power = np.uint64(pow(_GOLDEN, -len(units), 1 << 64))
    hashes = mix_bits(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(units) - 1 - starts]
        * inverse_power
    )
    for i in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_HASH_LENGTH):
        hashes[i] = xxhash.xxh3_64_intdigest(units[starts[i] : ends[i]].tobytes())
    return hashes


def hash_windows(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Compute an order-sensitive hash of every full sliding window of ``width`` hashes spaced ``step`` apart."""
    n_windows = max(len(hashes) - (width - 1) * step, 0)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(0, width * step, step):
        combined *= np.uint64(_MIX_1)
        combined += hashes[offset : offset + n_windows]
    return combined


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space and U+0009 to U+000D."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data | (
        ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(0x20)
    )
