"""Executor-side NumPy helpers for ragged arrays, which store many strings or lists in one flat array.

Segment ``i`` of such an array is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, exclusive ends and per-segment offsets of the maximal runs of True within each segment."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[offsets] = True
    prev_mask = np.concatenate([[False], mask])
    current_mask = np.concatenate([mask, [False]])
    starts = np.flatnonzero(current_mask & (is_boundary | ~prev_mask))
    return (
        starts,
        np.flatnonzero(prev_mask & (is_boundary | ~current_mask)),
        np.searchsorted(starts, offsets),
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of a string column. Nulls are treated as empty."""
    strings = texts.fill_null("").to_pylist()
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(list(map(len, strings)))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list column. Null lists are treated as empty."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(
        np.asarray(pc.list_value_length(lists).fill_null(0))
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    values = np.asarray(pc.list_flatten(lists), np.float64)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_column(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment."""
    bytes_per_value = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * bytes_per_value),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    col_name: str = "text",
    slice_bytes: int = 1 << 18,
    max_rows: int = 1024,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``slice_bytes`` of text, to keep intermediate arrays small."""
    for batch in batches:
        row_sizes = np.maximum(
            np.asarray(pc.binary_length(batch[col_name]).fill_null(0)),
            slice_bytes // max_rows,
        )
        slice_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(row_sizes)[:-1] // slice_bytes)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
