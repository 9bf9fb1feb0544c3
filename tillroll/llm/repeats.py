"""Exact substring deduplication across documents, using a suffix array sorted in buckets.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of its shorter
substrings, so equal windows have equal anchors, and adjacent windows usually do too. A *piece* is a run of windows
with the same anchor, which encodes about a dozen suffixes in little more than the bytes of one.

1. Count anchors across the corpus. A suffix whose anchor occurs once is unique and need not be sorted.
2. Shuffle the remaining pieces into buckets by anchor. Pieces with a hot anchor are split into single windows and
   partitioned by a hash of the whole window instead, so that boilerplate does not skew the buckets.
3. Sort each bucket with a deep-shallow suffix sort, then find the earliest document in each run of equal windows.
4. Send the duplicate flags back to the documents and remove the covered bytes.

Hashes are only used for partitioning. Suffixes are compared by their bytes, so the result is exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import blocks
from tillroll.llm.arrays import (
    to_binary_array,
    run_start_mask,
    slice_batches,
    to_list_array,
    parent_indices,
    concat_ranges,
    find_true_runs,
    utf8_bytes,
)
from tillroll.llm.hashing import mix_bits, hash_windows
from tillroll.llm.suffix_sort import (
    KEY_BYTES,
    differs_from_previous,
    sliding_byte_keys,
    sort_suffixes,
)

_WINDOWS_PER_CHUNK = 32
_MAX_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


class _Pieces(NamedTuple):
    """Runs of windows in a block's text, in text order."""

    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray

    def take(self, selector: np.ndarray) -> _Pieces:
        return _Pieces(
            self.start[selector], self.n_windows[selector], self.key[selector]
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    hot_count: int = 4096,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a lower id.

    Returns, for each row of ``docs``, its ``doc_id``, its UTF-8 size ``n_bytes``, the maximal ``removed`` byte
    ranges (end exclusive) and the ``kept`` bytes, which may split a multi-byte character. Substrings are matched on
    the original input and never span documents. ``hot_count`` and ``block_bytes`` affect only the execution plan.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are kept. Null ids
    sort last. Other columns are ignored, and empty input produces empty output.
    """
    if min_length < KEY_BYTES:
        raise ValueError(f"min_length must be at least {KEY_BYTES}")
    partitioned = blocks.partition_into_blocks(docs, block_bytes)
    record_dtype = _piece_dtype(min_length)
    n_buckets = partitioned.n_blocks

    def build_piece_requests(rows: pa.Table, counts: pa.Table) -> pa.Table:
        block = _Block(rows, counts, min_length, hot_count)
        return blocks.build_requests(rows, block.sent.key, block.records(), n_buckets)

    def deduplicate_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(
            rows, responses.filter(~pc.field("is_verdict")), min_length, hot_count
        )
        return block.without_repeats(
            blocks.concat_responses(responses.filter(pc.field("is_verdict")))
        )

    counts = blocks.count_keys(
        partitioned, lambda rows: _split_by_anchor(rows, min_length).key
    )
    requests = partitioned.each_with(
        counts, build_piece_requests, blocks.request_schema(record_dtype)
    )
    duplicate_flags = blocks.process_requests(
        requests,
        record_dtype,
        lambda records: _flag_duplicate_windows(records, min_length),
    )
    responses = counts.withColumn("is_verdict", F.lit(False)).union(
        duplicate_flags.withColumn("is_verdict", F.lit(True))
    )
    return partitioned.each_with(responses, deduplicate_block, _RESULT_SCHEMA)


def _piece_dtype(length: int) -> np.dtype:
    """Return the dtype of a serialised piece. ``content`` holds its window count, then its zero-padded bytes."""
    return np.dtype(
        [
            ("tag", np.uint16),
            ("doc", np.int64),
            ("content", np.uint8, length + _WINDOWS_PER_CHUNK),
        ]
    )


def _split_by_anchor(rows: pa.Table, length: int) -> _Pieces:
    """Split the windows of every document into pieces, keyed by anchor."""
    batch_pieces, base_offset = [], 0
    for batch in slice_batches(rows.to_batches(), slice_bytes=1 << 16):
        text, offsets = utf8_bytes(batch["text"])
        anchors = _compute_anchor_hashes(text, length)
        window_end = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        is_boundary = run_start_mask(anchors)
        is_boundary[offsets[offsets < len(anchors)]] = True
        start = np.flatnonzero(is_boundary)
        end = np.minimum(
            np.append(start[1:], len(anchors)),
            window_end[np.searchsorted(offsets, start, "right") - 1],
        )
        n_pieces = np.maximum(-((start - end) // _WINDOWS_PER_CHUNK), 0)
        run_idx = parent_indices(n_pieces)
        start = start[run_idx] + _WINDOWS_PER_CHUNK * concat_ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        batch_pieces.append(
            (
                base_offset + start,
                np.minimum(end[run_idx] - start, _WINDOWS_PER_CHUNK),
                mix_bits(anchors[start]),
            )
        )
        base_offset += len(text)
    return _Pieces(*map(np.concatenate, zip(*batch_pieces, strict=True)))


def _compute_anchor_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Return, for the window at each byte offset, the minimum hash over substrings of about half its length."""
    n_keys = max(length // (2 * KEY_BYTES), 1)
    min_hashes = hash_windows(mix_bits(sliding_byte_keys(text)), n_keys, KEY_BYTES)
    covered = 1
    n_substrings = length - n_keys * KEY_BYTES + 1
    while step := min(covered, n_substrings - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _find_unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row of a byte matrix, and the inverse indices for all rows."""
    strings = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    inverse = np.asarray(strings.dictionary_encode().indices)
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(inverse))), inverse


class _Block:
    """A block's documents sorted by id, and its pieces to shuffle, deduplicated to their first occurrences."""

    def __init__(self, rows: pa.Table, counts: pa.Table, length: int, hot_count: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.length = length
        self.text, self.offsets = utf8_bytes(self.rows["text"])
        self.doc_ids = np.asarray(self.rows["doc_id"].fill_null(_MAX_ID))
        self.merges: list[tuple[_Pieces, np.ndarray]] = []

        pieces = _split_by_anchor(self.rows, length)
        freq_levels = blocks.frequency_levels(pieces.key, counts)
        pieces = pieces.take(freq_levels > 0)
        freq_levels = freq_levels[freq_levels > 0]
        first_idx = self._merge_equal(pieces)
        pieces = pieces.take(first_idx)
        is_hot = freq_levels[first_idx] > np.log2(hot_count)
        windows = self._single_windows(pieces.take(is_hot))
        windows = windows.take(self._merge_equal(windows))
        outgoing = _Pieces(
            *map(np.concatenate, zip(pieces.take(~is_hot), windows, strict=True))
        )
        self.sent = outgoing.take(np.argsort(outgoing.key, kind="stable"))

    def records(self) -> np.ndarray:
        fields = [
            self.sent.key.astype(np.uint16),
            self._doc_at(self.sent.start),
            self._contents(self.sent),
        ]
        return np.rec.fromarrays(fields, dtype=_piece_dtype(self.length))

    def without_repeats(self, duplicate_flags: np.ndarray) -> pa.Table:
        """Propagate the shuffled pieces' flags (one bit per window) to local duplicates and drop the covered bytes."""
        seen = np.zeros(len(self.text), bool)
        piece_idx, window_idx = np.divmod(
            np.flatnonzero(np.unpackbits(duplicate_flags)), _WINDOWS_PER_CHUNK
        )
        seen[self.sent.start[piece_idx] + window_idx] = True
        for duplicates, first_start in reversed(self.merges):
            is_later_doc = np.repeat(
                self._doc_at(duplicates.start) > self._doc_at(first_start),
                duplicates.n_windows,
            )
            seen[concat_ranges(duplicates.start, duplicates.n_windows)] = (
                seen[concat_ranges(first_start, duplicates.n_windows)] | is_later_doc
            )

        removed, covered = seen, 1
        while step := min(covered, self.length - covered):
            removed[step:] |= removed[:-step].copy()
            covered += step
        starts, ends, span_offsets = find_true_runs(removed, self.offsets)
        doc_starts = np.repeat(self.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        removed_before = np.append(0, np.cumsum(ends - starts))[span_offsets]
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_bytes": np.diff(self.offsets),
                "removed": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    self.text[~removed], self.offsets - removed_before
                ),
            }
        )

    def _merge_equal(self, pieces: _Pieces) -> np.ndarray:
        """Return the first index of each distinct piece, and record where each duplicate first occurs."""
        first_idx, inverse = _find_unique_rows(self._contents(pieces))
        is_duplicate = first_idx[inverse] != np.arange(len(inverse))
        self.merges.append(
            (pieces.take(is_duplicate), pieces.start[first_idx[inverse[is_duplicate]]])
        )
        return first_idx

    def _single_windows(self, pieces: _Pieces) -> _Pieces:
        start = concat_ranges(pieces.start, pieces.n_windows)
        byte_keys = sliding_byte_keys(self.text)
        window_hash = mix_bits(byte_keys[start + self.length - KEY_BYTES])
        for offset in range(0, self.length - KEY_BYTES, KEY_BYTES):
            window_hash = mix_bits(window_hash ^ byte_keys[start + offset])
        return _Pieces(start, np.ones_like(start), window_hash)

    def _contents(self, pieces: _Pieces) -> np.ndarray:
        width = self.length + _WINDOWS_PER_CHUNK
        contents = sliding_window_view(np.pad(self.text, (1, width)), width)[
            pieces.start
        ]
        contents *= np.tri(_WINDOWS_PER_CHUNK + 1, width, self.length - 1, np.uint8)[
            pieces.n_windows
        ]
        contents[:, 0] = pieces.n_windows
        return contents

    def _doc_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids[np.searchsorted(self.offsets, positions, "right") - 1]


def _flag_duplicate_windows(records: np.ndarray, length: int) -> np.ndarray:
    """Sort a bucket's suffixes and return, per piece, a bitmask of windows also found in a document with a lower id."""
    first_idx, inverse = _find_unique_rows(records["content"])
    contents = records["content"][first_idx]
    min_doc_ids = np.full(len(first_idx), _MAX_ID)
    np.minimum.at(min_doc_ids, inverse, records["doc"])
    text = contents.ravel()
    width = contents.shape[1]
    n_windows = contents[:, 0].astype(np.int64)

    starts = concat_ranges(np.arange(len(first_idx)) * width + 1, n_windows)
    suffixes = sort_suffixes(
        text, starts, np.repeat(records["tag"][first_idx], n_windows), length
    )
    is_run_start = differs_from_previous(text, suffixes, length)

    piece_idx, window_idx = np.divmod(suffixes - 1, width)
    earliest_doc = np.full((len(first_idx), _WINDOWS_PER_CHUNK), _MAX_ID)
    earliest_doc[piece_idx, window_idx] = np.minimum.reduceat(
        min_doc_ids[piece_idx], np.flatnonzero(is_run_start)
    )[np.cumsum(is_run_start) - 1]
    return np.packbits(earliest_doc[inverse] < records["doc"][:, None], axis=1)
