"""Feature extraction for the two views used by the quality classifiers: content and metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tillroll.llm.arrays import (
    run_start_mask,
    segment_sums,
    parent_indices,
    find_true_runs,
    utf8_bytes,
)
from tillroll.llm.hashing import ascii_lower, is_white_space, hash_spans

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(_N_KINDS := 6)
_STEM_BYTES, _KEY_BITS = 6, 48
_CATEGORY_SLOTS = {"source": 32, "lang": 8}
# Scales ratio features to match the others, so that one regularisation penalty suits them all.
_SHARE_SCALE = 10.0
# Ratios are noisy for very short texts, so smooth them by adding these counts to the denominators.
_EXTRA_BYTES, _EXTRA_WORDS = 40, 8


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table from byte value to character class. Non-ASCII bytes count as letters."""
    classes = np.full(256, _SYMBOL, np.uint8)
    classes[ord("a") : ord("z") + 1] = classes[0x80:] = _LOWER
    classes[ord("A") : ord("Z") + 1] = _UPPER
    classes[ord("0") : ord("9") + 1] = _DIGIT
    classes[list(b" \t\n\v\f\r")] = _SPACE
    classes[list(b".,;:'\"()-?")] = _PUNCTUATION
    return classes


_BYTE_CLASSES = _build_byte_classes()


def hash_words_and_stems(
    text: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, word hash and stem hash of each run of letters. Inflected forms share a stem."""
    starts, ends, word_offsets = find_true_runs(
        _BYTE_CLASSES.take(text) <= _UPPER, offsets
    )
    span_ends = np.append(ends, np.minimum(ends, starts + _STEM_BYTES))
    keys = (
        hash_spans(ascii_lower(text), np.tile(starts, 2), span_ends)
        >> np.uint64(64 - _KEY_BITS)
    ).view(np.int64)
    return parent_indices(np.diff(word_offsets)), *np.split(keys, 2)


def count_terms(
    doc_idx: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, term key and count for each distinct term in each document."""
    packed = np.sort(np.concatenate([(doc_idx << _KEY_BITS) | key for key in keys]))
    starts = np.flatnonzero(run_start_mask(packed))
    return (
        packed[starts] >> _KEY_BITS,
        packed[starts] & ((1 << _KEY_BITS) - 1),
        np.diff(starts, append=len(packed)),
    )


def extract_content_features(
    docs: pa.RecordBatch, vocabulary: np.ndarray, polarity: np.ndarray
) -> np.ndarray:
    """Compute frequency features for character classes, repeated words and discriminative terms.

    ``vocabulary`` holds the sorted hashes of those words and stems, and ``polarity`` marks the classes each predicts.
    """
    text, offsets = utf8_bytes(docs["text"])
    (word_doc_idx, words, stems), n_docs = hash_words_and_stems(text, offsets), len(
        docs
    )
    n_words = np.bincount(word_doc_idx, minlength=n_docs)
    bins = np.repeat(
        np.arange(n_docs) * _N_KINDS, np.diff(offsets)
    ) + _BYTE_CLASSES.take(text)
    byte_class_counts = np.bincount(bins, minlength=n_docs * _N_KINDS).reshape(
        n_docs, _N_KINDS
    )

    keys = np.append(words, np.where(stems == words, -1, stems))
    match_idx = np.flatnonzero(
        np.isin(keys & 0xFFFF, vocabulary & 0xFFFF, kind="table")
    )
    match_idx = match_idx[np.isin(keys[match_idx], vocabulary)]
    doc_idx, terms, counts = count_terms(
        np.tile(word_doc_idx, 2)[match_idx], keys[match_idx]
    )
    term_polarity, (n_hits, n_terms) = polarity[
        np.searchsorted(vocabulary, terms)
    ], np.zeros((2, n_docs, polarity.shape[1]))
    np.add.at(n_hits, doc_idx, counts[:, None] * term_polarity)
    np.add.at(n_terms, doc_idx, term_polarity)

    doc_idx, _, counts = count_terms(word_doc_idx, words)
    max_repeats = np.zeros(n_docs, np.int64)
    np.maximum.at(max_repeats, doc_idx, counts - 1)
    repeats = np.column_stack(
        [n_words - np.bincount(doc_idx, minlength=n_docs), max_repeats]
    )
    smoothed_n_words = (n_words + _EXTRA_WORDS)[:, None]
    ratios = [
        byte_class_counts[:, _UPPER:] / (np.diff(offsets) + _EXTRA_BYTES)[:, None],
        np.sqrt(
            byte_class_counts[:, _SYMBOL:] / (np.diff(offsets) + _EXTRA_BYTES)[:, None]
        ),
        repeats / smoothed_n_words,
        np.sqrt(n_hits / smoothed_n_words),
    ]
    return np.column_stack([_SHARE_SCALE * np.column_stack(ratios), np.log1p(n_terms)])


def extract_metadata_features(docs: pa.RecordBatch) -> np.ndarray:
    """Compute source, language, declared length and layout features. Layout uses only whitespace positions."""
    text, offsets = utf8_bytes(docs["text"])
    starts, ends, word_offsets = find_true_runs(~is_white_space(text), offsets)
    n_words = np.diff(word_offsets)
    lengths = ends - starts
    n_lines = 1 + np.diff(np.searchsorted(np.flatnonzero(text == ord("\n")), offsets))
    mean, mean_square, single_char_ratio = (
        segment_sums(values, word_offsets) / np.maximum(n_words, 1)
        for values in (lengths, lengths**2, lengths == 1)
    )
    n_chars = np.maximum(np.asarray(docs["n_chars"].fill_null(0)), 0)
    layout = [
        n_chars,
        n_lines,
        n_words / n_lines,
        mean,
        np.sqrt(np.maximum(mean_square - mean**2, 0)),
    ]
    features = [
        np.log1p(np.column_stack(layout)),
        _SHARE_SCALE * single_char_ratio,
        np.minimum(mean, 20),
    ]
    for name, n_buckets in _CATEGORY_SLOTS.items():
        values = docs[name].cast(pa.binary()).to_pylist()
        features.append(
            np.eye(n_buckets)[
                [xxhash.xxh64_intdigest(value or b"") % n_buckets for value in values]
            ]
        )
    return np.column_stack(features)
