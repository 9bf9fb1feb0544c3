"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams, of all lengths up to a limit, that two texts
share (Ionescu, Popescu and Cahill, 2014); it is normalised to 1 for identical texts. The Nystroem approximation
expresses the regression over a few hundred landmark texts, so the normal equations have a fixed size and can be
summed over the training documents. One regression is fitted per language (one-vs-rest).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    run_start_mask,
    code_points,
    slice_batches,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tillroll.llm.hashing import mix_bits, hash_windows
from tillroll.llm.rows import sanitize_utf8
from tillroll.workspace import materialize

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_MATMUL_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with per-n-gram scores precomputed from the dual coefficients and the landmark n-grams."""

    languages: list[str]
    max_gram: int
    grams: np.ndarray
    gram_scores: np.ndarray

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct of the predicted ``lang`` and its ``score`` (0 to 1), its share of the positive outputs.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model is empty. Ties are broken by
        language name. Only the text is read, so ids, duplicate rows and other columns do not affect the result.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prediction = F.arrow_udf(
            lambda texts: self._predict(texts), "lang string, score double"
        )(sanitize_utf8(text_col))
        return F.when(F.col(text_col).rlike(_LETTER_PATTERN), prediction).otherwise(
            undetermined
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        outputs = []
        for batch in slice_batches(
            [pa.record_batch([texts], ["text"])], max_rows=_MATMUL_BATCH_SIZE
        ):
            for ngrams in _hash_ngrams(batch["text"], self.max_gram):
                scores = self.gram_scores.take(
                    _lookup_ngram_indices(self.grams, ngrams), axis=1
                )
                outputs.append(
                    scores.sum(axis=1, dtype=np.float64) / np.sqrt(len(ngrams))
                )
        outputs = np.array(outputs)
        clipped = np.maximum(outputs, 1e-9)
        predicted_langs = pa.array(self.languages).take(outputs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_langs, clipped.max(axis=1) / clipped.sum(axis=1)],
            ["lang", "score"],
        )


class _LandmarkIndex:
    """Inverted index from the sorted n-gram hashes in ``grams`` to the landmarks that contain them."""

    def __init__(self, ngrams: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        order = np.argsort(ngrams)
        run_starts = np.flatnonzero(run_start_mask(ngrams[order]))
        self.grams = ngrams[order[run_starts]]
        self.offsets = np.append(run_starts, len(ngrams))
        self.holders = parent_indices(self.sizes).astype(
            np.min_scalar_type(len(self.sizes))
        )[order]

    def kernel(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the normalised kernel matrix, with one row per input text and one column per landmark."""
        shared_counts = np.zeros((len(offsets) - 1, len(self.sizes)))
        for text_index, (start, end) in enumerate(pairwise(offsets)):
            indices = _lookup_ngram_indices(self.grams, ngrams[start:end])
            posting_indices = concat_ranges(
                self.offsets[indices], self.offsets[indices + 1] - self.offsets[indices]
            )
            shared_counts[text_index] = np.bincount(
                self.holders.take(posting_indices), minlength=len(self.sizes)
            )
        return shared_counts / np.sqrt(np.outer(np.diff(offsets), self.sizes))

    def gram_scores(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute each n-gram's contribution to each regression, with one row per column of ``coefficients``."""
        scaled = coefficients.T / np.sqrt(self.sizes)
        return np.array(
            [np.add.reduceat(row[self.holders], self.offsets[:-1]) for row in scaled],
            np.float32,
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    n_landmarks: int = 256,
    max_gram: int = 4,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    Training uses a hash-based sample of at most ``max_examples`` distinct texts, balanced across languages as far
    as the data allows. The first ``n_landmarks`` texts of that sample are the landmarks.
    """
    examples = _sample_ngram_hashes(docs, max_examples, max_gram)
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(
            [], max_gram, np.zeros(0, np.int64), np.zeros((0, 0), np.float32)
        )
    landmark_keys = F.broadcast(
        examples.drop("grams").orderBy("turn", "lot", "lang").limit(n_landmarks)
    )
    landmark_ngrams = flatten_lists(
        examples.join(landmark_keys, ["lang", "lot"], "semi")
        .toArrow()
        .sort_by("lot")["grams"]
    )
    landmarks = _LandmarkIndex(*landmark_ngrams)
    moments = _kernel_moments(examples, landmarks, languages)

    n_basis = len(landmarks.sizes)
    normal_matrix = (
        moments[:, :n_basis]
        + ridge * landmarks.kernel(*landmark_ngrams)
        + 1e-6 * np.eye(n_basis)
    )
    coefficients = np.linalg.solve(normal_matrix, moments[:, n_basis:])
    return LanguageModel(
        languages, max_gram, landmarks.grams, landmarks.gram_scores(coefficients)
    )


def _sample_ngram_hashes(
    docs: DataFrame, max_examples: int, max_gram: int
) -> DataFrame:
    """Hash the n-grams of a sample stratified by language. Any prefix in ``turn`` order is also stratified."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ngrams = list(_hash_ngrams(batch["text"], max_gram))
            ngrams = to_list_array(
                np.concatenate(ngrams), lengths_to_offsets(list(map(len, ngrams)))
            )
            yield batch.drop_columns("text").append_column("grams", ngrams)

    valid_docs = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    valid_docs = valid_docs.select(
        F.col("lang").cast("string"), F.xxhash64("text").alias("lot"), sanitize_utf8()
    )
    distinct_keys = materialize(valid_docs.select("lang", "lot").distinct())
    with_counts = distinct_keys.join(
        materialize(distinct_keys.groupBy("lang").count()), "lang"
    )
    with_priority = with_counts.selectExpr(
        "lang", "lot", "abs(double(lot)) * count AS turn"
    )
    sampled_keys = F.broadcast(
        with_priority.orderBy("turn", "lot", "lang").limit(max_examples)
    )
    sample = valid_docs.join(sampled_keys, ["lang", "lot"]).dropDuplicates(
        ["lang", "lot"]
    )
    return materialize(
        sample.mapInArrow(
            hash_batches, "lang string, lot long, turn double, grams array<long>"
        )
    )


def _kernel_moments(
    examples: DataFrame, landmarks: _LandmarkIndex, languages: list[str]
) -> np.ndarray:
    """Compute ``K' [K Y]``, where K is the example-landmark kernel matrix and Y holds the one-hot language labels."""
    n_basis = len(landmarks.sizes)

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_basis, n_basis + len(languages)))
        for batch in batches:
            for start in range(0, len(batch), _MATMUL_BATCH_SIZE):
                rows = batch.slice(start, _MATMUL_BATCH_SIZE)
                kernel = landmarks.kernel(*flatten_lists(rows["grams"]))
                one_hot = np.asarray(pc.index_in(rows["lang"], pa.array(languages)))[
                    :, None
                ] == np.arange(len(languages))
                total += kernel.T @ np.column_stack([kernel, one_hot])
        yield pa.record_batch(
            [np.arange(total.size), total.ravel()], ["entry", "value"]
        )

    partial_sums = examples.select("lang", "grams").mapInArrow(
        sum_partition_moments, "entry long, value double"
    )
    totals = (
        partial_sums.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    return np.asarray(totals["value"]).reshape(n_basis, -1)


def _hash_ngrams(texts: pa.Array, max_gram: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit n-gram hashes, after lowercasing and padding both ends with a space."""
    codes, offsets = code_points(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts.fill_null("")), " ", "")
    )
    char_hashes = mix_bits(codes)
    hashes_by_length = [
        hash_windows(char_hashes, i + 1).view(np.int64) for i in range(max_gram)
    ]
    for start, end in pairwise(offsets.tolist()):
        ngrams = np.concatenate(
            [
                hashes[start : max(start, end - i)]
                for i, hashes in enumerate(hashes_by_length)
            ]
        )
        ngrams.sort()
        yield ngrams[run_start_mask(ngrams)]


def _lookup_ngram_indices(vocabulary: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the indices of ``ngrams`` in the sorted ``vocabulary``, skipping out-of-vocabulary n-grams."""
    indices = np.searchsorted(vocabulary, ngrams)
    return indices[vocabulary.take(indices, mode="clip") == ngrams]
