"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic classifier uses content features and another uses page metadata. In each co-training round, both score
all unlabelled documents, and a sample of each one's confident predictions becomes pseudo-labels for the other.
Their calibrated scores are then combined, with weights fitted on held-out labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    slice_batches,
    matrix_column,
    to_matrix,
    parent_indices,
    concat_ranges,
    utf8_bytes,
)
from tillroll.llm.hashing import mix_bits
from tillroll.llm.logistic import (
    LinearModel,
    fit_calibrated,
    fit_logistic,
    sigmoid,
    platt_targets,
)
from tillroll.llm.partenum import shingle_sets
from tillroll.llm.quality_views import (
    extract_content_features,
    count_terms,
    hash_words_and_stems,
    extract_metadata_features,
)
from tillroll.workspace import materialize

_VIEWS = ("content", "metadata")
_INPUT_TYPES = {
    "text": "string",
    "source": "string",
    "lang": "string",
    "n_chars": "long",
}
_PSEUDO_LABEL_WEIGHT = 0.3
# Minimum G statistic for a word's association with a label. About one word in a million reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 24.0
# Large samples make weak associations significant too, so also require this frequency ratio between the classes.
_MIN_LIFT = 5
# Near-duplicate labelled texts are detected with a bottom-k sketch of their word shingle hashes.
_SKETCH_HASHES, _SHINGLE_WORDS = 9, 5


class _LabelClassifiers(NamedTuple):
    """The classifiers for one label: one per view, plus one that combines their log-odds."""

    views: list[LinearModel]
    combined: LinearModel

    def view_log_odds(self, features: Sequence[np.ndarray]) -> np.ndarray:
        return np.column_stack(
            [
                model.log_odds(matrix)
                for model, matrix in zip(self.views, features, strict=True)
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Model fitted by ``co_train``. Labels without examples of both classes are omitted from ``learnt``."""

    targets: tuple[str, ...]
    vocabulary: np.ndarray
    polarity: np.ndarray
    learnt: dict[str, _LabelClassifiers]
    n_pseudo_labels: dict[tuple[str, str], int]

    def scores(self) -> Column:
        """Return a struct of probabilities: ``<label>_content``, ``<label>_metadata`` and the combined ``<label>``.

        Probabilities are null for untrained labels. Null text is treated as empty, and null metadata as its own
        category. Scoring needs no shuffle, so duplicate rows, null ids and extra columns do not affect the result.
        """
        names = [
            name
            for target in self.targets
            for name in (*(f"{target}_{view}" for view in _VIEWS), target)
        ]

        def score_slice(docs: pa.RecordBatch) -> pa.Array:
            features = _extract_features(docs, self.vocabulary, self.polarity)
            columns = []
            for classifiers in map(self.learnt.get, self.targets):
                if classifiers is None:
                    columns += [pa.nulls(len(docs), pa.float64())] * (len(_VIEWS) + 1)
                else:
                    log_odds = classifiers.view_log_odds(features)
                    columns += [
                        *sigmoid(log_odds).T,
                        sigmoid(classifiers.combined.log_odds(log_odds)),
                    ]
            return pa.StructArray.from_arrays(columns, names)

        def score(*columns):
            batch = pa.record_batch(list(columns), list(_INPUT_TYPES))
            return pa.concat_arrays(
                [score_slice(docs) for docs in slice_batches([batch])]
            )

        return F.arrow_udf(score, ", ".join(f"`{name}` double" for name in names))(
            *_input_columns()
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality", "toxic"),
    max_labelled: int = 20_000,
    n_exchanges: int = 3,
    samples_per_class: int = 500,
    confidence: float = 0.98,
    n_words: int | None = None,
) -> QualityModel:
    """Train classifiers for the binary ``targets`` columns of ``labels``, joined to a subset of ``docs`` on ``doc_id``.

    The classifiers are fitted on a hash sample of at most ``max_labelled`` labelled documents. In each of the
    ``n_exchanges`` rounds, each view adds about ``samples_per_class`` documents per class to the other's training
    set, sampled from all unlabelled documents it predicts with a probability of at least ``confidence``. The content
    view counts all words and stems strongly associated with either class of a label, or only the top ``n_words``
    per class if set. Near-duplicate texts count once during this feature selection.

    Null labels are ignored, and conflicting labels resolve to the maximum. Documents with null ids are unlabelled.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.array(*(F.max(F.col(name) > 0).cast("int") for name in targets)).alias("y")
    )
    doc_labels = doc_labels.where("exists(y, label -> label IS NOT NULL)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample = F.broadcast(
        materialize(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled))
    )
    inputs = docs.select("doc_id", *_input_columns())
    vocabulary, polarity = _select_discriminative_words(
        _deduplicate_labelled(inputs.join(sample, "doc_id")), len(targets), n_words
    )

    features_df = materialize(_build_features_df(inputs, vocabulary, polarity))
    examples = (
        features_df.join(sample, "doc_id").orderBy("lot").limit(max_labelled).toArrow()
    )
    outcomes = to_matrix(examples["y"]).reshape(-1, len(targets))
    labelled = {
        name: examples.append_column("outcome", pa.array(column)).filter(
            ~np.isnan(column)
        )
        for name, column in zip(targets, outcomes.T, strict=True)
        if 0 in column and 1 in column
    }
    pseudo_labels = {(name, view): [] for name in labelled for view in _VIEWS}
    classifiers = {
        name: _fit_label_classifiers(rows, [[], []]) for name, rows in labelled.items()
    }
    unlabelled = materialize(features_df.join(doc_labels, "doc_id", "anti"))
    for round_idx in range(n_exchanges if classifiers else 0):
        new_labels = _generate_pseudo_labels(
            unlabelled, classifiers, confidence, samples_per_class, round_idx
        )
        for (name, view), tables in pseudo_labels.items():
            tables.append(
                new_labels.filter(np.asarray(new_labels["pupil"]) == f"{name} {view}")
            )
        classifiers = {
            name: _fit_label_classifiers(
                rows, [pseudo_labels[name, view] for view in _VIEWS]
            )
            for name, rows in labelled.items()
        }
    n_pseudo_labels = {
        student: sum(map(len, tables)) for student, tables in pseudo_labels.items()
    }
    return QualityModel(
        tuple(targets), vocabulary, polarity, classifiers, n_pseudo_labels
    )


def is_acceptable(scores: Column) -> Column:
    """Return whether quality is at least 0.5 and toxicity at most 0.5. Untrained labels always pass."""
    return F.coalesce(scores["quality"] >= 0.5, F.lit(True)) & F.coalesce(
        scores["toxic"] <= 0.5, F.lit(True)
    )


def _input_columns() -> list[Column]:
    return [F.col(name).cast(dtype) for name, dtype in _INPUT_TYPES.items()]


def _extract_features(
    docs: pa.RecordBatch, vocabulary: np.ndarray, polarity: np.ndarray
) -> list[np.ndarray]:
    return [
        view.astype(np.float32)
        for view in (
            extract_content_features(docs, vocabulary, polarity),
            extract_metadata_features(docs),
        )
    ]


def _deduplicate_labelled(labelled: DataFrame) -> DataFrame:
    """Drop near-duplicate texts among documents with the same labels ``y``.

    A document is kept if it is the first, by row hash, to contain most of the shingles in its sketch. Without this,
    every word of a heavily duplicated text would appear to predict its label and displace the informative words.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slice_batches(batches):
            shingles = shingle_sets(pa.table(docs), _SHINGLE_WORDS)
            sizes = np.minimum(shingles.sizes, _SKETCH_HASHES)
            min_hashes = shingles.values[
                concat_ranges(shingles.offsets[:-1], sizes)
            ].view(np.int64)
            doc_info = docs.select(["lot", "y"]).append_column(
                "n_hashes", pa.array(sizes)
            )
            yield doc_info.take(parent_indices(sizes)).append_column(
                "hash", pa.array(min_hashes)
            )

    texts = materialize(
        labelled.select(F.xxhash64("doc_id", "text").alias("lot"), "y", "text")
    )
    sketches = texts.mapInArrow(
        compute_sketches, "lot long, y array<int>, n_hashes long, hash long"
    )
    first_per_hash = sketches.groupBy("y", "hash").agg(
        F.expr("min(lot) AS lot"), F.expr("min_by(n_hashes, lot) AS n_hashes")
    )
    canonical_keys = (
        first_per_hash.groupBy("lot", "n_hashes")
        .count()
        .where("2 * count > n_hashes")
        .select("lot")
    )
    return texts.join(materialize(canonical_keys), "lot", "semi").dropDuplicates(
        ["lot"]
    )


def _select_discriminative_words(
    labelled: DataFrame, n_targets: int, n_words: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Select words by G-test and lift. Return their sorted hashes and a word-by-class indicator matrix."""
    total_key = -1

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slice_batches(batches, slice_bytes=1 << 21):
            doc_idx, keys, _ = count_terms(
                *hash_words_and_stems(*utf8_bytes(docs["text"]))
            )
            doc_idx = np.append(doc_idx, np.arange(len(docs)))
            keys = np.append(keys, np.full(len(docs), total_key))
            words, inverse = np.unique(keys, return_inverse=True)
            outcomes = to_matrix(docs["y"])[doc_idx].T
            class_counts = [
                np.bincount(inverse, labels == value)
                for labels in outcomes
                for value in (1, 0)
            ]
            yield pa.record_batch([words, *class_counts], names)

    names = [
        "word",
        *(
            f"{class_name}_{target}"
            for target in range(n_targets)
            for class_name in ("yes", "no")
        ),
    ]
    schema = ", ".join(["word long", *(f"{name} double" for name in names[1:])])
    partial_counts = labelled.select("text", "y").mapInArrow(count_documents, schema)
    stack_args = ", ".join(
        f"{target}, yes_{target}, no_{target}" for target in range(n_targets)
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in names[1:])
        )
    )
    counts = counts.selectExpr(
        "word", f"stack({n_targets}, {stack_args}) AS (target, yes, no)"
    )
    totals = counts.where(F.col("word") == total_key).selectExpr(
        "target", "yes AS all_yes", "no AS all_no"
    )
    has_min_lift = f"greatest(yes * all_no, no * all_yes) >= {_MIN_LIFT} * least(yes * all_no, no * all_yes)"
    likelihoods = (
        counts.join(F.broadcast(totals), "target")
        .where(has_min_lift)
        .select(
            "word",
            F.expr("2 * target + int(yes * all_no > no * all_yes) AS list"),
            (
                2
                * (
                    _log_likelihood("yes", "no")
                    + _log_likelihood("all_yes - yes", "all_no - no")
                )
            ).alias("split"),
            (2 * _log_likelihood("all_yes", "all_no")).alias("pooled"),
        )
    )
    significant = materialize(
        likelihoods.selectExpr("word", "list", "split - pooled AS g").where(
            f"g >= {_SIGNIFICANCE_THRESHOLD}"
        )
    )
    if n_words is not None:
        word_lists = [
            significant.where(F.col("list") == list_idx)
            for list_idx in range(2 * n_targets)
        ]
        significant = reduce(
            DataFrame.union,
            (words.orderBy(F.desc("g"), "word").limit(n_words) for words in word_lists),
        )
    selected = significant.toArrow()
    vocabulary, inverse = np.unique(np.asarray(selected["word"]), return_inverse=True)
    polarity = np.zeros((len(vocabulary), 2 * n_targets))
    polarity[inverse, np.asarray(selected["list"])] = 1
    return vocabulary, polarity


def _log_likelihood(positives: str, negatives: str) -> Column:
    """Return the Bernoulli log-likelihood of two SQL count expressions at their observed rate."""
    terms = (
        f"if({n} > 0, ({n}) * ln(({n}) / ({positives} + {negatives})), 0)"
        for n in (positives, negatives)
    )
    return F.expr(" + ".join(terms))


def _build_features_df(
    inputs: DataFrame, vocabulary: np.ndarray, polarity: np.ndarray
) -> DataFrame:
    """Compute both feature views for every document, so that co-training rounds need not reread the text."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slice_batches(batches):
            views = map(matrix_column, _extract_features(docs, vocabulary, polarity))
            yield pa.record_batch(
                [docs["doc_id"], docs["lot"], *views], ["doc_id", "lot", *_VIEWS]
            )

    hashed = inputs.withColumns(
        {"lot": F.xxhash64("doc_id", "text"), "doc_id": F.col("doc_id").cast("long")}
    )
    return hashed.mapInArrow(
        featurize, "doc_id long, lot long, content array<float>, metadata array<float>"
    )


def _generate_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: dict[str, _LabelClassifiers],
    confidence: float,
    samples_per_class: int,
    round_idx: int,
) -> pa.Table:
    """Sample each view's confident predictions as pseudo-labels for the other view.

    The ``pupil`` column identifies the student classifier (a label and a view), and ``outcome`` is the pseudo-label.
    One pass counts the confident predictions, and a second samples them at a rate giving about ``samples_per_class``.
    """
    min_log_odds = np.log(confidence / (1 - confidence))

    def iter_confidence_masks(
        docs: pa.RecordBatch,
    ) -> Iterator[tuple[str, float, np.ndarray]]:
        features = [to_matrix(docs[view]) for view in _VIEWS]
        for name, model in classifiers.items():
            for student_view, log_odds in zip(
                reversed(_VIEWS), model.view_log_odds(features).T, strict=True
            ):
                yield f"{name} {student_view}", 1.0, log_odds >= min_log_odds
                yield f"{name} {student_view}", 0.0, log_odds <= -min_log_odds

    def count_confident(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in filter(len, batches):
            counts = [
                {"pupil": student, "outcome": outcome, "n": mask.sum()}
                for student, outcome, mask in iter_confidence_masks(docs)
            ]
            yield pa.RecordBatch.from_pylist(counts)

    def sample_confident(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in filter(len, batches):
            uniform = mix_bits(np.asarray(docs["lot"]) + round_idx) / 2**64
            for student, outcome, mask in iter_confidence_masks(docs):
                sample_rank = uniform * n_confident[student, outcome]
                sampled = np.flatnonzero(mask & (sample_rank < samples_per_class))
                label_columns = [
                    pa.repeat(student, len(sampled)),
                    np.full(len(sampled), outcome),
                    sample_rank[sampled],
                ]
                views = [docs[view].take(sampled) for view in _VIEWS]
                yield pa.record_batch(
                    [*label_columns, *views], ["pupil", "outcome", "draw", *_VIEWS]
                )

    totals = (
        unlabelled.mapInArrow(count_confident, "pupil string, outcome double, n long")
        .groupBy("pupil", "outcome")
        .sum("n")
    )
    n_confident = {(student, outcome): n for student, outcome, n in totals.collect()}
    schema = "pupil string, outcome double, draw double, content array<float>, metadata array<float>"
    return (
        unlabelled.mapInArrow(sample_confident, schema)
        .orderBy("draw")
        .limit(samples_per_class * len(n_confident))
        .toArrow()
    )


def _fit_label_classifiers(
    labelled: pa.Table, pseudo_labels: Sequence[list[pa.Table]]
) -> _LabelClassifiers:
    """Fit each view's classifier on the true labels and its pseudo-labels, then fit the combined model."""
    view_models, held_out_log_odds = [], []
    for view, tables in zip(_VIEWS, pseudo_labels, strict=True):
        tables = [labelled, *filter(len, tables)]
        features = np.concatenate([to_matrix(rows[view]) for rows in tables])
        outcomes = np.concatenate([np.asarray(rows["outcome"]) for rows in tables])
        row_weights = np.where(
            np.arange(len(outcomes)) < len(labelled), 1.0, _PSEUDO_LABEL_WEIGHT
        )
        model, log_odds = fit_calibrated(features, outcomes, row_weights, len(labelled))
        view_models.append(model)
        held_out_log_odds.append(log_odds)
    outcomes = platt_targets(np.asarray(labelled["outcome"]))
    return _LabelClassifiers(
        view_models,
        fit_logistic(
            np.column_stack(held_out_log_odds), outcomes, np.ones(len(labelled))
        ),
    )
