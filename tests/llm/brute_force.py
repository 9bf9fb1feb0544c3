"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from itertools import combinations, groupby


def without_repeats(docs: Sequence[tuple], min_length: int = 50) -> list[tuple]:
    """Remove substrings also found under a lower ID, returning ``(id, size, removed spans, kept bytes)`` per row."""
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_id_by_substring = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - min_length + 1):
            min_id_by_substring.setdefault(text[start : start + min_length], doc_id)
    result = []
    for (original_id, _), (doc_id, text) in zip(docs, texts, strict=True):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if min_id_by_substring[text[start : start + min_length]] < doc_id:
                removed_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removed_mask)
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removed_mask, strict=True)
            if not is_removed
        )
        result.append((original_id, len(text), spans, kept_bytes))
    return result


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_groups(docs: Sequence[tuple], threshold_pct: int = 80) -> list[tuple]:
    """Return ``(id, shingle count, lowest ID in its near-duplicate group)`` for each ``(id, text)``."""
    shingle_sets, labels = [shingles(text) for _, text in docs], list(range(len(docs)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and labels[i] != labels[j]
            and 100 * min(len(left), len(right)) >= threshold_pct * len(left)
        ):
            n_common = len(left & right)
            if 100 * n_common >= threshold_pct * (len(left) + len(right) - n_common):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    groups = groupby(
        sorted(
            (label, doc[0])
            for label, doc in zip(labels, docs, strict=True)
            if doc[0] is not None
        ),
        _first,
    )
    min_id_by_label = {label: next(members)[1] for label, members in groups}
    return [
        (doc[0], len(doc_shingles), min_id_by_label.get(label))
        for doc, doc_shingles, label in zip(docs, shingle_sets, labels, strict=True)
    ]


def link_counts(docs: Sequence[tuple], threshold_pct: int = 80) -> list[int]:
    """For each ``(id, text)``, count the other rows that meet the Jaccard similarity threshold."""
    shingle_sets = [shingles(text) for _, text in docs]
    counts = [0] * len(docs)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            counts[i], counts[j] = counts[i] + 1, counts[j] + 1
    return counts


def nearest(
    vectors: dict[int, Sequence[float]], query_id: int, k: int = 10
) -> list[tuple[float, int]]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
        for vec_id in candidate_ids
    )[:k]


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def capped_shares(
    sizes: dict, weights: dict, budget: float = 1.0, max_epochs: float = 3.0
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / (sum(uncapped_weights.values()) or 1)
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def _first(pair: tuple):
    return pair[0]
