"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Both sides are converted to templates, whose token windows are joined by hash. Matching windows with the same offset
between item and document form an *alignment*. An alignment is accepted if its slots are consistent: values in the
item must map one-to-one to values in the document. For example, "Tom pays Ann, so Tom has" matches "Bo pays Eve, so
Bo has", but not "Bo pays Eve, so Eve has".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import templates
from tillroll.llm.arrays import slice_batches, to_list_array, lengths_to_offsets
from tillroll.llm.rows import pack_rows_with_key, row_key, sanitize_utf8
from tillroll.workspace import materialize

_WINDOW_SCHEMA = (
    "template long, reading long, width long, token long, start long, end long, slots array<long>, "
    "first_covered long, last_covered long, n_tokens long"
)
# The Bloom filter of the benchmark's windows has at most 2^22 words of 64 bits, which is 32 MiB.
_MAX_BLOOM_FILTER_BITS = 22


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) that it contains.

    A document contains an item if consistent alignments cover ``min_tokens`` of the item's tokens, or all of a
    shorter item. An alignment's consistency is 1 if its slot values map one-to-one. The output columns are
    ``doc_id``, ``item_id``, ``n_tokens`` (tokens covered), ``coverage`` (fraction of the item covered),
    ``reparameterised`` (whether any slot value differs), the ``start`` and ``end`` of the span of all matches in
    code points, and the row's ``key``.

    Matching ignores case, punctuation and the choice of pronouns, and a value may span several words. A span with
    changed values matches regardless of its slot count, provided its anchor words would fill half a window or are
    all of the item's anchor words. Only those words distinguish it from a table of numbers, so without them its
    values must equal the item's.

    Null and empty texts, and items with fewer than ``min_item_tokens`` tokens, never match. Duplicate rows in either
    table produce one match, and null ids stay null. Other columns are ignored; an empty table produces no rows.
    """
    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("item"), sanitize_utf8()
    )
    item_windows = materialize(
        _item_windows(
            items.select("item", "text").distinct(), window_size, min_item_tokens
        )
    )
    doc_windows = _document_windows(
        docs.select(row_key().alias("key"), sanitize_utf8()), item_windows
    )
    item_renames = {
        "token": "item_token",
        "slots": "item_slots",
        "n_tokens": "item_tokens",
    }
    pairs = doc_windows.select(
        "template", "reading", "key", "token", "slots", "start", "end"
    ).join(
        item_windows.drop("start", "end").withColumnsRenamed(item_renames),
        ["template", "reading"],
    )
    alignments = _merge_into_alignments(pairs).where(
        F.col("consistency") >= min_consistency
    )
    matches = _compute_coverage(alignments).where(
        F.col("n_tokens") >= F.least("item_tokens", F.lit(min_tokens))
    )
    return matches.join(items.select("item", "item_id").distinct(), "item").select(
        "key.doc_id",
        "item_id",
        "n_tokens",
        "coverage",
        "reparameterised",
        "start",
        "end",
        "key",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that appear in ``matches`` (from ``find_benchmark_matches``), keeping all columns."""
    contaminated_keys = materialize(matches.select("key").distinct())
    return (
        pack_rows_with_key(docs, row_key())
        .join(contaminated_keys, "key", "anti")
        .select("row.*")
    )


def _item_windows(
    items: DataFrame, window_size: int, min_item_tokens: int
) -> DataFrame:
    """Return all token windows of the items. An item shorter than ``window_size`` forms a single window."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for variant, tokens in enumerate(
                templates.build_token_variants(templates.tokenize(batch["text"]))
            ):
                widths = np.clip(np.diff(tokens.offsets), min_item_tokens, window_size)
                text_idx, complete_starts = templates.find_complete_windows(
                    tokens, widths
                )
                window_specs = np.column_stack(
                    [widths, templates.required_anchor_counts(tokens, widths)]
                )[text_idx]
                for width, n_anchors in np.unique(window_specs, axis=0).tolist():
                    starts, hashes = templates.compute_window_keys(
                        tokens, width, [n_anchors]
                    )
                    mask = np.isin(
                        starts,
                        complete_starts[
                            (window_specs == (width, n_anchors)).all(axis=1)
                        ],
                    )
                    windows = _build_window_batch(
                        batch.select(["item"]),
                        tokens,
                        variant,
                        width,
                        starts[mask],
                        hashes[mask],
                    )
                    yield windows.append_column(
                        "n_anchors", pa.array(np.full(len(windows), n_anchors))
                    )

    return items.mapInArrow(
        extract_windows, f"item long, {_WINDOW_SCHEMA}, n_anchors long"
    )


def _document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from ``item_windows``.

    The filter size is capped. Beyond roughly ten million item windows, more false positives simply reach the join.
    """
    n_windows, widths, anchor_counts = item_windows.agg(
        F.count("*"), F.collect_set("width"), F.collect_set("n_anchors")
    ).first()
    address_bits = min(max(n_windows.bit_length() + 1, 10), _MAX_BLOOM_FILTER_BITS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(template, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    nonzero_words = item_windows.groupBy(
        F.shiftrightunsigned("template", 64 - address_bits).alias("address")
    )
    nonzero_words = nonzero_words.agg(
        F.expr(f"bit_or({bitmask_sql}) AS bits")
    ).toArrow()
    words = np.zeros(1 << address_bits, np.int64)
    words[np.asarray(nonzero_words["address"])] = np.asarray(nonzero_words["bits"])
    bloom = docs.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def probe_bloom_filter(hashes: np.ndarray) -> np.ndarray:
        bits = bloom.value.take((hashes >> np.uint64(64 - address_bits)).view(np.int64))
        hits = np.flatnonzero(
            ((bits >> (hashes & np.uint64(63))) & np.uint64(1)).astype(bool)
        )
        for shift in map(np.uint64, (6, 12, 18)):
            hits = hits[
                (bits[hits] >> ((hashes[hits] >> shift) & np.uint64(63))) & np.uint64(1)
                == 1
            ]
        return hits

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for variant, tokens in enumerate(
                templates.build_token_variants(templates.tokenize(batch["text"]))
            ):
                for width in widths:
                    starts, hashes = templates.compute_window_keys(
                        tokens, width, anchor_counts
                    )
                    hits = probe_bloom_filter(hashes)
                    text_ends = tokens.offsets[
                        np.searchsorted(tokens.offsets, starts[hits], "right")
                    ]
                    hits = hits[starts[hits] + width <= text_ends]
                    if len(hits):
                        yield _build_window_batch(
                            batch.select(["key"]),
                            tokens,
                            variant,
                            width,
                            starts[hits],
                            hashes[hits],
                        )

    return docs.mapInArrow(
        extract_windows, f"key struct<doc_id: long, text_hash: long>, {_WINDOW_SCHEMA}"
    )


def _build_window_batch(
    key_batch: pa.RecordBatch,
    tokens: templates.Tokens,
    variant: int,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch with one row per window.

    ``token`` is the window's position within its own token variant. Coverage is counted the same way in all variants.
    """
    text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
    span_offsets = lengths_to_offsets(tokens.spans)
    text_offsets = span_offsets[tokens.offsets]
    return pa.record_batch(
        {
            key_batch.column_names[0]: key_batch[0].take(text_idx),
            "template": hashes.view(np.int64),
            "reading": np.full(len(starts), variant),
            "width": np.full(len(starts), width),
            "token": starts - tokens.offsets[text_idx],
            "start": tokens.starts[starts],
            "end": tokens.ends[starts + width - 1],
            "slots": to_list_array(
                *templates.extract_slot_values(tokens, starts, width)
            ),
            "first_covered": span_offsets[starts] - text_offsets[text_idx],
            "last_covered": span_offsets[starts + width] - text_offsets[text_idx] - 1,
            "n_tokens": np.diff(text_offsets)[text_idx],
        }
    )


def _merge_into_alignments(pairs: DataFrame) -> DataFrame:
    """Merge matched windows into alignments. The size of each group's collected sets is bounded by the item length."""
    merged = pairs.groupBy(
        "key", "item", "item_tokens", "reading", F.expr("token - item_token AS shift")
    ).agg(
        F.expr(
            "array_distinct(flatten(collect_set(sequence(first_covered, last_covered)))) AS covered"
        ),
        F.expr(
            "array_distinct(flatten(collect_set(arrays_zip(item_slots, slots)))) AS bindings"
        ),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    n_values = "least(size(array_distinct(bindings.item_slots)), size(array_distinct(bindings.slots)))"
    return merged.withColumns(
        {
            "consistency": F.expr(f"nvl(try_divide({n_values}, size(bindings)), 1)"),
            "changed": F.expr("bindings.item_slots != bindings.slots"),
        }
    )


def _compute_coverage(alignments: DataFrame) -> DataFrame:
    """Count the distinct item tokens covered by the alignments of each document-item pair."""
    tokens = alignments.withColumn("item_token", F.explode("covered"))
    return tokens.groupBy("key", "item", "item_tokens").agg(
        F.size(F.collect_set("item_token")).cast("long").alias("n_tokens"),
        (F.size(F.collect_set("item_token")) / F.col("item_tokens")).alias("coverage"),
        F.bool_or("changed").alias("reparameterised"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
