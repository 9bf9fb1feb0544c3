"""Batched lookups of corpus-wide statistics for blocks of documents.

Deduplication needs a lookup, such as a frequency count, for several keys per word. One row per key would cost far
more than the text itself. Instead, documents are partitioned into blocks of a few megabytes, and each block
deduplicates its requests and packs them into one row per key bucket for the shuffle. Responses come back in
request order. This also limits skew: even a hot key reaches its bucket only once per block.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import to_binary_array, run_start_mask, utf8_bytes

BLOCK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 64
_KEY_COUNT_DTYPE = np.dtype([("key", np.uint32), ("n", np.uint32)])


class DocumentBlocks(NamedTuple):
    """Documents partitioned into blocks. ``rows`` has the columns ``block``, ``doc_id`` and binary ``text``."""

    rows: DataFrame
    n_blocks: int

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self.rows.groupBy("block").applyInArrow(lambda docs: func(docs), schema)

    def each_with(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its responses and apply ``func`` to the pair."""
        cogrouped = self.rows.groupBy("block").cogroup(responses_df.groupBy("asker"))
        return cogrouped.applyInArrow(
            lambda docs, responses: func(docs, responses), schema
        )


def partition_into_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DocumentBlocks:
    """Hash-partition documents by id and text, so duplicates are spread out and a retried task gets the same block."""
    total_bytes = (
        docs.agg(
            F.sum(
                F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_OVERHEAD_BYTES
            )
        ).first()[0]
        or 0
    )
    n_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // block_bytes),
    )
    block = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int").alias("block")
    )
    return DocumentBlocks(
        docs.select(block, F.col("doc_id").cast("long"), F.col("text").cast("binary")),
        n_blocks,
    )


def request_schema(record_dtype: np.dtype) -> str:
    return ", ".join(
        ["asker int", "bucket int", *(f"{name} binary" for name in record_dtype.names)]
    )


def build_requests(
    docs: pa.Table, keys: np.ndarray, records: np.ndarray, n_buckets: int
) -> pa.Table:
    """Pack a block's requests into one row per bucket. ``keys`` are the records' 64-bit hashes, sorted ascending."""
    buckets = (
        ((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    ).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(buckets))
    fields = {
        name: to_binary_array(records[name], np.append(starts, len(keys)))
        for name in records.dtype.names
    }
    block_ids = np.full(len(starts), docs["block"][0].as_py(), np.int32)
    return pa.table({"asker": block_ids, "bucket": buckets[starts], **fields})


def process_requests(
    requests_df: DataFrame,
    record_dtype: np.dtype,
    handler: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Call ``handler`` on all records of each bucket and route every response back to the requesting block."""

    def process_bucket(rows):
        fields = {name: utf8_bytes(rows[name]) for name in record_dtype.names}
        offsets = fields[record_dtype.names[0]][1] // record_dtype[0].itemsize
        records = np.empty(offsets[-1], record_dtype)
        for name, (data, _) in fields.items():
            records[name] = np.frombuffer(data, record_dtype[name])
        return rows.select(["asker", "bucket"]).append_column(
            "answers", to_binary_array(handler(records), offsets)
        )

    return requests_df.groupBy("bucket").applyInArrow(
        process_bucket, "asker int, bucket int, answers binary"
    )


def concat_responses(responses: pa.Table) -> np.ndarray:
    """Concatenate a block's responses in request order."""
    return utf8_bytes(responses.sort_by("bucket")["answers"])[0]


def count_keys(
    blocks: DocumentBlocks, extract_keys: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Count 64-bit keys across the corpus. Use ``frequency_levels`` to read the results for a block.

    Keys within a bucket are compared on 32 bits only, so a few in 10,000 collide and share a count.
    Counts are therefore never underestimated, and every block gets the same count for the same key.
    """
    n_buckets = blocks.n_blocks

    def build_count_requests(docs: pa.Table) -> pa.Table:
        keys, counts = np.unique(extract_keys(docs), return_counts=True)
        return build_requests(
            docs,
            keys,
            np.rec.fromarrays([keys.astype(np.uint32), counts], dtype=_KEY_COUNT_DTYPE),
            n_buckets,
        )

    def aggregate_counts(records: np.ndarray) -> np.ndarray:
        _, inverse = np.unique(records["key"], return_inverse=True)
        return np.ceil(np.log2(np.bincount(inverse, records["n"]))).astype(np.uint8)[
            inverse
        ]

    return process_requests(
        blocks.each(build_count_requests, request_schema(_KEY_COUNT_DTYPE)),
        _KEY_COUNT_DTYPE,
        aggregate_counts,
    )


def frequency_levels(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return ``ceil(log2(count))`` for each of a block's keys, which is 0 for a key that occurs only once."""
    return concat_responses(responses)[np.unique(keys, return_inverse=True)[1]]
