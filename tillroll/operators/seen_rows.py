"""Incremental deduplication of rows across batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.parquet_tables import (
    enforce_partition_layout,
    rebalance_for_write,
    read_partitions,
    replace_partitions,
    auto_size_tasks,
)

_ROWS_PER_WORD = 16
_MAX_WORDS = 1 << 21


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str, n_build_rows: int
) -> DataFrame:
    """Return the rows of ``probe_df`` whose ``key``, including null, is in ``build_df``, plus some false positives.

    ``probe_df`` is not shuffled. The Bloom filter is sized for roughly ``n_build_rows`` keys, up to a cap, and each
    key sets three bits of one 64-bit word. A saturated filter gives more false positives but no false negatives.
    """
    n_words = min(n_build_rows // _ROWS_PER_WORD + 1, _MAX_WORDS)
    word_index = f"pmod(shiftright(xxhash64({key}), 18), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = build_df.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return probe_df.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND (_bits | {bitmask}) = _bits"),
        "left_semi",
    )


class SeenRows:
    """A deduplication state table that stores each distinct row once, partitioned by ``period`` and first batch.

    ``period`` must be derived from the row's own columns, so that duplicates share a partition. ``key`` names a
    high-cardinality string or integer column, used to prune stored rows absent from a batch before the shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: Column, layout: str, key: str
    ):
        self._spark = spark
        self._path = path
        self._period = period
        self._key = key
        enforce_partition_layout(spark, path, layout)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the distinct rows not seen in any earlier batch, using null-safe equality.

        Reruns are idempotent: a batch writes only its own partitions and ignores them when checking for duplicates.
        """
        incoming = df.withColumns(
            {"period": self._period, "batch": F.lit(batch_id).cast("long")}
        )
        counts_by_period = dict(incoming.groupBy("period").count().collect())

        def read_state(condition: str) -> DataFrame:
            return read_partitions(
                self._spark,
                self._path,
                incoming.schema,
                "period",
                list(counts_by_period),
            ).where(condition)

        existing = read_state(f"batch < {batch_id}")
        candidates = apply_bloom_filter(
            existing, df, self._key, sum(counts_by_period.values())
        )
        grouped = candidates.unionByName(incoming).groupBy(*df.columns, "period")
        new_rows = grouped.agg(F.min("batch").alias("batch")).where(
            f"batch = {batch_id}"
        )
        with auto_size_tasks(existing, df):
            replace_partitions(
                rebalance_for_write(new_rows, "period"), self._path, "period", "batch"
            )
        return read_state(f"batch = {batch_id}").select(*df.columns)
