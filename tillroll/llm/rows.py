"""Helpers for joining operator results back to input rows, which may have extra columns or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's xxhash64 seed, so that tasks can compute the same text hash as ``row_key``.
TEXT_HASH_SEED = 42


def row_key(*extra_columns: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` and ``extra_columns``. As a struct, it is null-safe."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")), *extra_columns)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def pack_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and pack the input columns into a ``row`` struct, avoiding clashes with intermediate columns."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, so that tasks can decode the column."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)
