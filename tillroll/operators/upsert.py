"""Upserts into a partitioned Parquet table that are safe to interrupt at any point and retry."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.filesystem import HadoopPath
from tillroll.sinks.parquet_tables import (
    enforce_partition_layout,
    rebalance_for_write,
    read_partitions,
    replace_partitioned_table,
    replace_partitions,
    auto_size_tasks,
)

Merge = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table whose upserts read and rewrite only the affected partitions.

    Overwriting partitions is not atomic, so the merged rows are first staged in full under ``_journal``.
    If a write is interrupted, the next writer replays it from the staged rows.

    Partition values must be alphanumeric, and ``layout`` names the partitioning scheme that derives them.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_column: str
    layout: str = "standard"

    def create(self, rows: DataFrame) -> None:
        """Create or replace the table with ``rows``."""
        with auto_size_tasks(rows):
            replace_partitioned_table(
                rebalance_for_write(rows, self.partition_column),
                self.path,
                self.partition_column,
            )
        enforce_partition_layout(self.spark, self.path, self.layout)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return read_partitions(
            self.spark, self.path, self.schema, self.partition_column, partitions
        )

    def upsert(
        self, changes: DataFrame, merge: Merge, change_id: str | None = None
    ) -> list[str]:
        """Overwrite each partition affected by ``changes`` with ``merge(existing, changes)``.

        ``merge`` must return at least one row per affected partition. A ``change_id`` that has already been
        applied is skipped. Returns the affected partitions, even if the upsert is skipped.
        """
        enforce_partition_layout(self.spark, self.path, self.layout)
        self.recover()
        marker = f"change-{quote(change_id or uuid.uuid4().hex, safe='')}"
        incoming, affected_partitions = self._receive(changes)
        if affected_partitions and not self._journal("applied", marker).exists():
            existing = self.read(affected_partitions)
            with auto_size_tasks(existing, incoming):
                merged = rebalance_for_write(
                    merge(existing, incoming), self.partition_column
                )
                merged.write.mode("overwrite").parquet(str(self._journal("staged")))
            self._journal("staged", "_complete", marker).touch()
            self._apply_staged(marker)
        return affected_partitions

    def recover(self) -> None:
        """Complete an upsert that was interrupted after its rows were staged."""
        for marker in self._journal("staged", "_complete").child_names():
            if not self._journal("applied", marker).exists():
                self._apply_staged(marker)

    def _receive(self, changes: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize the changes so they are computed once and have a known size, and collect their partitions."""
        observation = Observation()
        observed = changes.observe(
            observation, F.collect_set(self.partition_column).alias("partitions")
        )
        observed.write.mode("overwrite").parquet(str(self._journal("received")))
        incoming = self.spark.read.schema(changes.schema).parquet(
            str(self._journal("received"))
        )
        return incoming, sorted(observation.get["partitions"])

    def _apply_staged(self, marker: str) -> None:
        staged = self.spark.read.schema(self.schema).parquet(
            str(self._journal("staged"))
        )
        # A partitioned write sorts all rows within each task.
        with auto_size_tasks(staged):
            replace_partitions(staged, self.path, self.partition_column)
        self._journal("applied", marker).touch()

    def _journal(self, *names: str) -> HadoopPath:
        return HadoopPath(self.spark, "/".join([self.path, "_journal", *names]))


def replace_by_key(*keys: str) -> Merge:
    """Return a merge function that replaces all existing rows of each changed key. Keys must be non-null."""

    def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return existing.join(
            changes.select(*keys).distinct(), list(keys), "left_anti"
        ).unionByName(changes)

    return merge


def sum_by_key(*keys: str) -> Merge:
    """Return a merge function that sums the non-key columns of existing and incoming rows by key."""

    def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in existing.columns if name not in keys
        ]
        return existing.unionByName(changes).groupBy(*keys).agg(*sums)

    return merge


def filter_latest_version(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Return all rows with the highest ``version`` for their ``key``. Both columns must be non-null.

    Uses a join rather than a window because Spark can split a skewed join key across tasks.
    """
    latest_versions = rows.groupBy(key).agg(F.max(version).alias(version))
    return rows.join(latest_versions, [key, version], "left_semi").select(*rows.columns)
