"""Scratch storage that is accessible to all executors and survives executor loss.

All data is written under the shared directory set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import cycle
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.filesystem import HadoopPath
from tillroll.session import session_defaults

# Shuffle files are not needed once a result is written, but by default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillroll-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = HadoopPath(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate SQL aggregates over them in the same pass.

    Metrics are collected in the job's final stage, where Spark counts each partition once even if tasks are retried.
    """
    return _persist_with_metrics(checkpoint, rows, aggregates)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in shared storage.

    Unlike a checkpoint, the result has size statistics, so a later join broadcasts it if it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise. It also supports column pruning.
    """
    return _write_and_reload(
        rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    )


class IterationMaterializer:
    """Materializes the state of each loop iteration, retaining only the three most recent."""

    def __init__(self, spark: SparkSession):
        scratch_dir = create_scratch_folder(spark, "loop")
        self._paths = cycle(f"{scratch_dir}/state-{index}" for index in range(3))

    def store(self, rows: DataFrame) -> DataFrame:
        return _write_and_reload(rows, next(self._paths))

    def store_and_measure(
        self, rows: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` and evaluate SQL aggregates in the same pass, like ``checkpoint_and_measure``."""
        return _persist_with_metrics(self.store, rows, aggregates)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with session_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _persist_with_metrics(
    persist_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: Mapping[str, str],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return persist_fn(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
