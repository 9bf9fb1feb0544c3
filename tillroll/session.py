"""SparkSession helpers and configuration defaults tuned for this workload."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The next two features add planning and compilation overhead to every query, and these jobs use neither.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one. Master and resources are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_APPLICATION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _set_missing_configs(
        spark, {"spark.sql.session.timeZone": "UTC", **small_file_settings(spark)}
    )
    return spark


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    They are visible to other threads sharing the session, so use this for performance tuning only.
    """
    applied_keys = _set_missing_configs(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def clone_session_with_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone the session with ``settings`` as defaults, for work that outlives a ``session_defaults`` block.

    The clone uses the same cluster and catalog.
    """
    new_session = spark.newSession()
    for key, value in {**settings, **spark.conf.getAll}.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for reading many small files of a few kilobytes each.

    By default Spark reads only 32 such files per task and starts one listing task per path.
    """
    return {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Concurrently run a few independent Spark actions that would each underutilise the cluster."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
