"""Helpers for full and partition-level overwrites of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.filesystem import HadoopPath
from tillroll.functions.dates import Grain
from tillroll.session import session_defaults, small_file_settings

# Sorting or grouping sales lines in memory takes about 25 times their size in Parquet.
SPLIT_BYTES = 16 << 20

_MIN_TASK_BYTES = 4 << 20
_MAX_TASK_BYTES = 64 << 20
# Spark's default size estimate for a source without statistics exceeds this threshold.
_UNKNOWN_BYTES = 1 << 50
_MAX_PARTITIONS = 1 << 15


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitioned_table(
    rows: DataFrame,
    path: str,
    *partition_columns: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite all partitions of a table. The rows are not repartitioned before writing."""
    writer = rows.write.options(partitionOverwriteMode="static", **(options or {}))
    writer.parquet(path, "overwrite", list(partition_columns) or None)


def replace_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``rows``. The rows are not repartitioned before writing."""
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_columns)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_column: str,
    values: Sequence[str] | None,
) -> DataFrame:
    """Read the given partitions (all if None) without listing the others. Missing paths are treated as empty."""
    if values and not all(map(str.isalnum, values)):
        raise ValueError(f"Partition values must be letters and digits: {values}")
    folders = (
        [path]
        if values is None
        else [f"{path}/{partition_column}={value}" for value in values]
    )
    existing_folders = [
        folder for folder in folders if HadoopPath(spark, folder).exists()
    ]
    if not existing_folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", path).parquet(*existing_folders)


def enforce_partition_layout(spark: SparkSession, path: str, layout: str) -> None:
    """Record the table's partition layout on first use, and reject a different layout afterwards.

    Changing the layout would map keys to different partitions than the ones holding their existing rows.
    """
    recorded_layouts = HadoopPath(spark, f"{path}/_layout").child_names()
    if not recorded_layouts:
        HadoopPath(spark, f"{path}/_layout/{layout}").touch()
    elif recorded_layouts != [layout]:
        raise ValueError(f"{path} has the layout {recorded_layouts[0]}, not {layout}.")


def resolve_partition_grain(
    spark: SparkSession, path: str, default_grain: Grain
) -> Grain:
    """Return the partition grain recorded for the table at ``path``, or ``default_grain`` if there is none."""
    recorded_layouts = HadoopPath(spark, f"{path}/_layout").child_names()
    return Grain[recorded_layouts[0]] if recorded_layouts else default_grain


def rebalance_for_write(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Shuffle rows so that a small partition is written as one file and a large one is split across tasks."""
    return rows.hint("rebalance", *partition_columns)


def auto_size_tasks(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Temporarily tune partitioning so small inputs use all cores and large inputs get more tasks, not larger ones.

    Applies to scans and shuffles that run in the first input's session.
    """
    spark = inputs[0].sparkSession
    input_bytes = sum(map(_estimate_source_bytes, inputs))
    bytes_per_task = 2 * input_bytes // spark.sparkContext.defaultParallelism
    advisory_bytes = min(max(bytes_per_task, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    settings = {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            advisory_bytes if input_bytes else _MAX_TASK_BYTES
        ),
    }
    # AQE coalesces an aggregation's small shuffle partitions, but never splits the large ones.
    n_partitions = min(2 * input_bytes // SPLIT_BYTES, _MAX_PARTITIONS)
    if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            n_partitions
        )
    return session_defaults(spark, settings | small_file_settings(spark))


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the query plan's leaf nodes. The plan-level estimate is far too high for joins."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)
