"""Helpers for starting and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.filesystem import HadoopPath
from tillroll.session import session_defaults
from tillroll.workspace import cached

# A streaming job defines the transformations and sink. The caller chooses the source and trigger.
StreamingJob = Callable[[DataFrame], DataStreamWriter]

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per rename to check
# for symlinks. A plain rename is equally atomic there.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# Up to this row count, aggregating and sorting in a single task is faster than setting up a shuffle.
_SMALL_TOTALS_THRESHOLD = 100_000


def start(
    job: StreamingJob,
    source: DataFrame,
    checkpoint_dir: str,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Start or resume a job, triggering every ``trigger_seconds``. By default, process all available data and stop."""
    spark = source.sparkSession
    writer = job(source).option("checkpointLocation", checkpoint_dir)
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
        )
    checkpoint_conf = (
        _CHECKPOINT_MANAGER_SETTINGS
        if HadoopPath(spark, checkpoint_dir).is_mounted()
        else {}
    )
    with session_defaults(spark, stream_settings(spark) | checkpoint_conf):
        return writer.start()


def stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return streaming settings. Late data is never dropped, so state has no watermark and must stay off-heap."""
    prefix = "spark.sql.streaming.stateStore"
    return {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop the query after the current batch finishes. Stopping immediately is safe but wastes that batch's work."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        query.awaitTermination(0.05)
    query.stop()


def publish_complete_totals(
    totals: DataFrame, publish: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Pass the complete streaming aggregate to ``publish`` after each batch. The callback must overwrite its output."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Without caching, every action on the batch would update the streaming state again.
        with cached(batch_df):
            publish(
                batch_df.coalesce(1)
                if batch_df.count() <= _SMALL_TOTALS_THRESHOLD
                else batch_df
            )

    return totals.writeStream.outputMode("complete").foreachBatch(process_batch)
