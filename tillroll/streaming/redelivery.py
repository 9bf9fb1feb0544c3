"""Streaming aggregates over a feed in which a redelivered file supersedes its previous version.

Subtracting a superseded file's contribution would leave floating-point error and stale groups. Instead,
subtotals are stored per file-period partition and recomputed for the partitions that a batch affects.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.dates import Grain
from tillroll.functions.file_names import file_period, is_csv, shop_id
from tillroll.operators.upsert import UpsertTable, filter_latest_version
from tillroll.plans.reports.serving import publish_subtotals, read_result_tables
from tillroll.plans.reports.standard import report_subtotals
from tillroll.plans.warehouse.file_store import DELIVERY_ORDER
from tillroll.sinks.parquet_tables import (
    rebalance_for_write,
    resolve_partition_grain,
    replace_partitions,
)
from tillroll.sinks.sql_tables import SqlTables, tables_for_run
from tillroll.sources.files import parse_files
from tillroll.sources.sales import SHOP_REVENUE_FIELDS, enrich
from tillroll.streaming.replay import BATCH_BYTES, Replay

CORRECTED_REVENUE_TABLE = "corrected_revenue_per_shop"

_FILE_VERSION = ("file_period", "file_name", "version")
_MIN_TIMESTAMP = -(2**62)


@dataclass(frozen=True)
class _VersionedFiles:
    """Stores the rows of each file's latest version in ``folder/current`` and subtotals in ``folder/subtotals``."""

    spark: SparkSession
    folder: str
    grain: Grain
    summarise: Callable[[DataFrame], DataFrame]

    def apply(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch, recompute subtotals for the affected partitions, and return all subtotals."""
        current = UpsertTable(
            self.spark,
            f"{self.folder}/current",
            changes.schema,
            "file_period",
            self.grain.name,
        )
        affected_partitions = current.upsert(
            changes,
            lambda existing, new: filter_latest_version(
                existing.unionByName(new), "file_name", "version"
            ),
            str(batch_id),
        )
        subtotals = self.summarise(current.read(affected_partitions))
        replace_partitions(
            rebalance_for_write(subtotals, "file_period"),
            f"{self.folder}/subtotals",
            "file_period",
        )
        return self.spark.read.schema(subtotals.schema).parquet(
            f"{self.folder}/subtotals"
        )


def maintain_delivered_reports(
    deliveries: DataFrame, state_dir: str, tables: SqlTables, grain: Grain
) -> DataStreamWriter:
    """Maintain the four serving tables from a stream of deliveries, using the latest delivery per file name.

    Current lines are stored in ``state_dir/current``. ``state_dir`` is tied to the stream's checkpoint, so a new
    checkpoint needs a new directory. ``grain`` is ignored if the state already exists.
    """
    grain = resolve_partition_grain(
        deliveries.sparkSession, f"{state_dir}/current", grain
    )

    def compute_subtotals(current: DataFrame) -> DataFrame:
        return report_subtotals(enrich(current, "file_name"), "file_period", "is_line")

    files = _VersionedFiles(
        deliveries.sparkSession, state_dir, grain, compute_subtotals
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = parse_files(batch_df, _FILE_VERSION).withColumn("is_line", F.lit(True))
        # Add a marker row per delivery so that a file with no lines still supersedes its previous version.
        changes = lines.unionByName(
            batch_df.selectExpr(*_FILE_VERSION, "false AS is_line"),
            allowMissingColumns=True,
        )
        publish_subtotals(files.apply(changes, batch_id).where("is_line"), tables)

    metadata_columns = {
        "version": F.expr(DELIVERY_ORDER),
        "file_period": file_period("file_name", grain),
    }
    return (
        deliveries.where(is_csv())
        .withColumns(metadata_columns)
        .writeStream.foreachBatch(process_batch)
    )


def maintain_corrected_shop_revenue(
    sales: DataFrame, state_dir: str, tables: SqlTables, grain: Grain
) -> DataStreamWriter:
    """Maintain monthly shop revenue from a stream of enriched lines with a ``resent`` flag.

    A resent file supersedes the original and any earlier resent version, regardless of how their lines are
    ordered or split across batches. ``state_dir`` stores the current totals per file and is tied to the
    stream's checkpoint. ``grain`` is ignored if the state already exists.
    """
    grain = resolve_partition_grain(sales.sparkSession, f"{state_dir}/current", grain)
    aggregates = [
        F.sum("n_lines").alias("n_lines"),
        F.sum("total_revenue").alias("total_revenue"),
    ]

    def compute_subtotals(current: DataFrame) -> DataFrame:
        return current.groupBy(
            "file_period", "order_ym", shop_id("file_name").alias("shop_id")
        ).agg(*aggregates)

    files = _VersionedFiles(sales.sparkSession, state_dir, grain, compute_subtotals)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = F.expr(
            f"if(resent, unix_micros(arrived_at), {_MIN_TIMESTAMP}) AS version"
        )
        changes = (
            batch_df.groupBy(
                F.col("input_file").alias("file_name"), version, "order_ym"
            )
            .agg(F.count("*").alias("n_lines"), F.sum("revenue").alias("total_revenue"))
            .withColumn("file_period", file_period("file_name", grain))
        )
        totals = (
            files.apply(changes, batch_id)
            .groupBy("order_ym", "shop_id")
            .agg(*aggregates)
        )
        tables.replace(CORRECTED_REVENUE_TABLE, totals)

    return sales.writeStream.foreachBatch(process_batch)


def feed_to_result_tables(
    spark: SparkSession,
    data_dir: str,
    tables: SqlTables | None = None,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    grain: str = "month",
) -> DataFrame:
    """Replay the stored deliveries through the full pipeline and return the four resulting serving tables."""
    replay = Replay(spark, data_dir, output, batch_bytes)
    history = replay.stream("file_deliveries")
    with tables_for_run(spark, tables, output) as sink:
        replay.run(
            lambda feed: maintain_delivered_reports(
                feed, replay.folder, sink, Grain.named(grain)
            ),
            history,
        )
        return read_result_tables(sink)


def live_corrected_shop_revenue(
    spark: SparkSession,
    data_dir: str,
    tables: SqlTables | None = None,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    grain: str = "month",
) -> DataFrame:
    """Replay the sales history together with the resent files and return the final monthly shop revenue."""
    replay = Replay(spark, data_dir, output, batch_bytes)
    partition_grain = Grain.named(grain)
    original = replay.sales(*SHOP_REVENUE_FIELDS).withColumn("resent", F.lit(False))
    resent = replay.sales(*SHOP_REVENUE_FIELDS, table="resent_lines").withColumn(
        "resent", F.lit(True)
    )
    history = original.unionByName(resent)
    with tables_for_run(spark, tables, output) as sink:
        replay.run(
            lambda sales: maintain_corrected_shop_revenue(
                sales, replay.folder, sink, partition_grain
            ),
            history,
        )
        return sink.read(CORRECTED_REVENUE_TABLE)
