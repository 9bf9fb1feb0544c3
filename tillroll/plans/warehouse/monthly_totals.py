"""A summary table by month, shop and product, maintained with upserts so reports avoid rescanning the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import starts_with_month
from tillroll.operators.arrivals import load_conditions
from tillroll.operators.upsert import UpsertTable
from tillroll.sources.sales import PRODUCT_COLUMNS, combined_totals, line_totals
from tillroll.streaming.replay import BATCH_BYTES, REPLAY_LOADS, Replay
from tillroll.workspace import create_scratch_folder

_KEY = ("order_ym", "shop_id", *PRODUCT_COLUMNS)
_SCHEMA = (
    "order_ym string, shop_id string, product_id bigint, product_name string, n_lines bigint, "
    "total_amount bigint, total_revenue double, last_arrived_at timestamp, month string"
)


class MonthlyTotals:
    """The monthly summary table. Each load rewrites only the affected month partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _SCHEMA, "month")

    def apply_load(self, sales: DataFrame, load_id: str) -> None:
        """Aggregate enriched lines into the summary, skipping a ``load_id`` that has already been applied."""
        # Route malformed order ids to a single partition, regardless of how many distinct prefixes they have.
        month = F.when(starts_with_month("order_ym"), F.col("order_ym")).otherwise(
            "other"
        )
        totals = (
            sales.withColumn("product_id", F.col("product_id").cast("long"))
            .groupBy(*_KEY)
            .agg(*line_totals(), F.max("arrived_at").alias("last_arrived_at"))
        )
        self._table.upsert(totals.withColumn("month", month), _merge_totals, load_id)

    def catch_up(
        self, data_dir: str, batch_bytes: int = BATCH_BYTES, n_loads: int = REPLAY_LOADS
    ) -> None:
        """Apply all unprocessed lines from ``order_lines``, regardless of arrival time.

        Lines are read in micro-batches of up to roughly ``batch_bytes``, each split into loads by arrival time.
        The streaming checkpoint tracks progress, so rerunning resumes an interrupted run.
        """

        def apply_batch(sales: DataFrame, batch_id: int) -> None:
            for load_index, condition in enumerate(
                load_conditions(sales, "arrived_at", n_loads)
            ):
                self.apply_load(
                    sales.where(condition), f"batch-{batch_id}-load-{load_index}"
                )

        replay = Replay(
            self._table.spark,
            data_dir,
            f"{self._table.path}/_replay",
            batch_bytes,
            min_batches=1,
        )
        replay.run(
            lambda sales: sales.writeStream.foreachBatch(apply_batch), replay.sales()
        )

    def read(self) -> DataFrame:
        """Return one row per month, shop and product, with its totals and ``last_arrived_at``."""
        return self._table.read().drop("month")

    def as_sales(self) -> DataFrame:
        """Return the summary with the schema expected by the four standard reports."""
        return self.read().selectExpr(
            *_KEY,
            "left(order_ym, 4) AS order_year",
            "total_amount AS amount",
            "total_revenue AS revenue",
        )


def _merge_totals(stored: DataFrame, load: DataFrame) -> DataFrame:
    last_arrived_at = F.max("last_arrived_at").alias("last_arrived_at")
    return (
        stored.unionByName(load)
        .groupBy(*_KEY, "month")
        .agg(*combined_totals(), last_arrived_at)
    )


def incremental_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update the month, shop and product summary from the sales history."""
    summary = MonthlyTotals(
        spark, output or create_scratch_folder(spark, "monthly-totals")
    )
    summary.catch_up(data_dir, batch_bytes)
    return summary.read()
