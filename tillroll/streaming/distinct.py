"""Streaming distinct counts: deduplicated order lines, and orders whose lines span multiple batches.

A duplicate can arrive arbitrarily late, so deduplication state can never expire. Using the state store would put
the full history on executor disks, and ``dropDuplicates`` would shuffle all duplicates of a row to a single task.
The state is stored in a table instead, and each batch reads only the period partitions its orders fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.dates import (
    SECONDS_PER_HOUR,
    Grain,
    parse_hour_prefix,
    starts_with_hour,
)
from tillroll.functions.order_ids import order_period
from tillroll.operators.seen_rows import SeenRows
from tillroll.operators.upsert import UpsertTable, sum_by_key
from tillroll.sinks.parquet_tables import resolve_partition_grain, replace_table
from tillroll.sinks.sql_tables import SqlTables, tables_for_run
from tillroll.sources.sales import LINE_FIELDS, SHOP_REVENUE_FIELDS
from tillroll.streaming.replay import BATCH_BYTES, Replay

DEDUPLICATED_UNITS_TABLE = "deduplicated_units"

_UNITS_SCHEMA = "product_id bigint, n_lines bigint, n_dropped bigint, total_amount bigint, part string"
_HOURLY_SCHEMA = (
    "shop_id string, order_hour timestamp, n_orders bigint, total_amount bigint, total_revenue double, "
    "n_late_lines bigint, order_ym string"
)


def _open_dedup_state(spark: SparkSession, path: str, grain: Grain) -> SeenRows:
    """Open the deduplication state table. ``grain`` is ignored if the table already exists."""
    grain = resolve_partition_grain(spark, path, grain)
    return SeenRows(spark, path, order_period(grain), grain.name, "order_id")


def maintain_deduplicated_units(
    sales: DataFrame, state_dir: str, tables: SqlTables, grain: Grain
) -> DataStreamWriter:
    """Maintain units sold per product, deduplicating lines that match on order id and all other fields.

    ``state_dir`` stores the deduplication state and the totals, and is tied to the stream's checkpoint.
    """
    seen_lines = _open_dedup_state(sales.sparkSession, f"{state_dir}/seen_lines", grain)
    totals = UpsertTable(
        sales.sparkSession, f"{state_dir}/units", _UNITS_SCHEMA, "part"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = seen_lines.add(
            batch_df.where("order_id IS NOT NULL").select(*LINE_FIELDS), batch_id
        )
        # Every line counts as one arrival. Lines without an order id are always kept, others only on first occurrence.
        arrivals = batch_df.selectExpr(
            "bigint(product_id)",
            "amount",
            "true AS arrived",
            "order_id IS NULL AS kept",
        )
        increments = (
            arrivals.union(
                new_lines.selectExpr("product_id", "amount", "false", "true")
            )
            .groupBy("product_id")
            .agg(
                F.expr("count_if(kept) AS n_lines"),
                F.expr("count_if(arrived) - count_if(kept) AS n_dropped"),
                F.expr("sum(if(kept, amount, NULL)) AS total_amount"),
            )
        )
        totals.upsert(
            increments.withColumn("part", F.lit("all")),
            sum_by_key("part", "product_id"),
            str(batch_id),
        )
        tables.replace(DEDUPLICATED_UNITS_TABLE, totals.read().drop("part"))

    return sales.writeStream.foreachBatch(process_batch)


def hourly_sales_table(spark: SparkSession, state_dir: str) -> UpsertTable:
    """Return the hourly shop sales table written by ``maintain_hourly_shop_sales``, partitioned by month."""
    return UpsertTable(spark, f"{state_dir}/shop_hours", _HOURLY_SCHEMA, "order_ym")


def maintain_hourly_shop_sales(
    sales: DataFrame, state_dir: str, grain: Grain
) -> DataStreamWriter:
    """Upsert order counts, units and revenue for each shop and hour of sale affected by a batch.

    A line is late if it arrived more than an hour after its order hour ended. Late lines still count toward the totals.
    ``state_dir`` stores the deduplication state and the output table, and is tied to the stream's checkpoint.
    """
    seen_orders = _open_dedup_state(
        sales.sparkSession, f"{state_dir}/seen_orders", grain
    )
    table = hourly_sales_table(sales.sparkSession, state_dir)
    late_cutoff_micros = (
        F.unix_micros(parse_hour_prefix("order_id")) + 2 * SECONDS_PER_HOUR * 10**6
    )
    aggregates = {
        "total_amount": F.sum("amount"),
        "total_revenue": F.sum("revenue"),
        "n_late_lines": F.count_if(F.unix_micros("arrived_at") > late_cutoff_micros),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_order = batch_df.groupBy("order_id", "shop_id").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        orders = replace_table(by_order, f"{state_dir}/latest_orders")
        new_orders = seen_orders.add(
            orders.select("order_id", "shop_id"), batch_id
        ).withColumn("is_new", F.lit(True))
        increments = (
            orders.unionByName(new_orders, allowMissingColumns=True)
            .groupBy("shop_id", F.substring("order_id", 1, 10).alias("hour"))
            .agg(
                F.count("is_new").alias("n_orders"),
                *(F.sum(name).alias(name) for name in aggregates),
            )
            .withColumns(
                {
                    "order_hour": parse_hour_prefix("hour"),
                    "order_ym": F.substring("hour", 1, 6),
                }
            )
        )
        table.upsert(
            increments.drop("hour"),
            sum_by_key("order_ym", "shop_id", "order_hour"),
            str(batch_id),
        )

    return sales.where(starts_with_hour("order_id")).writeStream.foreachBatch(
        process_batch
    )


def live_deduplicated_units(
    spark: SparkSession,
    data_dir: str,
    tables: SqlTables | None = None,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    grain: str = "month",
) -> DataFrame:
    """Replay the sales history through the deduplicated units job and return the final totals."""
    replay = Replay(spark, data_dir, output, batch_bytes)
    history = replay.sales(*LINE_FIELDS)
    with tables_for_run(spark, tables, output) as sink:
        replay.run(
            lambda sales: maintain_deduplicated_units(
                sales, replay.folder, sink, Grain.named(grain)
            ),
            history,
        )
        return sink.read(DEDUPLICATED_UNITS_TABLE)


def live_hourly_shop_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    grain: str = "month",
) -> DataFrame:
    """Replay the sales history through the hourly shop sales job and return the final table."""
    replay = Replay(spark, data_dir, output, batch_bytes)
    history = replay.sales(*SHOP_REVENUE_FIELDS)
    replay.run(
        lambda sales: maintain_hourly_shop_sales(
            sales, replay.folder, Grain.named(grain)
        ),
        history,
    )
    return hourly_sales_table(spark, replay.folder).read().drop("order_ym")
