"""Streaming alerts for stale shop feeds and prices outside the menu's range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.dates import SECONDS_PER_HOUR
from tillroll.plans.feed.manifest import well_named_files
from tillroll.sinks.sql_tables import SqlTables, tables_for_run
from tillroll.sources.tables import read_table
from tillroll.streaming.replay import BATCH_BYTES, Replay
from tillroll.streaming.runner import publish_complete_totals

SHOP_STATUS_TABLE = "shop_feed_status"


def maintain_shop_status(
    listing: DataFrame, tables: SqlTables, stale_after_hours: int = 2
) -> DataStreamWriter:
    """Track each shop's latest delivered hour and its lag behind the most up-to-date shop.

    All shops are re-evaluated after every micro-batch, because a shop with a stale feed has no rows in the batch.
    """
    files = well_named_files(listing)
    latest_by_shop = files.groupBy("shop").agg(
        F.count("*").alias("n_files"), F.max("file_hour").alias("last_hour")
    )

    def publish_status(shops: DataFrame) -> None:
        lag_seconds = F.unix_seconds(
            shops.agg(F.max("last_hour")).scalar()
        ) - F.unix_seconds("last_hour")
        status = shops.withColumn(
            "hours_behind", (lag_seconds / SECONDS_PER_HOUR).cast("long")
        )
        tables.replace(
            SHOP_STATUS_TABLE,
            status.withColumn("silent", F.col("hours_behind") >= stale_after_hours),
        )

    return publish_complete_totals(latest_by_shop, publish_status)


def detect_price_alerts(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the batch or streaming lines priced outside their product's range, with the violated limit."""
    return (
        sales.join(menu.select("product_id", "min_price", "max_price"), "product_id")
        .where("price < min_price OR price > max_price")
        .selectExpr(
            "order_id",
            "shop_id",
            "product_id",
            "price",
            "if(price < min_price, min_price, max_price) AS price_limit",
            "if(price < min_price, 'below', 'above') AS alert",
            "arrived_at",
        )
    )


def write_price_alerts(
    sales: DataFrame, menu: DataFrame, path: str
) -> DataStreamWriter:
    """Append each alert to a Parquet table exactly once. The table is tied to the stream's checkpoint."""
    return (
        detect_price_alerts(sales, menu)
        .writeStream.format("parquet")
        .option("path", path)
    )


def live_silent_shops(
    spark: SparkSession,
    data_dir: str,
    tables: SqlTables | None = None,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the archive listing through the feed freshness check, and return each shop's final status."""
    replay = Replay(spark, data_dir, output, batch_bytes)
    listing_stream = replay.stream("archive_listing", ["file_name"], "modified_at")
    with tables_for_run(spark, tables, output) as output_tables:
        replay.run(
            lambda listing: maintain_shop_status(listing, output_tables), listing_stream
        )
        return output_tables.read(SHOP_STATUS_TABLE)


def live_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the sales history through the price check, and return all resulting alerts."""
    replay = Replay(spark, data_dir, output, batch_bytes)
    alerts_path = f"{replay.folder}/alerts"
    menu = read_table(spark, data_dir, "menu_products")
    sales_stream = replay.sales("order_id", "input_file", "product_id", "price")
    replay.run(lambda sales: write_price_alerts(sales, menu, alerts_path), sales_stream)
    return spark.read.schema(detect_price_alerts(sales_stream, menu).schema).parquet(
        alerts_path
    )
