"""Feed monitoring: file completeness, delivery latency and load reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import SECONDS_PER_HOUR
from tillroll.functions.file_names import base_name, is_csv
from tillroll.operators.quantiles import quantile, cumulative_value_counts
from tillroll.plans.feed.manifest import well_named_files
from tillroll.sources.sales import HEADER_LINE
from tillroll.sources.tables import read_table

# Size of the header-only file that a shop sends for an hour without sales.
HEADER_ONLY_BYTES = len(HEADER_LINE + "\r\n")


def hourly_coverage(listing: DataFrame) -> DataFrame:
    """For each hour with at least one file, count the shops that delivered and the known shops that did not."""
    files = well_named_files(listing)
    total_shops = files.agg(F.count_distinct("shop")).scalar()
    return (
        files.groupBy("file_hour")
        .agg(F.count("*").alias("n_files"), F.count_distinct("shop").alias("n_shops"))
        .withColumn("n_missing", total_shops - F.col("n_shops"))
        .withColumn("complete", F.expr("n_missing = 0"))
    )


def find_outages(listing: DataFrame) -> DataFrame:
    """Return each shop's ranges of consecutive hours without a file, between the archive's first and last hour.

    Gaps are detected by comparing consecutive deliveries, which avoids generating a row per missing hour.
    """
    hours = well_named_files(listing).selectExpr(
        "shop", f"unix_seconds(file_hour) div {SECONDS_PER_HOUR} AS hour"
    )
    period = hours.selectExpr("struct(min(hour) AS first, max(hour) AS last)").scalar()
    shop_window = Window.partitionBy("shop").orderBy("hour")
    preceding_gap = (
        "struct(coalesce(previous + 1, period.first) AS first, hour - 1 AS last)"
    )
    trailing_gap = (
        "struct(hour + 1 AS first, if(next IS NULL, period.last, hour) AS last)"
    )
    return (
        hours.distinct()
        .withColumns(
            {
                "previous": F.lag("hour").over(shop_window),
                "next": F.lead("hour").over(shop_window),
            }
        )
        .withColumn("period", period)
        .selectExpr("shop", f"inline(array({preceding_gap}, {trailing_gap}))")
        .where("first <= last")
        .selectExpr(
            "shop",
            f"timestamp_seconds(first * {SECONDS_PER_HOUR}) AS first_hour",
            f"timestamp_seconds(last * {SECONDS_PER_HOUR}) AS last_hour",
            "last - first + 1 AS n_hours",
        )
    )


def compute_delivery_latency(
    listing: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute latency statistics per shop, in seconds from the end of a file's hour to its arrival in the archive."""
    delay = f"(unix_micros(modified_at) - unix_micros(file_hour) - {SECONDS_PER_HOUR * 10**6}) / 1e6 AS delay"
    delays = well_named_files(listing).selectExpr("shop", delay)
    return (
        cumulative_value_counts(delays, ["shop"], "delay")
        .groupBy("shop")
        .agg(
            F.sum("n_values").alias("n_files"),
            F.expr(f"sum(if(delay > {late_after_seconds:d}, n_values, 0))").alias(
                "n_late"
            ),
            F.expr("sum(if(delay < 0, n_values, 0))").alias("n_early"),
            quantile("delay", 0.5).alias("median_delay"),
            quantile("delay", 0.95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def reconcile_archive(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return archived CSV files that contain data but have no loaded lines, or have loaded lines but no data."""
    loaded_counts = lines.groupBy(base_name("input_file").alias("file_name")).agg(
        F.count("*").alias("n_lines")
    )
    return (
        listing.where(is_csv())
        .join(loaded_counts, "file_name", "left")
        .where(f"(size_bytes > {HEADER_ONLY_BYTES}) = (n_lines IS NULL)")
        .selectExpr(
            "file_name",
            "if(n_lines IS NULL, 'not_loaded', 'archive_empty') AS problem",
            "size_bytes",
            "coalesce(n_lines, 0) AS n_lines",
        )
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many shops delivered a file each hour, and flag hours with missing shops."""
    return hourly_coverage(read_table(spark, data_dir, "archive_listing"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each shop's delivery gaps so that the missing files can be requested."""
    return find_outages(read_table(spark, data_dir, "archive_listing"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file delivery latency for each shop."""
    return compute_delivery_latency(read_table(spark, data_dir, "archive_listing"))


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the sales history and return the mismatched files."""
    return reconcile_archive(
        read_table(spark, data_dir, "archive_listing"),
        read_table(spark, data_dir, "order_lines"),
    )
