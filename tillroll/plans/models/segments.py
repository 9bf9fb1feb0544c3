"""Shop segmentation by k-means clustering of hourly order distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_hour_of_day
from tillroll.functions.order_ids import is_well_formed, extract_order_shop
from tillroll.operators.kmeans import cluster
from tillroll.sources.tables import read_table
from tillroll.workspace import checkpoint


def build_trading_profiles(lines: DataFrame, min_orders: int) -> DataFrame:
    """Build a ``features`` vector of 24 hourly order shares for each ``shop`` with at least ``min_orders`` orders."""
    return (
        lines.where(is_well_formed())
        .select("order_id")
        .distinct()
        .groupBy(
            extract_order_shop().alias("shop"),
            parse_hour_of_day("order_id").alias("hour"),
        )
        .count()
        .groupBy("shop")
        .agg(
            F.sum("count").alias("n_orders"),
            F.expr("map_from_entries(collect_list((hour, count))) AS by_hour"),
        )
        .where(F.col("n_orders") >= min_orders)
        .selectExpr(
            "shop",
            "n_orders",
            "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / n_orders) AS features",
        )
    )


def segment_shops(lines: DataFrame, n_segments: int, min_orders: int) -> DataFrame:
    """Assign each shop a ``segment``, numbered from 1 by lowest shop id, and its ``distance`` to the centroid."""
    clustered = cluster(
        checkpoint(build_trading_profiles(lines, min_orders)), "shop", n_segments
    )
    sorted_clusters = (
        clustered.groupBy("cluster")
        .agg(F.min("shop").alias("lowest"))
        .selectExpr("sort_array(collect_list(struct(lowest, cluster))).cluster")
    )
    segment = F.array_position(sorted_clusters.scalar(), F.col("cluster")).cast("int")
    return clustered.select("shop", "n_orders", segment.alias("segment"), "distance")


def shop_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 4, min_orders: int = 30
) -> DataFrame:
    """Cluster shops into segments by their distribution of orders over the hours of the day."""
    return segment_shops(
        read_table(spark, data_dir, "order_lines"), n_segments, min_orders
    )
