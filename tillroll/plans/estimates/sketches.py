"""Distinct counts, quantiles and heavy hitters from sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.order_ids import is_well_formed, extract_order_shop
from tillroll.plans.baskets.associations import build_order_baskets
from tillroll.sinks.parquet_tables import replace_table
from tillroll.sources.sales import read_sales_history
from tillroll.workspace import create_scratch_folder

# HyperLogLog with 2^13 registers takes at most 8 kB and has a standard error of 1.2%.
HLL_LOG_REGISTERS = 13

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's order count.
QUANTILE_ACCURACY = 1000

# Per-task sketches are merged in two stages, so that no single task has to read them all.
_SKETCHES_PER_MERGE = 256


def build_monthly_order_sketches(sales: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of order ids per product and month. Sketches from later loads can be appended."""
    # Hash the ids first because the sketch ignores empty strings.
    return (
        sales.where("order_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("product_id", "order_ym")
        .agg(
            F.hll_sketch_agg(F.xxhash64("order_id"), HLL_LOG_REGISTERS).alias("sketch")
        )
    )


def estimate_order_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each product's distinct order count by month, by year and overall, using only the sketches."""
    periods_expr = "stack(3, 'month', order_ym, 'year', left(order_ym, 4), 'all', 'all') AS (period_level, period)"
    return (
        sketches.selectExpr("product_id", periods_expr, "sketch")
        .groupBy("product_id", "period_level", "period")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_orders"))
    )


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per shop, plus a chain-wide row with a null shop."""
    return (
        sales.where(is_well_formed())
        .groupBy("order_id")
        .agg(F.sum("revenue").alias("value"))
        .where("value IS NOT NULL")
        .withColumn("shop", extract_order_shop())
        .rollup("shop")
        .agg(
            F.count("*").alias("n_orders"),
            F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "q"
            ),
        )
        .selectExpr("shop", "n_orders", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_frequent_baskets(lines: DataFrame, min_share: float) -> DataFrame:
    """Return the complete baskets that account for at least ``min_share`` of orders with two or more products.

    A frequent-items sketch avoids shuffling the long tail of rare baskets. Its count error is under a quarter
    of the threshold, so every basket above the threshold is reported and none below half of it.
    """
    # The sketch undercounts by at most 3.5 / max_items_tracked of all orders.
    max_items_tracked = math.ceil(16 / min_share)
    sketches = (
        build_order_baskets(lines)
        .where("size(items) > 1")
        .selectExpr(
            "array_join(items, ',') AS basket",
            f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS tasks",
        )
        .groupBy("tasks")
        .agg(
            F.expr("count(*) AS n_orders"),
            F.expr(f"approx_top_k_accumulate(basket, {max_items_tracked}) AS sketch"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / min_share)})"
    # Combining sketches fails on empty input; grouping by a constant returns no rows instead.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(F.sum("n_orders").alias("n_orders"), F.expr(top_k_expr).alias("counted"))
        .selectExpr("inline(counted) AS (basket, approx_orders)", "n_orders")
        .where(F.col("approx_orders") >= F.col("n_orders") * (0.75 * min_share))
    )


def approx_orders_per_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an HLL sketch per product and month, and use them to estimate distinct orders per product."""
    sketches = build_monthly_order_sketches(read_sales_history(spark, data_dir))
    return estimate_order_counts(
        replace_table(
            sketches, output or create_scratch_folder(spark, "order-sketches")
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each shop and for the chain."""
    return order_value_quantiles(read_sales_history(spark, data_dir))


def approx_frequent_baskets(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequently ordered complete baskets, as candidates for set meals."""
    return find_frequent_baskets(read_sales_history(spark, data_dir), min_share)
