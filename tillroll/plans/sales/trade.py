"""Per-shop sales metrics: basket size, order value and hourly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    parse_day_prefix,
    parse_hour_of_day,
    starts_with_hour,
)
from tillroll.functions.order_ids import is_well_formed, extract_order_shop
from tillroll.operators.quantiles import median, cumulative_value_counts
from tillroll.operators.ranking import ranking_order
from tillroll.sources.sales import read_sales_history


def aggregate_valid_orders(sales: DataFrame) -> DataFrame:
    """Return one row per well-formed order id, with its ``shop``, ``order_ym``, ``value`` and ``n_products``."""
    # collect_set is bounded by the product catalog size and needs one shuffle, whereas a distinct count needs two.
    return (
        sales.where(is_well_formed())
        .groupBy("order_id")
        .agg(
            F.sum("revenue").alias("value"),
            F.size(F.collect_set("product_id")).alias("n_products"),
        )
        .withColumns(
            {"shop": extract_order_shop(), "order_ym": F.substring("order_id", 1, 6)}
        )
    )


def order_statistics(sales: DataFrame) -> DataFrame:
    """Compute the order count, mean basket size, and mean and exact median order value per shop and month."""
    group_keys = ["shop", "order_ym"]
    count_exprs = [
        F.count("*").alias("n_orders"),
        F.sum("n_products").alias("n_products"),
    ]
    return (
        cumulative_value_counts(
            aggregate_valid_orders(sales), group_keys, "value", *count_exprs
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n_orders) AS n_orders"),
            F.expr("sum(n_products) / sum(n_orders) AS avg_products"),
            F.expr("try_divide(sum(value * n_values), sum(n_values)) AS avg_value"),
            median("value").alias("median_value"),
        )
    )


def weekly_profile(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by shop, weekday (Monday is 1) and hour, flagging each day's peak hour."""
    peak_window = Window.partitionBy("shop_id", "weekday").orderBy(
        *ranking_order("n_orders", ["hour_of_day"])
    )
    return (
        sales.where(starts_with_hour("order_id"))
        .groupBy("shop_id", "order_id")
        .agg(F.sum("amount").alias("amount"), F.sum("revenue").alias("revenue"))
        .withColumn("weekday", F.weekday(parse_day_prefix("order_id")) + 1)
        .withColumn("hour_of_day", parse_hour_of_day("order_id"))
        .groupBy("shop_id", "weekday", "hour_of_day")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("amount").alias("total_amount"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumn("is_peak", F.row_number().over(peak_window) == 1)
    )


def basket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's monthly order count, basket size and order value."""
    return order_statistics(read_sales_history(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's demand by weekday and hour, for staff planning."""
    return weekly_profile(read_sales_history(spark, data_dir))
