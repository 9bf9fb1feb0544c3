"""Analyses of the impact of prices and discounts on revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import starts_with_month
from tillroll.sources.sales import month_key, read_sales_history, filter_sold_lines

_GROSS = "amount * price"
_DISCOUNT_AMOUNT = "amount * price * discount / 100"


def _filter_priced_sales(sales: DataFrame) -> DataFrame:
    return filter_sold_lines(sales).where("price IS NOT NULL AND discount IS NOT NULL")


def discount_levels(sales: DataFrame) -> DataFrame:
    """Compute the discount cost and the lift in units per line over no discount, per product and discount level."""
    baseline_units = F.expr("max(if(discount = 0, total_amount / n_lines, NULL))").over(
        Window.partitionBy("product_id")
    )
    return (
        _filter_priced_sales(sales)
        .groupBy("product_id", "discount")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("sum(amount) AS total_amount"),
            F.expr(f"sum({_GROSS}) AS gross_revenue"),
            F.expr(f"sum({_DISCOUNT_AMOUNT}) AS discount_given"),
        )
        .withColumn("unit_lift", F.expr("total_amount / n_lines") / baseline_units)
    )


def revenue_bridge(sales: DataFrame, before: str, after: str) -> DataFrame:
    """Decompose each product's revenue change between two months into volume, price and discount effects.

    The effects sum to the change. For a product sold in only one of the months, all of the gross change is volume.
    """
    months = {"before": month_key(before), "after": month_key(after)}
    month_flags = {
        period: F.col("order_id").startswith(month) for period, month in months.items()
    }
    aggregations = [
        F.expr(f"sum(if({period}, {expr}, 0)) AS {metric}_{period}")
        for period in months
        for metric, expr in (
            ("units", "amount"),
            ("gross", _GROSS),
            ("given", _DISCOUNT_AMOUNT),
        )
    ]
    baseline_price = "if(units_after > 0, try_divide(gross_before, units_before), NULL)"
    return (
        _filter_priced_sales(sales)
        .withColumns(month_flags)
        .where("before OR after")
        .groupBy("product_id")
        .agg(*aggregations)
        .selectExpr(
            "product_id",
            "gross_before - given_before AS revenue_before",
            "gross_after - given_after AS revenue_after",
            f"coalesce((units_after - units_before) * {baseline_price}, gross_after - gross_before) AS volume_effect",
            f"coalesce(gross_after - units_after * {baseline_price}, 0) AS price_effect",
            "given_before - given_after AS discount_effect",
        )
    )


def price_index(sales: DataFrame) -> DataFrame:
    """Compute each shop's monthly gross revenue divided by the value of the same units at chain-wide mean prices."""
    chain_window = Window.partitionBy("order_ym", "product_id")
    return (
        filter_sold_lines(sales)
        .where("price > 0")
        .where(starts_with_month("order_id"))
        .groupBy("shop_id", "order_ym", "product_id")
        .agg(F.sum("amount").alias("units"), F.expr(f"sum({_GROSS}) AS gross"))
        .withColumn(
            "chain_price",
            F.sum("gross").over(chain_window) / F.sum("units").over(chain_window),
        )
        .groupBy("shop_id", "order_ym")
        .agg(
            F.count("*").alias("n_products"),
            F.expr("try_divide(sum(gross), sum(units * chain_price)) AS price_index"),
        )
    )


def discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost and unit lift of each discount level per product."""
    return discount_levels(read_sales_history(spark, data_dir))


def price_volume_bridge(
    spark: SparkSession, data_dir: str, before: str = "2021-01", after: str = "2021-02"
) -> DataFrame:
    """Attribute each product's revenue change between two months to volume, price and discount."""
    return revenue_bridge(read_sales_history(spark, data_dir), before, after)


def shop_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's monthly prices with the chain-wide mean for the same products."""
    return price_index(read_sales_history(spark, data_dir))
