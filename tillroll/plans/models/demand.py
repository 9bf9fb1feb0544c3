"""Demand forecasting per shop and product, where most products have intermittent demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.models.peaks import PEAK_MULTIPLE, daily_outlier_cap
from tillroll.sources.sales import read_sales_history, filter_sold_lines, with_order_day
from tillroll.workspace import checkpoint, materialize

# Exponential decay half-lives in days: one for a shop's or product's current volume, and one for a shop's
# preference for a product, which changes more slowly.
VOLUME_HALF_LIFE = 21
PREFERENCE_HALF_LIFE = 120

# Pseudo-count added to both the observed and expected units when computing their ratio.
PRIOR_UNITS = 4


def smooth_demand(sales: DataFrame, smoothing: float) -> DataFrame:
    """Estimate daily demand with Croston's method: smoothed demand size divided by smoothed demand interval.

    The recurrence is unrolled into a weighted sum, which avoids looping over each shop's products.
    """
    recency_window = Window.partitionBy("shop_id", "product_id").orderBy(
        F.desc("order_day")
    )
    weight = f"if(previous_day IS NULL, 1, {smoothing!r}D) * pow({1 - smoothing!r}D, recency - 1)"
    return (
        with_order_day(filter_sold_lines(sales))
        .groupBy("shop_id", "product_id", "order_day")
        .agg(F.sum("amount").alias("units"))
        .withColumn("recency", F.row_number().over(recency_window))
        .withColumn("previous_day", F.lead("order_day").over(recency_window))
        .groupBy("shop_id", "product_id")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("max(order_day) AS last_day"),
            F.expr(f"sum({weight} * units) AS smoothed_size"),
            F.expr(
                f"sum({weight} * coalesce(datediff(order_day, previous_day), 1)) AS smoothed_interval"
            ),
        )
        .withColumn("daily_demand", F.expr("smoothed_size / smoothed_interval"))
    )


def forecast_week(
    sales: DataFrame, start: date, peak_multiple: float = PEAK_MULTIPLE
) -> DataFrame:
    """Return forecast and actual units for the seven days from ``start``, training only on earlier days.

    The result has one row per shop and product with a sale in the previous two months. The forecast multiplies
    the shop's current daily units, the product's current chain-wide share, and the shop's lift for the product
    (units sold relative to those expected for a shop of its size). This pooling makes it possible to
    forecast a product that a shop sells only once a month.
    """
    shop_products = checkpoint(
        _decayed_units(with_order_day(filter_sold_lines(sales)), start, peak_multiple)
    )
    decay = f"{0.5 ** (1 / VOLUME_HALF_LIFE)!r}D"
    shop_stats = shop_products.groupBy("shop_id").agg(
        F.expr(
            f"try_divide(sum(recent) * (1 - {decay}), 1 - pow({decay}, max(days_known))) AS shop_daily"
        ),
        F.expr("sum(lasting) AS shop_lasting"),
    )
    product_stats = (
        shop_products.groupBy("product_id")
        .agg(F.sum("recent").alias("recent"), F.sum("lasting").alias("lasting"))
        .withColumn(
            "chain",
            shop_products.selectExpr(
                "struct(sum(recent) AS recent, sum(lasting) AS lasting)"
            ).scalar(),
        )
        .selectExpr("*", "try_divide(lasting, chain.lasting) AS share")
        .selectExpr(
            "product_id",
            "share",
            f"{_shrunk_ratio('recent', 'chain.recent * share')} AS momentum",
        )
    )
    forecast = f"7 * shop_daily * share * momentum * {_shrunk_ratio('lasting', 'shop_lasting * share')}"
    return (
        shop_products.where("current")
        .join(shop_stats, "shop_id")
        .join(product_stats, "product_id")
        .selectExpr(
            "shop_id", "product_id", f"{forecast} AS forecast_amount", "actual_amount"
        )
    )


def _shrunk_ratio(observed_units: str, expected_units: str) -> str:
    """Build SQL for the observed-to-expected ratio, shrunk toward 1 when both values are small."""
    return f"({observed_units} + {PRIOR_UNITS}) / ({expected_units} + {PRIOR_UNITS})"


def _decayed_units(
    sold_lines: DataFrame, start: date, peak_multiple: float
) -> DataFrame:
    """Per shop and product, sum the decayed past units for both half-lives and the forecast week's actual units."""
    outlier_days = materialize(
        sold_lines.where(f"order_day < DATE '{start}'")
        .groupBy("shop_id", "order_day")
        .agg(F.sum("amount").alias("units"))
        .withColumn(
            "credible_share", daily_outlier_cap("units", peak_multiple) / F.col("units")
        )
        .where("credible_share < 1")
    )
    training_units = "if(age >= 0, amount * coalesce(credible_share, 1), NULL)"
    return (
        sold_lines.join(outlier_days, ["shop_id", "order_day"], "left")
        .withColumn("age", F.expr(f"datediff(DATE '{start}', order_day) - 1"))
        .groupBy("shop_id", "product_id")
        .agg(
            F.expr(
                f"sum({training_units} * pow(0.5, age / {VOLUME_HALF_LIFE})) AS recent"
            ),
            F.expr(
                f"sum({training_units} * pow(0.5, age / {PREFERENCE_HALF_LIFE})) AS lasting"
            ),
            F.expr("max(age) + 1 AS days_known"),
            F.expr(
                f"bool_or(age >= 0 AND order_day >= add_months(DATE '{start}', -2)) AS current"
            ),
            F.expr("sum(if(age BETWEEN -7 AND -1, amount, 0)) AS actual_amount"),
        )
    )


def smoothed_product_demand(
    spark: SparkSession, data_dir: str, smoothing: float = 0.1
) -> DataFrame:
    """Estimate each shop's current daily demand for each product, including slow-moving ones."""
    return smooth_demand(read_sales_history(spark, data_dir), smoothing)


def shop_product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-01-01",
    peak_multiple: float = PEAK_MULTIPLE,
) -> DataFrame:
    """Forecast one week of unit sales per shop and product for stock replenishment."""
    return forecast_week(
        read_sales_history(spark, data_dir), date.fromisoformat(start), peak_multiple
    )
