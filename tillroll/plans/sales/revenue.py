"""Revenue time series. Lines are aggregated first, so window functions run over days, months or shops."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_month_index, starts_with_month
from tillroll.sources.sales import (
    filter_by_date_range,
    combined_totals,
    line_totals,
    read_sales_history,
    with_order_day,
)

# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin (1993).
MAD_SCALE = 0.6745
OUTLIER_SCORE = 3.5


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Aggregate totals by month, year and all time, with and without the shop and product dimensions.

    The twelve grouping sets are computed from totals pre-aggregated at the finest grain, not from individual lines.
    """
    dimensions = ["order_year", "order_ym", "shop_id", "product_id"]
    grouping_sets = [
        [*period, *shop, *product]
        for period in ([], ["order_year"], ["order_ym"])
        for shop in ([], ["shop_id"])
        for product in ([], ["product_id"])
    ]
    level = "CASE WHEN grouping(order_ym) = 0 THEN 'month' WHEN grouping(order_year) = 0 THEN 'year' ELSE 'all' END"
    return (
        sales.groupBy("order_ym", "shop_id", "product_id")
        .agg(*line_totals())
        .withColumn("order_year", F.substring("order_ym", 1, 4))
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            F.expr(f"{level} AS period_level"),
            F.expr("grouping(shop_id) = 0 AS by_shop"),
            F.expr("grouping(product_id) = 0 AS by_product"),
            *combined_totals(),
        )
        .selectExpr(
            "period_level",
            "by_shop",
            "by_product",
            "coalesce(order_ym, order_year) AS period",
            "shop_id",
            "product_id",
            "n_lines",
            "total_amount",
            "total_revenue",
        )
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute each shop's monthly revenue, share of chain revenue, and month-over-month and year-over-year ratios.

    A ratio is null unless its denominator is positive; a month without lines never falls back to an earlier one.
    """
    month_window = Window.partitionBy("shop_id").orderBy(parse_month_index("order_ym"))
    denominator_windows = {
        "chain_share": Window.partitionBy("order_ym"),
        "month_ratio": month_window.rangeBetween(-1, -1),
        "year_ratio": month_window.rangeBetween(-12, -12),
    }
    return (
        sales.where(starts_with_month("order_id"))
        .groupBy("shop_id", "order_ym")
        .agg(F.sum("revenue").alias("total_revenue"))
        .withColumns(
            {
                name: F.sum("total_revenue").over(window)
                for name, window in denominator_windows.items()
            }
        )
        .withColumns(
            {
                name: F.expr(f"total_revenue / if({name} > 0, {name}, NULL)")
                for name in denominator_windows
            }
        )
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Sum ``revenue`` for each ``shop_id`` and ``order_day`` with lines. The sum is null if all values are null."""
    return (
        with_order_day(sales)
        .groupBy("shop_id", "order_day")
        .agg(F.sum("revenue").alias("revenue"))
    )


def daily_series(sales: DataFrame, year: int) -> DataFrame:
    """Build zero-filled daily revenue for shops active in a year, with 7-day moving average and month-to-date total."""
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    lookback_start = year_start - timedelta(days=6)
    day_window = Window.partitionBy("shop_id").orderBy("order_day")
    month_to_date_window = Window.partitionBy("shop_id", F.month("order_day")).orderBy(
        "order_day"
    )
    return (
        daily_revenue(filter_by_date_range(sales, lookback_start, year_end))
        .groupBy("shop_id")
        .agg(
            F.expr("map_from_entries(collect_list((order_day, revenue))) AS takings"),
            F.max("order_day").alias("latest"),
        )
        .where(f"latest >= DATE '{year_start}'")
        .withColumn(
            "order_day",
            F.expr(f"explode(sequence(DATE '{lookback_start}', DATE '{year_end}'))"),
        )
        .selectExpr(
            "shop_id", "order_day", "coalesce(takings[order_day], 0) AS revenue"
        )
        .withColumn("avg_7d", F.sum("revenue").over(day_window.rowsBetween(-6, 0)) / 7)
        .where(f"order_day >= DATE '{year_start}'")
        .withColumn("month_to_date", F.sum("revenue").over(month_to_date_window))
    )


def find_outlier_days(sales: DataFrame, min_days: int = 8) -> DataFrame:
    """Find the days on which a shop's revenue was an outlier relative to its median for that weekday.

    The score uses the median absolute deviation (MAD), which is robust to the outliers themselves.
    """
    weekday_window = Window.partitionBy("shop_id", "weekday")
    return (
        daily_revenue(sales)
        .where("revenue IS NOT NULL")
        .withColumn("weekday", F.weekday("order_day"))
        .withColumns(
            {
                "usual_revenue": F.median("revenue").over(weekday_window),
                "n_days": F.count("*").over(weekday_window),
            }
        )
        .withColumn(
            "deviation",
            F.expr("median(abs(revenue - usual_revenue))").over(weekday_window),
        )
        # Floating-point sums depend on summation order, so ignore deviations that are only rounding error.
        .where(f"n_days >= {min_days:d} AND deviation > 1e-13 * abs(usual_revenue)")
        .withColumn(
            "score",
            F.expr(f"try_divide({MAD_SCALE}D * (revenue - usual_revenue), deviation)"),
        )
        .where(f"abs(score) > {OUTLIER_SCORE}")
        .select("shop_id", "order_day", "revenue", "usual_revenue", "score")
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard cube of units and revenue by period, shop and product."""
    return revenue_cube(read_sales_history(spark, data_dir))


def shop_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's monthly revenue with its share of chain revenue and its growth ratios."""
    return monthly_growth(read_sales_history(spark, data_dir))


def shop_daily_revenue(
    spark: SparkSession, data_dir: str, year: str = "2021"
) -> DataFrame:
    """Return each shop's daily revenue for a year, filling missing days with 0."""
    return daily_series(read_sales_history(spark, data_dir), int(year))


def unusual_shop_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a shop's revenue was an outlier for that shop and weekday."""
    return find_outlier_days(read_sales_history(spark, data_dir))
