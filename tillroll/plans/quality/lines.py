"""Data quality checks for missing, invalid and late-arriving sales data, and its impact on reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_month_prefix, starts_with_month, utc_hour
from tillroll.operators.quantiles import median, cumulative_value_counts
from tillroll.sources.sales import read_sales_history
from tillroll.sources.tables import read_table

_QUALITY_CHECKS = {
    "n_no_product": "product_id IS NULL OR product_name IS NULL",
    "n_no_revenue": "amount IS NULL OR price IS NULL OR discount IS NULL",
    "n_returns": "amount < 0",
    "n_zero_amount": "amount = 0",
    "n_bad_price": "price <= 0",
    "n_bad_discount": "discount < 0 OR discount > 100",
}


def count_quality_issues(sales: DataFrame) -> DataFrame:
    """Count the lines with each type of missing or out-of-range value, per shop and month."""
    issue_counts = [
        F.expr(f"count(if({condition}, 1, NULL)) AS {name}")
        for name, condition in _QUALITY_CHECKS.items()
    ]
    return sales.groupBy("shop_id", "order_ym").agg(
        F.count("*").alias("n_lines"), *issue_counts
    )


def find_price_violations(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the shop-product pairs where the product is not on the menu or was sold outside its price range."""
    return (
        sales.where("product_id IS NOT NULL AND price IS NOT NULL")
        .join(
            menu.selectExpr("product_id", "min_price", "max_price", "true AS listed"),
            "product_id",
            "left",
        )
        .groupBy("shop_id", "product_id")
        .agg(
            F.expr("count(listed) > 0 AS on_menu"),
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(price < min_price) AS n_below"),
            F.expr("count_if(price > max_price) AS n_above"),
            F.expr("min(price) AS lowest_price"),
            F.expr("max(price) AS highest_price"),
        )
        .where("NOT on_menu OR n_below > 0 OR n_above > 0")
    )


def estimate_missing_revenue(sales: DataFrame) -> DataFrame:
    """Estimate the revenue of lines with a missing price or discount, per shop and month.

    A missing discount is imputed as 0, and a missing price as the product's median price in that month.
    """
    # Revenue is linear in the price, so incomplete lines can be aggregated before their price is imputed.
    paid_units = "amount * (1 - coalesce(discount, 0) / 100)"
    incomplete_totals = (
        sales.where("amount IS NOT NULL AND (price IS NULL OR discount IS NULL)")
        .groupBy("shop_id", "order_ym", "product_id")
        .agg(
            F.expr("count(*) AS n_gaps"),
            F.expr("count(price) AS n_priced"),
            F.expr(f"sum({paid_units} * price) AS priced_revenue"),
            F.expr(f"sum({paid_units}) FILTER (WHERE price IS NULL) AS unpriced_units"),
        )
    )
    priced_sales = sales.where("product_id IS NOT NULL AND price IS NOT NULL")
    # A struct join key is null-safe, so rows with a null month still match.
    join_key = F.struct("product_id", "order_ym").alias("key")
    cumulative_counts = cumulative_value_counts(
        priced_sales, ["product_id", "order_ym"], "price"
    )
    median_prices = cumulative_counts.groupBy(join_key).agg(
        median("price").alias("usual")
    )
    imputed = "unpriced_units * usual"
    return (
        incomplete_totals.select("*", join_key)
        .join(median_prices, "key", "left")
        .groupBy("shop_id", "order_ym")
        .agg(
            F.expr("sum(n_gaps) AS n_gaps"),
            F.expr("sum(if(usual IS NULL, n_priced, n_gaps)) AS n_filled"),
            F.expr(
                f"sum(coalesce(priced_revenue + {imputed}, priced_revenue, {imputed})) AS estimated_revenue"
            ),
        )
    )


def restatements(sales: DataFrame) -> DataFrame:
    """Split each shop's monthly revenue into revenue known at month close and late-arriving revenue.

    A month closes when its last hour's files are due, at 01:00 UTC on the first of the next month.
    """
    closed_at = utc_hour(F.add_months(parse_month_prefix("order_ym"), 1), F.lit(1))
    return (
        sales.where(starts_with_month("order_id"))
        .withColumn("late", F.col("arrived_at") > closed_at)
        .groupBy("order_ym", "shop_id")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(late) AS n_late_lines"),
            F.expr(
                "coalesce(sum(revenue) FILTER (WHERE NOT late), 0) AS revenue_at_close"
            ),
            F.expr("coalesce(sum(revenue) FILTER (WHERE late), 0) AS late_revenue"),
            F.expr("coalesce(sum(revenue), 0) AS final_revenue"),
        )
    )


def line_quality_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per shop and month, the values that the reports silently skip or accept without validation."""
    return count_quality_issues(read_sales_history(spark, data_dir))


def menu_price_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where shops charge outside the allowed price range or sell products that are not on the menu."""
    return find_price_violations(
        read_sales_history(spark, data_dir),
        read_table(spark, data_dir, "menu_products"),
    )


def missing_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue omitted from the reports because of missing prices or discounts."""
    return estimate_missing_revenue(read_sales_history(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each shop's monthly revenue changed after month close."""
    return restatements(read_sales_history(spark, data_dir))
