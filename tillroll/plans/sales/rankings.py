"""Product rankings beyond the standard top K: by month, by shop and by share of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_month_index, starts_with_month
from tillroll.functions.money import exact_revenue
from tillroll.operators.ranking import (
    ranking_order,
    top_k_per_group,
    with_rank,
    with_running_totals,
)
from tillroll.sources.sales import PRODUCT_COLUMNS, filter_by_year, read_sales_history
from tillroll.workspace import checkpoint

# A product qualifies for a class if the cumulative revenue share of higher-ranked products is below the threshold.
CLASS_A_SHARE = 0.8
CLASS_B_SHARE = 0.95


def monthly_best_sellers(sales: DataFrame, k: int) -> DataFrame:
    """Return each month's ``k`` best sellers with their previous calendar month's rank, even outside the top ``k``."""
    totals = (
        sales.where(starts_with_month("order_id"))
        .groupBy("order_ym", *PRODUCT_COLUMNS)
        .agg(F.sum("amount").alias("total_amount"))
    )
    prev_month_window = (
        Window.partitionBy(*PRODUCT_COLUMNS)
        .orderBy(parse_month_index("order_ym"))
        .rangeBetween(-1, -1)
    )
    return (
        with_rank(
            totals, ["order_ym"], ranking_order("total_amount", PRODUCT_COLUMNS), "rank"
        )
        .selectExpr(
            "order_ym", "int(rank) AS product_rank", *PRODUCT_COLUMNS, "total_amount"
        )
        .withColumn("previous_rank", F.max("product_rank").over(prev_month_window))
        .where(F.col("product_rank") <= k)
    )


def shop_best_sellers(sales: DataFrame, k: int) -> DataFrame:
    """Return each shop's ``k`` best sellers with their chain-wide rank."""
    order = ranking_order("total_amount", PRODUCT_COLUMNS)
    shop_totals = checkpoint(
        sales.groupBy("shop_id", *PRODUCT_COLUMNS).agg(
            F.sum("amount").alias("total_amount")
        )
    )
    chain_totals = shop_totals.groupBy(*PRODUCT_COLUMNS).agg(
        F.sum("total_amount").alias("total_amount")
    )
    # A struct join key is null-safe, so rows with a null product id or name still match.
    join_key = F.struct(*PRODUCT_COLUMNS).alias("product")
    return (
        top_k_per_group(shop_totals, ["shop_id"], order, k, "product_rank")
        .select("*", join_key)
        .join(
            with_rank(chain_totals, [], order, "chain_rank").select(
                join_key, "chain_rank"
            ),
            "product",
        )
        .selectExpr(
            "shop_id",
            "product_rank",
            *PRODUCT_COLUMNS,
            "total_amount",
            "int(chain_rank) AS chain_rank",
        )
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank the products with positive revenue and classify them as A, B or C by cumulative revenue share.

    Revenue is summed in decimals, so that equal totals tie and a sale and its return cancel to exactly 0.
    """
    revenue_expr = "coalesce(double(sum(exact)), 0) + coalesce(sum(revenue) FILTER (WHERE exact IS NULL), 0)"
    totals = (
        sales.where("product_id IS NOT NULL")
        .withColumn("exact", exact_revenue())
        .groupBy("product_id")
        .agg(F.expr(revenue_expr).alias("total_revenue"))
        .where("total_revenue > 0")
    )
    order = ranking_order("total_revenue", ["product_id"])
    # Round so that floating-point error cannot push a share that is exactly on a class threshold just below it.
    preceding_share = "round((revenue_so_far - total_revenue) / revenue_in_group, 13)"
    return with_running_totals(
        totals, [], order, products=F.lit(1), revenue=F.col("total_revenue")
    ).selectExpr(
        "product_id",
        "total_revenue",
        "int(products_so_far) AS product_rank",
        "revenue_so_far / revenue_in_group AS cumulative_share",
        f"""CASE WHEN {preceding_share} < {CLASS_A_SHARE} THEN 'A'
                 WHEN {preceding_share} < {CLASS_B_SHARE} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def top_products_every_month(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Rank each month's best sellers and include their rank in the previous month."""
    return monthly_best_sellers(read_sales_history(spark, data_dir), k)


def top_products_per_shop(
    spark: SparkSession, data_dir: str, k: int = 10, year: str = "2021"
) -> DataFrame:
    """Rank each shop's best sellers for a year and include their chain-wide rank."""
    return shop_best_sellers(
        filter_by_year(read_sales_history(spark, data_dir), year), k
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, year: str = "2021"
) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of a year's revenue."""
    return abc_classes(filter_by_year(read_sales_history(spark, data_dir), year))
