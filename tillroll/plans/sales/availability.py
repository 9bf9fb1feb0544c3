"""Product availability analyses: assortment gaps and likely stock-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import starts_with_month
from tillroll.sources.sales import read_sales_history, with_order_day
from tillroll.sources.tables import read_table
from tillroll.workspace import checkpoint


def find_unsold_common_products(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Find, per month and open shop, the menu products that it did not sell but at least half of the open shops did.

    Each shop's product set is subtracted from the month's common products, so only the missing ones are exploded.
    Both sets are bounded by the size of the menu.
    """
    shop_products = checkpoint(
        sales.where("amount > 0 AND shop_id != ''")
        .where(starts_with_month("order_id"))
        .join(
            menu.selectExpr("product_id", "product_id AS menu_product"),
            "product_id",
            "left",
        )
        .groupBy("order_ym", "shop_id")
        .agg(F.collect_set("menu_product").alias("sold"))
    )
    common_products = (
        shop_products.select("order_ym", F.explode("sold").alias("product_id"))
        .groupBy("order_ym", "product_id")
        .agg(F.count("*").alias("n_shops_selling"))
        .join(
            shop_products.groupBy("order_ym").agg(F.count("*").alias("n_shops_open")),
            "order_ym",
        )
        .where("2 * n_shops_selling >= n_shops_open")
    )
    return (
        shop_products.join(
            common_products.groupBy("order_ym").agg(
                F.collect_list("product_id").alias("staples")
            ),
            "order_ym",
        )
        .selectExpr(
            "order_ym", "shop_id", "explode(array_except(staples, sold)) AS product_id"
        )
        .join(common_products, ["order_ym", "product_id"])
        .join(menu, "product_id")
        .select(
            "order_ym",
            "shop_id",
            "product_id",
            "product_name",
            "n_shops_selling",
            "n_shops_open",
        )
    )


def find_sales_gaps(
    sales: DataFrame, min_gap_days: int = 7, min_sales_day_ratio: float = 0.25
) -> DataFrame:
    """Find runs of consecutive trading days on which a shop had no sales of a product that it regularly sells.

    A product is regular in a shop if it sells there on at least ``min_sales_day_ratio`` of the trading days.
    """
    sold_product = "if(amount > 0, product_id, NULL) AS product_id"
    activity = checkpoint(
        with_order_day(sales)
        .selectExpr("shop_id", "order_day", sold_product)
        .distinct()
    )
    shop_window = Window.partitionBy("shop_id")
    trading_days = (
        activity.select("shop_id", "order_day")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(shop_window.orderBy("order_day")),
                "n_trading": F.count("*").over(shop_window),
            }
        )
    )
    product_window = Window.partitionBy("shop_id", "product_id")
    day_window = product_window.orderBy("order_day")
    return (
        activity.where("product_id IS NOT NULL")
        .join(trading_days, ["shop_id", "order_day"])
        .select(
            "shop_id",
            "product_id",
            F.col("order_day").alias("last_sold"),
            F.lead("order_day").over(day_window).alias("next_sold"),
            (F.lead("day_no").over(day_window) - F.expr("day_no + 1L")).alias(
                "n_dry_days"
            ),
            (
                F.count("*").over(product_window)
                >= F.col("n_trading") * min_sales_day_ratio
            ).alias("regular"),
        )
        .where(f"regular AND n_dry_days >= {min_gap_days:d}")
        .drop("regular")
    )


def unsold_menu_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the menu products that a shop did not sell in a month although at least half of the open shops did."""
    return find_unsold_common_products(
        read_sales_history(spark, data_dir),
        read_table(spark, data_dir, "menu_products"),
    )


def product_sales_droughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stock-outs from gaps in a shop's sales of a product that it regularly sells."""
    return find_sales_gaps(read_sales_history(spark, data_dir))
