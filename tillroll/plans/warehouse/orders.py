"""The order-level table derived from sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.order_ids import decode_order_id
from tillroll.sinks.parquet_tables import replace_table
from tillroll.sources.sales import line_totals, read_sales_history
from tillroll.workspace import create_scratch_folder


def summarise_orders(sales: DataFrame) -> DataFrame:
    """Return one row per order id with its size and value, plus hour, shop and sequence number for well-formed ids.

    An id such as ``VOID`` can appear in any number of files, so files are counted by grouping instead of collecting.
    """
    measures = {
        "n_lines": "sum(n_lines) FILTER (WHERE of_file)",
        "n_products": "count(product_id)",
        "n_files": "count(input_file)",
        "total_amount": "sum(total_amount) FILTER (WHERE of_file)",
        "total_revenue": "sum(total_revenue) FILTER (WHERE of_file)",
    }
    return (
        sales.where("order_id IS NOT NULL")
        .groupingSets(
            [["order_id", "product_id"], ["order_id", "input_file"]],
            "order_id",
            "product_id",
            "input_file",
        )
        .agg(*line_totals(), F.expr("grouping(input_file) = 0 AS of_file"))
        .groupBy("order_id")
        .agg(*(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in measures.items()))
        .withColumn("decoded", decode_order_id())
        .select("order_id", "decoded.*", *measures)
    )


def order_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per order, with its hour, shop, size and value."""
    orders = summarise_orders(read_sales_history(spark, data_dir))
    return replace_table(orders, output or create_scratch_folder(spark, "orders"))
