"""Loading the shop files as sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sinks.landing import land_files
from tillroll.sources.csv_folder import load_sales
from tillroll.sources.sales import LINE_FIELDS
from tillroll.sources.tables import read_file_table
from tillroll.workspace import create_scratch_folder


def restore_shop_folder(
    spark: SparkSession, data_dir: str, table: str = "shop_files"
) -> str:
    """Extract a file table to a scratch folder and return its path, for jobs that read from folders."""
    folder = create_scratch_folder(spark, "shop-files")
    land_files(read_file_table(spark, data_dir, table), folder)
    return folder


def load_shop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored shop files as typed lines, each with its month, year, file, shop and revenue."""
    sales = load_sales(spark, restore_shop_folder(spark, data_dir))
    return sales.select(
        *LINE_FIELDS, "order_ym", "order_year", "file_name", "shop_id", "revenue"
    )
