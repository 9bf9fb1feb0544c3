"""Schemas and readers for the source Parquet tables, each stored as ``<name>.parquet`` in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = (
    "order_id string, product_id bigint, product_name string, amount int, price double, discount double, "
    "input_file string, arrived_at timestamp"
)
_FILES_SCHEMA = "file_name string, modified_at timestamp, content string"

SCHEMAS = {
    "order_lines": _LINES_SCHEMA,
    "resent_lines": _LINES_SCHEMA,
    "shop_files": _FILES_SCHEMA,
    "drifted_files": _FILES_SCHEMA,
    "file_deliveries": f"delivery_id bigint, {_FILES_SCHEMA}, arrived_at timestamp",
    "archive_listing": "file_name string, size_bytes bigint, modified_at timestamp",
    "menu_products": "product_id bigint, product_name string, min_price double, max_price double",
    "report_calls": "call_id bigint, args array<string>",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``. The explicit schema avoids inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_file_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with one file per row, repartitioning it if it has fewer partitions than cores.

    Each row holds many lines of highly compressed text, so the table's size understates its processing cost.
    """
    files = read_table(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        files.repartition(n_cores, "file_name")
        if files.rdd.getNumPartitions() < n_cores
        else files
    )
