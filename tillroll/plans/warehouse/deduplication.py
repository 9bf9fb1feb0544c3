"""Deduplication of sales lines that a till recorded twice or that were redelivered in a duplicate file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import finite_or_null
from tillroll.sinks.parquet_tables import replace_table, auto_size_tasks
from tillroll.sources.sales import LINE_FIELDS, read_sales_history, with_derived_columns
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, create_scratch_folder


def drop_copies(lines: DataFrame) -> DataFrame:
    """Deduplicate on all six sales fields, keeping the earliest line and the occurrence count as ``n_copies``.

    Lines with a null order id may be distinct sales, so all are retained. Using an aggregation reduces even
    very large duplicate groups before the shuffle. It sorts each task's rows, so for a large table, write the
    result inside ``auto_size_tasks``.
    """
    dedup_keys = ["order_id", "product_id", "product_name", "amount"]
    deduped = (
        lines.where("order_id IS NOT NULL")
        .groupBy(*dedup_keys, finite_or_null("price"), finite_or_null("discount"))
        .agg(
            F.expr("min(struct(arrived_at, input_file, price, discount)) AS earliest"),
            F.count("*").alias("n_copies"),
        )
        .select(*dedup_keys, "earliest.*", "n_copies")
    )
    null_id_lines = lines.where("order_id IS NULL")
    return null_id_lines.selectExpr(
        *LINE_FIELDS, "input_file", "arrived_at", "1L AS n_copies"
    ).unionByName(deduped)


def measure_duplicate_impact(sales: DataFrame) -> DataFrame:
    """Compute reported lines and revenue per month and shop, and how much of each ``drop_copies`` would remove."""
    # Count every line as a duplicate, then subtract the deduplicated lines. Only the latter need a line-level shuffle.
    deduped = with_derived_columns(drop_copies(sales)).withColumn("sign", F.lit(-1))
    return (
        sales.withColumn("sign", F.lit(1))
        .unionByName(deduped, allowMissingColumns=True)
        .groupBy("order_ym", "shop_id", "revenue")
        .agg(F.expr("count_if(sign > 0) AS n_lines"), F.sum("sign").alias("n_copies"))
        .groupBy("order_ym", "shop_id")
        .agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("sum(n_copies) AS n_copied_lines"),
            F.expr("sum(n_lines * revenue) AS reported_revenue"),
            F.expr("sum(n_copies * revenue) AS copied_revenue"),
        )
    )


def deduplicate_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated sales history."""
    lines = read_table(spark, data_dir, "order_lines")
    with auto_size_tasks(lines):
        return replace_table(
            drop_copies(lines),
            output or create_scratch_folder(spark, "deduplicated-lines"),
        )


def copied_revenue_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate lines and files inflate each shop's monthly revenue."""
    sales = read_sales_history(spark, data_dir)
    with auto_size_tasks(sales):
        return materialize(measure_duplicate_impact(sales))
