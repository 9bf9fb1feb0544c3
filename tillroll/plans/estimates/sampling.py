"""Deterministic order-level sampling, for exploring a sales history too large for ad hoc scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.order_ids import identifies_order
from tillroll.sinks.parquet_tables import replace_table
from tillroll.sources.sales import enrich
from tillroll.sources.tables import read_table
from tillroll.workspace import create_scratch_folder


def _is_sampled(share: float) -> Column:
    """Return a sampling predicate that hashes only the order id, so it is stable across lines and reruns."""
    if not 0 < share <= 1:
        raise ValueError(
            f"The sampled share must be above 0 and at most 1, but is {share}."
        )
    return F.expr(
        f"shiftrightunsigned(xxhash64(order_id), 11) < {round(share * 2**53)}"
    )


def sample_orders(lines: DataFrame, share: float) -> DataFrame:
    """Sample about ``share`` of the orders in full, without a shuffle. Smaller samples are subsets of larger ones."""
    return lines.where(_is_sampled(share) & identifies_order())


def estimate_revenue(lines: DataFrame, sample: DataFrame, share: float) -> DataFrame:
    """Return monthly total and sampled order counts, with revenue extrapolated from the sample."""
    monthly_order_counts = (
        lines.where(identifies_order())
        .select("order_id")
        .distinct()
        .groupBy(F.substring("order_id", 1, 6).alias("order_ym"))
        .agg(F.count("*").alias("n_orders"))
    )
    estimates = (
        enrich(sample)
        .groupBy("order_ym")
        .agg(
            F.count_distinct("order_id").alias("n_sampled"),
            (F.sum("revenue") / share).alias("estimated_revenue"),
        )
    )
    return monthly_order_counts.join(estimates, "order_ym", "left").fillna(0)


def sampled_revenue_estimate(
    spark: SparkSession, data_dir: str, share: float = 0.1, output: str | None = None
) -> DataFrame:
    """Write a deterministic sample of whole orders and estimate monthly revenue from it."""
    lines = read_table(spark, data_dir, "order_lines")
    sample = replace_table(
        sample_orders(lines, share),
        output or create_scratch_folder(spark, "sampled-lines"),
    )
    return estimate_revenue(lines, sample, share)
