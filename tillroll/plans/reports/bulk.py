"""Compute the results of multiple report calls in a single scan of the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import ranking_order, with_rank
from tillroll.plans.reports.calls import validate_calls
from tillroll.plans.reports.standard import report_subtotals
from tillroll.sources.sales import PRODUCT_COLUMNS, read_sales_history
from tillroll.sources.tables import read_table

# The (mode, period) keys of the reports that a subtotal contributes to. Mode a has no period.
_REPORT_KEYS_BY_SUBTOTAL = "if(shop_id IS NULL, map('a', '', 'b', order_ym, 'c', order_year), map('d', order_ym))"


def compute_bulk_reports(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the report rows for every valid call, tagged with its ``call_id``. Invalid calls produce no rows.

    Each report is computed once, regardless of how many calls request it. A call may request any K, so all rows
    are ranked and then filtered to each call's top K.
    """
    valid_calls = validate_calls(calls).where("outcome = 'ok'").fillna({"period": ""})
    reports = (
        report_subtotals(sales)
        .select(
            "*", F.explode(F.expr(_REPORT_KEYS_BY_SUBTOTAL)).alias("mode", "period")
        )
        .where("period IS NOT NULL")
        .groupBy("mode", "period", *PRODUCT_COLUMNS, "shop_id")
        .agg(
            F.expr("sum(amount) FILTER (WHERE mode IN ('a', 'b'))").alias(
                "total_amount"
            ),
            F.expr("sum(revenue) FILTER (WHERE mode IN ('c', 'd'))").alias(
                "total_revenue"
            ),
        )
    )
    return (
        with_rank(
            reports,
            ["mode", "period"],
            ranking_order("total_amount", [*PRODUCT_COLUMNS, "shop_id"]),
            "position",
        )
        .join(valid_calls, ["mode", "period"])
        .where("k IS NULL OR position <= k")
        .select("call_id", *PRODUCT_COLUMNS, "shop_id", "total_amount", "total_revenue")
    )


def report_calls_in_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stored report calls against the sales history in one job."""
    return compute_bulk_reports(
        read_table(spark, data_dir, "report_calls"), read_sales_history(spark, data_dir)
    )
