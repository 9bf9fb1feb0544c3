"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import table
from tillroll.operators.ranking import ranking_order, top_k_per_group, with_rank
from tillroll.plans.warehouse.deduplication import drop_copies
from tillroll.sources.sales import read_sales_history
from tillroll.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, typical, plan_of):
    plan = plan_of(drop_copies(read_table(spark, typical, "order_lines")))
    assert "partial_min" in plan and "Window" not in plan


def test_top_k_per_group_applies_limit_before_shuffle(spark, typical, plan_of):
    top_k_df = top_k_per_group(
        read_sales_history(spark, typical),
        ["shop_id"],
        ranking_order("amount", []),
        10,
        "rank",
    )
    assert re.search(r"row_number\(\), 10, Partial", plan_of(top_k_df))


def test_skewed_group_is_ranked_across_multiple_partitions(spark, no_shortcuts):
    ranked_df = with_rank(
        spark.range(80_000).withColumn("key", F.lit("hot")), ["key"], ["id"], "rank"
    )
    partition_counts = (
        ranked_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("rank") == F.col("id") + 1))
        .collect()
    )
    assert sum(n for _, n in partition_counts) == 80_000 and len(partition_counts) > 3
