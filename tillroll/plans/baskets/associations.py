"""Product associations: co-purchased pairs, frequent itemsets and the co-purchase graph."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.order_ids import identifies_order
from tillroll.operators.itemsets import (
    symmetrize_pairs,
    find_frequent_itemsets,
    count_items,
    deduplicate_baskets,
    count_narrow_pairs,
    count_pairs,
    count_partners,
    explode_wide_baskets,
)
from tillroll.operators.pagerank import pagerank
from tillroll.sources.sales import filter_sold_lines
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize


def build_order_baskets(lines: DataFrame) -> DataFrame:
    """Return one row per ``order_id``, with its distinct purchased products as a sorted ``items`` array.

    Products are deduplicated before the shuffle, so basket size is bounded by the product catalogue
    regardless of how many lines share an order id.
    """
    sold_lines = filter_sold_lines(lines).where(identifies_order())
    return sold_lines.groupBy("order_id").agg(
        F.expr("sort_array(collect_set(product_id)) AS items")
    )


def find_product_pairs(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return the product pairs in at least ``min_orders`` orders, with their support, confidences and lift."""
    baskets = deduplicate_baskets(build_order_baskets(lines))
    item_counts = count_items(baskets)
    return (
        count_pairs(baskets, min_orders)
        .toDF("product_a", "product_b", "n_orders")
        .join(item_counts.toDF("product_a", "with_a"), "product_a")
        .join(item_counts.toDF("product_b", "with_b"), "product_b")
        .selectExpr(
            "product_a",
            "product_b",
            "n_orders",
            f"n_orders / {baskets.total_weight} AS support",
            "n_orders / with_a AS confidence_ab",
            "n_orders / with_b AS confidence_ba",
            f"n_orders / with_a * {baskets.total_weight} / with_b AS lift",
        )
    )


def find_product_itemsets(
    lines: DataFrame, min_orders: int, min_share: float
) -> DataFrame:
    """Return itemsets of two or more products in at least ``min_orders`` orders and ``min_share`` of all orders.

    Each includes its highest-confidence association rule, with one product as consequent and the rest as antecedent.
    """
    baskets = deduplicate_baskets(build_order_baskets(lines))
    itemsets = find_frequent_itemsets(
        baskets,
        max(min_orders, math.ceil(Fraction(str(min_share)) * baskets.total_weight)),
    )
    return (
        itemsets.where("size(items) > 1")
        .selectExpr("items", "weight", "explode(items) AS member")
        .withColumn("others", F.expr("array_remove(items, member)"))
        .join(itemsets.toDF("others", "with_others"), "others")
        .groupBy("items", "weight")
        .agg(F.expr("min(struct(with_others, member)) AS rule"))
        .selectExpr(
            "array_join(items, ',') AS products",
            "size(items) AS set_size",
            "weight AS n_orders",
            "rule.member AS best_consequent",
            "weight / rule.with_others AS confidence",
        )
    )


def product_centrality(lines: DataFrame) -> DataFrame:
    """Compute product PageRank weighted by co-purchase count, without expanding wide baskets into pairs."""
    baskets = deduplicate_baskets(build_order_baskets(lines))
    pairs = materialize(count_narrow_pairs(baskets))
    memberships = explode_wide_baskets(baskets)
    cliques = (
        None if memberships is None else memberships.toDF("clique", "weight", "node")
    )
    scores = pagerank(
        symmetrize_pairs(pairs).toDF("node", "neighbour", "weight"), cliques
    ).toDF("product_id", "score")
    return (
        count_partners(pairs, memberships)
        .toDF("product_id", "n_neighbours")
        .join(scores, "product_id")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Find pairs of products that are ordered together."""
    return find_product_pairs(read_table(spark, data_dir, "order_lines"), min_orders)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Mine frequent product itemsets of any size."""
    return find_product_itemsets(
        read_table(spark, data_dir, "order_lines"), min_orders, min_share
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph to identify the core menu items."""
    return product_centrality(read_table(spark, data_dir, "order_lines"))
