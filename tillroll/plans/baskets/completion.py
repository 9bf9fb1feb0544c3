"""Basket completion: recommend products at checkout based on the basket's contents.

For each product, the model stores how likely other products are to be bought with it. A candidate's score is
its maximum score over the products in the basket, falling back to its overall popularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.itemsets import (
    symmetrize_pairs,
    count_irregular_pairs,
    count_items,
    deduplicate_baskets,
    explode_wide_baskets,
)
from tillroll.operators.ranking import top_k_per_group, with_rank
from tillroll.plans.baskets.associations import build_order_baskets
from tillroll.sinks.parquet_tables import replace_table
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, create_scratch_folder

# Smoothing prior: add this many average pseudo-orders per product, so rare products cannot produce high scores.
PRIOR_ORDERS = 20

_TYPICAL_BASKET_SIZE = 16
_SCORE = (
    f"(weight + {PRIOR_ORDERS} * popularity) / (n_orders + {PRIOR_ORDERS}) AS score"
)
_MEMBERSHIP_COLUMN_TYPES = {
    "wide_basket": "string",
    "weight": "long",
    "n_orders": "long",
    "popularity": "double",
}


def train(baskets: DataFrame) -> DataFrame:
    """Build a model with one row per ``given`` product and ``partner``, with a ``score`` and a 1-based ``rank``.

    Rows with a null ``given`` rank all products by popularity.

    Pairs that occur only in one wide basket share the same count, so they are not stored. Instead, each product in
    that basket has a membership row with ``given``, ``wide_basket``, its popularity ``rank`` and the score inputs.
    """
    distinct_baskets = deduplicate_baskets(baskets)
    item_stats = count_items(distinct_baskets).selectExpr("item", "weight AS n_orders")
    item_stats = item_stats.withColumn(
        "popularity", F.col("n_orders") / distinct_baskets.total_weight
    )
    rules = (
        symmetrize_pairs(count_irregular_pairs(distinct_baskets))
        .join(item_stats.drop("popularity"), "item")
        .join(item_stats.selectExpr("item AS partner", "popularity"), "partner")
        .selectExpr("item AS given", "partner", _SCORE)
        .union(item_stats.selectExpr("NULL", "item", "popularity"))
    )
    rules = with_rank(rules, ["given"], [F.desc("score"), "partner"], "rank")
    memberships = explode_wide_baskets(distinct_baskets)
    if memberships is None:
        return rules.withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in _MEMBERSHIP_COLUMN_TYPES.items()
            }
        )
    memberships = memberships.join(item_stats, "item").withColumnsRenamed(
        {"item": "given", "basket": "wide_basket"}
    )
    memberships = with_rank(
        memberships.select("given", *_MEMBERSHIP_COLUMN_TYPES),
        ["wide_basket"],
        [F.desc("popularity"), "given"],
        "rank",
    )
    return rules.unionByName(memberships, allowMissingColumns=True)


def suggest(baskets: DataFrame, model: DataFrame, k: int) -> DataFrame:
    """Add ``suggestions``: the top ``k`` products not already in ``items``, best first. Rows must be distinct.

    Each of a basket's top ``k`` is among the top ``k`` candidates of one of its products, so the rest are pruned.
    Typical baskets therefore need only the top of each ranking, while rare large ones read as many ranks as needed.
    """
    is_typical_size = F.size("items") <= _TYPICAL_BASKET_SIZE
    rules = model.where("wide_basket IS NULL").drop(*_MEMBERSHIP_COLUMN_TYPES)
    memberships = model.where("wide_basket IS NOT NULL").select(
        "given", "rank", *_MEMBERSHIP_COLUMN_TYPES
    )
    typical_suggestions = _suggest_from_top_partners(
        baskets.where(is_typical_size), rules, memberships, k
    )
    return typical_suggestions.union(
        _suggest_from_rules(baskets.where(~is_typical_size), rules, memberships, k)
    )


def _as_partners(memberships: DataFrame) -> DataFrame:
    return memberships.selectExpr(
        "wide_basket", "rank", "given AS partner", "weight", "popularity"
    )


def _suggest_from_top_partners(
    baskets: DataFrame, rules: DataFrame, memberships: DataFrame, k: int
) -> DataFrame:
    max_rank = _TYPICAL_BASKET_SIZE + k
    membership_candidates = (
        memberships.select("wide_basket", "given", "n_orders")
        .join(_as_partners(memberships).where(F.col("rank") <= max_rank), "wide_basket")
        .selectExpr("given", "partner", _SCORE)
    )
    candidates = (
        rules.where(F.col("rank") <= max_rank)
        .drop("rank")
        .unionByName(membership_candidates)
    )
    candidates = candidates.groupBy("given", "partner").agg(
        F.max("score").alias("score")
    )
    top_partners = top_k_per_group(
        candidates, ["given"], [F.desc("score"), "partner"], max_rank, "rank"
    ).groupBy("given")
    top_partners = materialize(
        top_partners.agg(
            F.expr("sort_array(collect_list(struct(-score AS cost, partner))) AS head")
        )
    )
    popular_products = (
        top_partners.where("given IS NULL")
        .agg(F.flatten(F.collect_list("head")))
        .scalar()
    )

    def build_top_k_expr(candidates_column: str) -> str:
        return f"slice(filter({candidates_column}, offer -> NOT array_contains(items, offer.partner)), 1, {k:d})"

    return (
        baskets.withColumn("given", F.explode_outer("items"))
        .join(top_partners, "given", "left")
        .groupBy(*baskets.columns)
        .agg(F.expr(f"flatten(collect_list({build_top_k_expr('head')})) AS offers"))
        .withColumn("popular", popular_products)
        .withColumn(
            "offers", F.expr(f"sort_array(offers || {build_top_k_expr('popular')})")
        )
        .selectExpr(
            *baskets.columns,
            f"slice(array_distinct(offers.partner), 1, {k:d}) AS suggestions",
        )
    )


def _suggest_from_rules(
    baskets: DataFrame, rules: DataFrame, memberships: DataFrame, k: int
) -> DataFrame:
    keyed_baskets = materialize(
        baskets.withColumn("basket", F.expr("sha2(string(items), 256)"))
    )
    distinct_baskets = keyed_baskets.selectExpr(
        "basket", "items", f"size(items) + {k:d}L AS depth"
    ).distinct()
    basket_items = distinct_baskets.selectExpr(
        "basket", "depth", "explode(items) AS given"
    )
    rule_candidates = basket_items.join(rules, "given").where("rank <= depth")
    popularity_candidates = distinct_baskets.selectExpr(
        "basket", "explode(sequence(1L, depth)) AS rank"
    ).join(rules.where("given IS NULL"), "rank")
    # Among items that belong to the same wide basket, the least ordered gives every partner its highest score.
    membership_candidates = (
        basket_items.join(memberships, "given")
        .groupBy("basket", "wide_basket")
        .agg(F.min("n_orders").alias("n_orders"), (F.count("*") + k).alias("depth"))
        .withColumn("rank", F.expr("explode(sequence(1L, depth))"))
        .join(_as_partners(memberships), ["wide_basket", "rank"])
        .selectExpr("basket", "partner", _SCORE)
    )
    candidates = (
        rule_candidates.unionByName(popularity_candidates, allowMissingColumns=True)
        .unionByName(membership_candidates, allowMissingColumns=True)
        .groupBy("basket", "partner")
        .agg(F.max("score").alias("score"))
        .join(
            basket_items.selectExpr("basket", "given AS partner"),
            ["basket", "partner"],
            "left_anti",
        )
    )
    top_candidates = top_k_per_group(
        candidates, ["basket"], [F.desc("score"), "partner"], k, "place"
    ).groupBy("basket")
    suggestions = top_candidates.agg(
        F.expr(
            "sort_array(collect_list(struct(place, partner))).partner AS suggestions"
        )
    )
    return keyed_baskets.join(suggestions, "basket", "left").selectExpr(
        *baskets.columns, "nvl(suggestions, array()) AS suggestions"
    )


def backtest(
    lines: DataFrame, model_path: str, test_from_year: int, k: int
) -> DataFrame:
    """Train and save a model on orders before ``test_from_year``, then predict one held-out product per test order.

    The order id's last three digits select the held-out product, so the test set is deterministic.
    """
    is_training = F.col("order_id") < f"{test_from_year:04d}"
    model = replace_table(
        train(build_order_baskets(lines.where(is_training))), model_path
    )
    test_baskets = (
        build_order_baskets(lines.where(~is_training))
        .where("size(items) > 1")
        .withColumn(
            "hidden_product", F.expr("items[int(right(order_id, 3)) % size(items)]")
        )
        .withColumn("items", F.expr("array_remove(items, hidden_product)"))
    )
    return suggest(test_baskets, model, k).selectExpr(
        "order_id",
        "hidden_product",
        "array_join(suggestions, ',') AS suggestions",
        "array_contains(suggestions, hidden_product) AS hit",
    )


def basket_completion_model(
    spark: SparkSession,
    data_dir: str,
    test_from_year: int = 2022,
    k: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train the basket completion model and evaluate it on later orders."""
    lines = read_table(spark, data_dir, "order_lines")
    return backtest(
        lines,
        output or create_scratch_folder(spark, "completion-model"),
        test_from_year,
        k,
    )
