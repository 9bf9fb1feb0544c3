"""Exact support counts for items, pairs and larger itemsets in baskets."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import checkpoint_and_measure, materialize

# Limits per-row fan-out: each row pairs at most this many of a basket's items with the items after them.
ITEMS_PER_STRIP = 32

_IS_NARROW = f"size(items) <= {ITEMS_PER_STRIP}"
_IS_WIDE = f"size(items) > {ITEMS_PER_STRIP}"


class Baskets(NamedTuple):
    """Deduplicated baskets. ``rows`` holds each basket's ``items`` in ascending order and its count as ``weight``."""

    rows: DataFrame
    total_weight: int
    widest: int


def deduplicate_baskets(baskets: DataFrame) -> Baskets:
    """Merge rows with identical ``items`` into one weighted row, so a repeated basket is exploded only once."""
    deduplicated = baskets.groupBy("items").agg(F.count("*").alias("weight"))
    rows, metrics = checkpoint_and_measure(
        deduplicated, total_weight="sum(weight)", widest="max(size(items))"
    )
    return Baskets(rows, metrics["total_weight"] or 0, metrics["widest"] or 0)


def count_items(baskets: Baskets) -> DataFrame:
    """Return the total ``weight`` of the baskets containing each ``item``."""
    return (
        baskets.rows.selectExpr("explode(items) AS item", "weight")
        .groupBy("item")
        .agg(_total_weight())
    )


def count_pairs(baskets: Baskets, min_weight: int = 0) -> DataFrame:
    """Return the pairs (``item`` < ``partner``) with a co-occurrence ``weight`` of at least ``min_weight``.

    Pairs are aggregated map-side, so only partial sums are shuffled rather than individual occurrences.
    """
    pairs = count_narrow_pairs(baskets)
    if baskets.widest > ITEMS_PER_STRIP:
        pairs = _add_wide_baskets(
            materialize(pairs),
            baskets.rows.where(_IS_WIDE),
            F.sum("weight") >= min_weight,
        )
    return pairs.where(F.col("weight") >= min_weight)


def count_irregular_pairs(baskets: Baskets) -> DataFrame:
    """Like ``count_pairs``, but only for pairs in a narrow basket or with both items in multiple wide baskets.

    Any other pair occurs in exactly one distinct wide basket, so ``explode_wide_baskets`` provides its weight.
    """
    pairs = count_narrow_pairs(baskets)
    if baskets.widest > ITEMS_PER_STRIP:
        pairs = _add_wide_baskets(
            materialize(pairs), baskets.rows.where(_IS_WIDE), F.count("*") > 1
        )
    return pairs


def count_narrow_pairs(baskets: Baskets) -> DataFrame:
    """Like ``count_pairs``, but only over narrow baskets, which produce at most 16 pairs per item."""
    return _explode_pairs(baskets.rows.where(_IS_NARROW))


def explode_wide_baskets(baskets: Baskets) -> DataFrame | None:
    """Return ``basket``, ``weight`` and ``item`` rows for baskets too wide to enumerate pairs, or None if none are."""
    return (
        materialize(_explode_baskets(baskets.rows.where(_IS_WIDE)))
        if baskets.widest > ITEMS_PER_STRIP
        else None
    )


def count_partners(pairs: DataFrame, wide_items: DataFrame | None) -> DataFrame:
    """Count co-occurring items (``n_partners``) per ``item`` from ``count_narrow_pairs`` and ``explode_wide_baskets``.

    Items in the same set of wide baskets share a signature (``kind``) and are counted as a group. Their partners are
    the rest of their largest basket, which is never enumerated, plus the groups found only in their other baskets.
    """
    directed_pairs = symmetrize_pairs(pairs)
    if wide_items is None:
        return directed_pairs.groupBy("item").agg(F.count("*").alias("n_partners"))
    with_sizes = wide_items.join(
        wide_items.groupBy("basket").agg(F.count("*").alias("size")), "basket"
    )
    items = materialize(
        with_sizes.groupBy("item").agg(
            F.expr("sort_array(collect_list((size, basket)), false) AS kind")
        )
    )
    signatures = items.groupBy("kind").agg(F.count("*").alias("n_items"))
    outside_largest = (
        signatures.selectExpr("kind", "explode(slice(kind, 2, size(kind))) AS held")
        .join(
            signatures.selectExpr("kind AS other", "n_items", "explode(kind) AS held"),
            "held",
        )
        .where("NOT array_contains(other, kind[0])")
        .select("kind", "other", "n_items")
        .distinct()
        .groupBy("kind")
        .agg(F.sum("n_items").alias("n_beyond"))
    )
    wide_counts = items.join(outside_largest, "kind", "left").selectExpr(
        "item", "kind[0].size - 1 + nvl(n_beyond, 0) AS n"
    )
    narrow_only_counts = (
        directed_pairs.join(items, "item", "left")
        .join(items.toDF("partner", "other"), "partner", "left")
        .where("arrays_overlap(kind, other) IS NOT TRUE")
        .selectExpr("item", "1L")
    )
    return (
        wide_counts.union(narrow_only_counts)
        .groupBy("item")
        .agg(F.sum("n").alias("n_partners"))
    )


def _explode_pairs(strips: DataFrame) -> DataFrame:
    """Pair each of a row's first ``ITEMS_PER_STRIP`` items with the items after it and sum the weights per pair."""
    return (
        strips.selectExpr(
            "items",
            "weight",
            f"posexplode(slice(items, 1, {ITEMS_PER_STRIP})) AS (index, item)",
        )
        .selectExpr(
            "item", "explode(slice(items, index + 2, size(items))) AS partner", "weight"
        )
        .groupBy("item", "partner")
        .agg(_total_weight())
    )


def _add_wide_baskets(
    pairs: DataFrame, wide_baskets: DataFrame, is_frequent: Column
) -> DataFrame:
    """Add wide-basket weights to the narrow-basket pair counts without enumerating every wide-basket pair.

    ``is_frequent`` is an aggregate predicate over an item's wide baskets. Only frequent items are paired, in strips
    distributed across tasks. Other pairs matter only if they also occur in a narrow basket, so they are already
    known and just need a lookup. A single huge basket has no frequent items, so its cost is linear in its size.
    """
    basket_items = _explode_baskets(wide_baskets)
    item_flags = basket_items.groupBy("item").agg(is_frequent.alias("strong"))
    basket_items = materialize(basket_items.join(item_flags, "item"))
    strips = (
        _group_into_baskets(basket_items.where("strong"))
        .withColumn(
            "start", F.expr(f"explode(sequence(1, size(items), {ITEMS_PER_STRIP}))")
        )
        .selectExpr("slice(items, start, size(items)) AS items", "weight")
        .repartition(wide_baskets.sparkSession.sparkContext.defaultParallelism, "items")
    )
    lookup_pairs = (
        symmetrize_pairs(pairs)
        .drop("weight")
        .join(basket_items.where("NOT strong"), "item")
        .join(
            basket_items.selectExpr(
                "basket", "item AS partner", "strong AS strong_partner"
            ),
            ["basket", "partner"],
        )
        .where("strong_partner OR item < partner")
        .selectExpr("least(item, partner)", "greatest(item, partner)", "weight")
    )
    return (
        pairs.union(_explode_pairs(strips))
        .union(lookup_pairs)
        .groupBy("item", "partner")
        .agg(_total_weight())
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode distinct baskets into one row per ``item``, with a ``basket`` hash key and the basket's ``weight``."""
    keyed = baskets.withColumn("basket", F.expr("sha2(string(items), 256)"))
    return keyed.selectExpr("basket", "weight", "explode(items) AS item")


def _group_into_baskets(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("basket", "weight")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .drop("basket")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each ``count_pairs`` row in both directions: as is, and with ``item`` and ``partner`` swapped."""
    return pairs.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)", "weight"
    )


def find_frequent_itemsets(baskets: Baskets, min_weight: int) -> DataFrame:
    """Return all itemsets (``items``), including singletons, with a total basket weight of at least ``min_weight``.

    Each pass extends only the frequent itemsets within each basket by one item. Unlike FP-growth trees, which
    must fit in memory for each item, these sums are aggregated map-side and can spill to disk.
    """
    rows = baskets.rows
    if baskets.widest > ITEMS_PER_STRIP:
        # Wide baskets consist mostly of infrequent items, so prune those once instead of processing them every pass.
        frequent_items = count_items(baskets).where(F.col("weight") >= min_weight)
        pruned = _group_into_baskets(
            _explode_baskets(rows.where(_IS_WIDE)).join(
                frequent_items, "item", "left_semi"
            )
        )
        rows = rows.where(_IS_NARROW).unionByName(materialize(pruned))
    prefixes = rows.selectExpr("slice(items, 1, 0) AS items", "items AS rest", "weight")
    levels = []
    while True:
        exploded = prefixes.selectExpr("*", "posexplode(rest) AS (index, item)")
        candidates = exploded.withColumn("items", F.expr("array_append(items, item)"))
        levels.append(
            materialize(
                candidates.groupBy("items")
                .agg(_total_weight())
                .where(F.col("weight") >= min_weight)
            )
        )
        if levels[-1].isEmpty():
            return reduce(DataFrame.unionByName, levels)
        frequent = candidates.join(levels[-1], "items", "left_semi")
        prefixes = frequent.selectExpr(
            "items", "slice(rest, index + 2, size(rest)) AS rest", "weight"
        )


def _total_weight() -> Column:
    return F.sum("weight").alias("weight")
