"""Test the distributed operators against brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows
from tillroll.operators import neighbours
from tillroll.operators.components import connected_components
from tillroll.operators.itemsets import (
    ITEMS_PER_STRIP,
    find_frequent_itemsets,
    deduplicate_baskets,
    count_pairs,
    count_partners,
)
from tillroll.operators.kmeans import cluster
from tillroll.operators.pagerank import pagerank
from tillroll.operators.quantiles import median, quantile, cumulative_value_counts
from tillroll.operators.ranking import ranking_order, with_rank, with_running_totals

pytestmark = pytest.mark.usefixtures("no_shortcuts")


def test_running_totals_for_groups_spanning_multiple_range_partitions(spark):
    rng = random.Random(1)
    groups = {
        key: [rng.randint(-5, 9) for _ in range(size)]
        for key, size in [(None, 150), ("a", 1), ("hot", 400), ("z", 9)]
    }
    data = [
        (key, index, weight)
        for key, weights in groups.items()
        for index, weight in enumerate(weights)
    ]
    df = spark.createDataFrame(
        rng.sample(data, len(data)), "key string, index int, weight int"
    )
    expected = [
        (key, index, weights[index], running_total, sum(weights))
        for key, weights in groups.items()
        for index, running_total in enumerate(accumulate(weights))
    ]
    assert_same_rows(
        with_running_totals(df, ["key"], ["index"], weight=F.col("weight")), expected
    )


def test_global_rank_sorts_nulls_last_and_breaks_ties_by_key(spark):
    sorted_rows = [(i, 9 - i // 40) for i in range(200)] + [
        (None, 5),
        (7, None),
        (None, None),
    ]
    df = spark.createDataFrame(sorted_rows[::-1], "key int, total int")
    ranked_df = with_rank(df, [], ranking_order("total", ["key"]), "rank")
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([7.0, rng.gauss(0, 99)]) for _ in range(size)]
        for size in (1, 2, 3, 20, 60, 999)
    }
    data = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(None, None)]
    counts_df = cumulative_value_counts(
        spark.createDataFrame(data, "key int, value double"), ["key"], "value"
    )
    expected = [
        (n, statistics.median(values), sorted(values)[-(-95 * n // 100) - 1])
        for n, values in groups.items()
    ]
    result_df = counts_df.groupBy("key").agg(median("value"), quantile("value", 0.95))
    assert_same_rows(result_df, [*expected, (None, None, None)])


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-50, 50), 100)
    edges = (
        list(zip(chain, chain[1:], strict=False))
        + [(999, leaf) for leaf in range(200, 400)]
        + [(77_777, 77_777)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ] * 2
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        spark.createDataFrame(edges, "node bigint, neighbour bigint")
    )
    assert_same_rows(
        result_df,
        [
            (node, min(members))
            for node, members in components.items()
            if len(members) > 1
        ],
    )


@pytest.mark.parametrize(
    "links",
    [
        [(0, 1, 5)],
        [(0, 1, 1), (1, 2, 1)],
        [(n, n + 1, 1 + n % 3) for n in range(12)]
        + [(13, leaf, 10**leaf // 10**14) for leaf in range(14, 20)],
    ],
    ids=["one link", "three in a row", "a chain and an uneven star"],
)
def test_pagerank_matches_closed_form_solution(spark, links):
    edges = links + [(b, a, weight) for a, b, weight in links]
    n_nodes = max(a for a, _, _ in edges) + 1
    weights = np.zeros((n_nodes, n_nodes))
    for a, b, weight in edges:
        weights[a, b] = weight
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(n_nodes, 0.15 / n_nodes),
    )
    actual = sorted(
        rows(
            pagerank(
                spark.createDataFrame(
                    edges, "node bigint, neighbour bigint, weight bigint"
                )
            )
        )
    )
    degrees_df = count_partners(
        spark.createDataFrame(links, "item bigint, partner bigint, weight bigint"), None
    )
    assert [n_neighbours for _, n_neighbours in sorted(rows(degrees_df))] == list(
        (weights > 0).sum(axis=0)
    )
    assert [score for _, score in actual] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("min_weight", [0, 2, 3, 5, 9])
def test_counts_pairs_in_small_and_large_baskets(spark, min_weight):
    rng = random.Random(4)
    sizes = [1, 2, 3, 4] * 30 + [
        ITEMS_PER_STRIP,
        ITEMS_PER_STRIP + 1,
        2 * ITEMS_PER_STRIP,
        5 * ITEMS_PER_STRIP + 3,
    ]
    baskets = [sorted(rng.sample(range(2 * size + 9), size)) for size in sizes]
    baskets += baskets[-3:-1]
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    deduped = deduplicate_baskets(
        spark.createDataFrame([(basket,) for basket in baskets], "items array<bigint>")
    )
    assert deduped.total_weight == len(baskets)
    assert_same_rows(
        count_pairs(deduped, min_weight),
        [(*pair, n) for pair, n in expected.items() if n >= min_weight],
    )


def test_huge_basket_is_fully_counted_without_enumerating_all_pairs(spark):
    small_baskets_df = spark.range(4).selectExpr("array(7L, 8L) AS items")
    huge_basket_df = spark.range(1).selectExpr("sequence(1L, 100000L) AS items")
    deduped = deduplicate_baskets(small_baskets_df.union(huge_basket_df))
    assert rows(count_pairs(deduped, 5)) == [(7, 8, 5)]
    assert_same_rows(
        find_frequent_itemsets(deduped, 5), [([7], 5), ([8], 5), ([7, 8], 5)]
    )


def test_finds_frequent_itemsets_of_any_size(spark):
    rng = random.Random(5)
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 5))) for _ in range(150)] + [
        [1, 3, 5, 7, 20]
    ] * 4
    expected = Counter(
        itemset
        for basket in baskets
        for size in range(1, 6)
        for itemset in combinations(basket, size)
    )
    deduped = deduplicate_baskets(
        spark.createDataFrame([(basket,) for basket in baskets], "items array<bigint>")
    )
    assert_same_rows(
        find_frequent_itemsets(deduped, 4),
        [(list(itemset), n) for itemset, n in expected.items() if n >= 4],
    )


def make_points_df(spark, matrix):
    return spark.createDataFrame(
        list(enumerate(np.asarray(matrix).tolist())), "id int, features array<double>"
    )


def test_kmeans_finds_global_optimum_regardless_of_partitioning(spark):
    matrix = np.random.default_rng(6).random((9, 4))

    def compute_cost(labels):
        return sum(
            (
                (matrix[labels == label] - matrix[labels == label].mean(axis=0)) ** 2
            ).sum()
            for label in set(labels)
        )

    min_cost = min(
        compute_cost(np.array((0, *labels))) for labels in product(range(3), repeat=8)
    )
    result_df = cluster(make_points_df(spark, matrix), "id", 3).select(
        "id", "cluster", "distance"
    )
    assert sum(distance**2 for _, _, distance in rows(result_df)) == pytest.approx(
        min_cost
    )
    assert_same_rows(
        cluster(make_points_df(spark, matrix).repartition(3), "id", 3).drop("features"),
        rows(result_df),
    )


def test_kmeans_cluster_count_does_not_exceed_distinct_points(spark):
    result_df = cluster(
        make_points_df(spark, [[0.1, 0.7]] * 7 + [[0.3, 0.2]] * 3), "id", 4
    )
    assert sorted(Counter(row.cluster for row in result_df.collect()).values()) == [
        3,
        7,
    ]


def test_kmeans_raises_when_not_converged(spark):
    points_df = spark.createDataFrame(
        [(n, [1.1**n]) for n in range(40)], "id int, features array<double>"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster(points_df, "id", 3, starts=1, max_passes=1)


def test_nearest_neighbours_have_high_recall_and_exact_cosine_similarity(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_SIDE", 100)
    rng = np.random.default_rng(7)
    distributions = rng.dirichlet(np.full(80, 0.3), size=5)
    matrix = np.array(
        [
            rng.multinomial(rng.integers(20, 500), distributions[max(n % 7 - 2, 0)])
            for n in range(600)
        ]
    )
    entries = [
        (f"{row:03d}", int(column), int(matrix[row, column]))
        for row, column in zip(*matrix.nonzero(), strict=True)
    ]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(len(matrix))

    actual = rows(
        neighbours.nearest_neighbours(
            spark.createDataFrame(entries, "id string, feature bigint, value bigint"), 3
        )
    )
    third_best = np.sort(cosines, axis=1)[:, -3]
    assert len({(a, b) for a, b, _, _ in actual}) == len(actual) == 3 * len(matrix)
    assert all(
        math.isclose(similarity, cosines[int(a), int(b)])
        for a, b, similarity, _ in actual
    )
    assert (
        np.mean(
            [similarity >= third_best[int(a)] - 1e-12 for a, _, similarity, _ in actual]
        )
        >= 0.97
    )


def test_nearest_neighbours_break_ties_by_id_and_exclude_orthogonal_vectors(spark):
    entries = [
        (vector_id, feature, scale * feature)
        for scale, vector_id in enumerate(["9", "10", "2", "3"], 1)
        for feature in (1, 3)
    ]
    df = spark.createDataFrame(
        [*entries, ("alone", -5, 1)], "id string, feature bigint, value bigint"
    )
    actual = defaultdict(list)
    for vector_id, neighbour, _, _ in rows(
        neighbours.nearest_neighbours(df, 2).orderBy("rank")
    ):
        actual[vector_id].append(neighbour)
    assert actual == {
        "10": ["2", "3"],
        "2": ["10", "3"],
        "3": ["10", "2"],
        "9": ["10", "2"],
    }
