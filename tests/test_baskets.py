"""Test the basket models with many products and very large baskets."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import OrderLine, assert_same_rows, query, rows, make_sales_df, table
from tillroll.operators.communities import find_communities
from tillroll.plans.baskets.associations import product_centrality
from tillroll.plans.baskets.categories import (
    category_revenue,
    learn_categories,
    revenue_by_category,
)
from tillroll.plans.baskets.completion import PRIOR_ORDERS, backtest, suggest, train

LARGE_BASKET_SIZE = 100_000


def make_order_lines_df(spark, orders, year=2021):
    orders_with_ids = (
        (f"{year}{index:012d}", order) for index, order in enumerate(orders)
    )
    return table(
        spark,
        "order_lines",
        [
            OrderLine(order_id, product)
            for order_id, order in orders_with_ids
            for product in order
        ],
    )


def make_baskets_df(spark, orders):
    return spark.createDataFrame(
        [(sorted(order),) for order in orders], "items array<bigint>"
    )


def test_centrality_matches_dense_solution_for_overlapping_large_baskets(spark):
    rng, n_products = random.Random(11), 200
    orders = [rng.sample(range(n_products), rng.randint(2, 5)) for _ in range(300)] + [
        range(0, 120),
        range(120, 200),
    ] * 2
    orders += [
        range(100, 140),
        rng.sample(range(n_products), 40),
        rng.sample(range(n_products), 33),
    ]
    weights = np.zeros((n_products, n_products))
    for order in orders:
        weights[np.ix_(order, order)] += 1
    np.fill_diagonal(weights, 0)
    expected_scores = np.linalg.solve(
        np.eye(n_products) - 0.85 * weights / weights.sum(axis=0),
        np.full(n_products, 0.15 / n_products),
    )
    _, n_neighbours, actual_scores = zip(
        *sorted(rows(product_centrality(make_order_lines_df(spark, orders)))),
        strict=True,
    )
    assert list(n_neighbours) == list(
        (weights > 0).sum(axis=0)
    ) and actual_scores == pytest.approx(expected_scores, rel=1e-9)


def test_models_handle_100000_product_basket_without_truncation(spark, tmp_path):
    lines_df = make_order_lines_df(
        spark,
        [range(LARGE_BASKET_SIZE), *[[-1, -2]] * 50, *[[-3, -4]] * 50, [5, 6], [6, 7]],
    ).cache()
    degree_counts_df = product_centrality(lines_df).groupBy("n_neighbours").count()
    assert_same_rows(
        degree_counts_df, [(LARGE_BASKET_SIZE - 1, LARGE_BASKET_SIZE), (1, 4)]
    )
    assert (
        learn_categories(lines_df).where("category_id IS NOT NULL").count()
        == LARGE_BASKET_SIZE + 4
    )
    holdout_df = make_order_lines_df(
        spark, [range(LARGE_BASKET_SIZE), [-2, -1]], year=2022
    )
    backtest_df = backtest(lines_df.union(holdout_df), str(tmp_path), 2022, 5)
    assert_same_rows(
        backtest_df.select("hidden_product", "hit"), [(0, True), (-1, True)]
    )


def test_suggestions_from_large_baskets_match_brute_force_pair_counts(spark):
    rng, n_products, k = random.Random(14), 200, 5
    # Products 198 and 199 always occur together, alongside 36 more popular products.
    orders = (
        [[*rng.sample(range(40), 36), 198, 199] for _ in range(100)]
        + [range(40)] * 30
        + [[40], [41]] * 2500
    )
    orders += (
        [rng.sample(range(198), 3) for _ in range(150)]
        + [range(50, 130)] * 3
        + [range(120, 198)]
    )
    query_baskets = [
        [198],
        [70],
        [125, 160],
        [*range(50, 100)],
        [*range(120, 190)],
        [*range(60), 199],
    ]
    query_baskets += [
        sorted(rng.sample(range(n_products), size)) for size in range(2, 40)
    ]
    cooccurrence = np.zeros((n_products, n_products))
    for order in orders:
        cooccurrence[np.ix_(order, order)] += 1
    n_orders = cooccurrence.diagonal()
    popularity = n_orders / len(orders)
    scores = (
        (cooccurrence > 0)
        * (cooccurrence + PRIOR_ORDERS * popularity)
        / (n_orders[:, None] + PRIOR_ORDERS)
    )

    def get_expected_suggestions(basket):
        ranked = np.argsort(
            -np.maximum(scores[basket].max(axis=0), popularity), kind="stable"
        )
        return [product for product in ranked.tolist() if product not in basket][:k]

    suggestions_df = suggest(
        make_baskets_df(spark, query_baskets),
        train(make_baskets_df(spark, orders)).checkpoint(),
        k,
    )
    assert get_expected_suggestions([198])[0] == 199
    assert_same_rows(
        suggestions_df,
        [(basket, get_expected_suggestions(basket)) for basket in query_baskets],
    )


def test_recovers_sixty_categories_with_skewed_popularity(spark):
    rng = random.Random(12)
    true_categories = [range(start, start + 20) for start in range(0, 1200, 20)]
    order_categories = rng.choices(true_categories, [5] * 20 + [1] * 40, k=30_000)
    orders = [
        rng.sample(category, 3) + rng.sample(range(1200), n % 5 == 0)
        for n, category in enumerate(order_categories)
    ]
    products_by_category = defaultdict(list)
    for row in learn_categories(make_order_lines_df(spark, orders)).collect():
        products_by_category[row.category_id].append(row.product_id)
    assert sorted(map(sorted, products_by_category.values())) == [
        list(category) for category in true_categories
    ]


def test_community_detection_raises_when_not_converged(spark):
    edges_df = spark.createDataFrame(
        [(1, 2, 1.0), (2, 1, 1.0)], "node bigint, neighbour bigint, weight double"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        find_communities(edges_df, 1.0, max_passes=1)


def test_both_reports_include_uncategorised_revenue(spark, tmp_path):
    lines = [
        OrderLine(),
        OrderLine(product_id=2, discount=50.0),
        OrderLine("202102"),
        OrderLine(product_id=None),
        OrderLine(None, price=None),
    ]
    categories_df = spark.createDataFrame(
        [(1, 1), (2, 1)], "product_id bigint, category_id bigint"
    )
    revenue_by_category(
        make_sales_df(spark, [OrderLine("1999")]), categories_df, str(tmp_path)
    )
    product_revenue_df = revenue_by_category(
        make_sales_df(spark, lines), categories_df, str(tmp_path)
    )
    by_product = [
        ("2021", 1, 200.0, 1, 250.0),
        ("2021", 2, 50.0, 1, 250.0),
        ("2021", None, 100.0, None, 100.0),
    ]
    yearly_df = product_revenue_df.where("report = 'year'").drop("report", "shop_id")
    assert_same_rows(yearly_df, [*by_product, (None, 1, None, 1, None)])
    by_year = [("2021", 1, 250.0), ("2021", None, 100.0), (None, 1, None)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/by_year"), by_year)
    by_month = [
        ("202101", "1", 1, 150.0),
        ("202101", "1", None, 100.0),
        ("202102", "1", 1, 100.0),
    ]
    by_month += [(None, "1", 1, None)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/by_shop_month"), by_month)


def test_learned_categories_cover_all_revenue_and_have_positive_modularity(
    spark, typical
):
    revenue_df = category_revenue(spark, typical).cache()
    totals_sql = """SELECT 'year', order_year, NULL, product_id, sum(revenue) FROM sales GROUP BY ALL
                UNION ALL SELECT 'shop_month', order_ym, shop_id, product_id, sum(revenue) FROM sales GROUP BY ALL"""
    assert_same_rows(
        revenue_df.drop("category_id", "category_revenue"), query(typical, totals_sql)
    )
    category_by_product = dict(
        rows(revenue_df.select("product_id", "category_id").distinct())
    )
    edges_sql = """SELECT a.product_id, b.product_id AS other FROM basket_items a JOIN basket_items b USING (order_id)
               WHERE a.product_id <> b.product_id"""
    edge_categories = np.array(
        [
            (category_by_product[a], category_by_product[b])
            for a, b in query(typical, edges_sql)
        ]
    )
    degree_fractions = np.unique(edge_categories[:, 0], return_counts=True)[1] / len(
        edge_categories
    )
    assert (
        np.mean(edge_categories[:, 0] == edge_categories[:, 1])
        - degree_fractions @ degree_fractions
        > 0.1
    )
