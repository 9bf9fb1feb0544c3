"""Test the models against brute-force results, simple baselines on held-out data, and synthetic ground truth."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import OrderLine, assert_same_rows, query, rows, make_sales_df, table
from tillroll.plans.baskets import completion
from tillroll.plans.baskets.associations import product_copurchase_rank
from tillroll.plans.baskets.categories import (
    learn_categories,
    product_categories_from_baskets,
)
from tillroll.plans.models import peers
from tillroll.plans.models.demand import forecast_week, shop_product_demand_forecast
from tillroll.plans.models.price_response import (
    fit_price_response,
    price_response_model,
)
from tillroll.plans.models.revenue_forecast import (
    forecast_revenue,
    shop_revenue_forecast,
    aggregate_weekday_history,
)
from tillroll.plans.models.segments import shop_segments
from tillroll.plans.models.unusual_orders import score_orders, unusual_order_scores
from tillroll.plans.sales.revenue import daily_revenue
from tillroll.sources.sales import read_sales_history
from tillroll.sources.tables import read_table

NEW_YEAR = date(2022, 1, 1)


def to_dense_matrix(entries):
    """Return the sorted row keys and a dense matrix built from (row key, column key, value) entries."""
    row_keys, column_keys, values = zip(*entries, strict=True)
    (row_labels, row_index), (column_labels, column_index) = (
        np.unique(keys, return_inverse=True) for keys in (row_keys, column_keys)
    )
    matrix = np.zeros((len(row_labels), len(column_labels)))
    matrix[row_index, column_index] = values
    return row_labels.tolist(), matrix


def squared_error(predictions, actuals):
    return sum(
        (prediction - actual) ** 2
        for prediction, actual in zip(predictions, actuals, strict=True)
    )


def test_product_rank_solves_the_pagerank_equation(spark, data_dir):
    products, weights = to_dense_matrix(
        query(
            data_dir,
            """SELECT a.product_id, b.product_id AS other, count(*)
               FROM basket_items a JOIN basket_items b USING (order_id)
               WHERE a.product_id <> b.product_id GROUP BY ALL""",
        )
    )
    n = len(products)
    expected_scores = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
    )
    ids, n_neighbours, scores = zip(
        *sorted(rows(product_copurchase_rank(spark, data_dir))), strict=True
    )
    assert (list(ids), list(n_neighbours)) == (
        products,
        list((weights > 0).sum(axis=0)),
    )
    assert scores == pytest.approx(expected_scores, rel=1e-9)


def test_price_response_matches_least_squares(spark, data_dir):
    observations = defaultdict(list)
    valid_lines_sql = """SELECT product_id, amount, price, discount FROM sales JOIN menu_products USING (product_id)
                WHERE amount > 0 AND price > 0 AND price BETWEEN min_price AND max_price
                AND discount BETWEEN 0 AND 100"""
    for product, amount, price, discount in query(data_dir, valid_lines_sql):
        observations[product].append((np.log(amount), 1, np.log(price), discount / 100))
    actual = {
        product: rest for product, *rest in rows(price_response_model(spark, data_dir))
    }
    assert actual.keys() == {
        product for product, lines in observations.items() if len(lines) >= 30
    }
    for product, fitted in actual.items():
        lines = np.array(observations[product])
        assert fitted == pytest.approx(
            [len(lines), *np.linalg.lstsq(lines[:, 1:], lines[:, 0])[0]], abs=1e-8
        )


def test_price_response_is_null_for_collinear_features(spark):
    pricing = {
        1: [(99.9, 0.0), (99.9, 5.0)],
        2: [(90.0, 7.0), (110.0, 7.0)],
        3: [(90.0, 0.0), (110.0, 5.0)],
    }
    lines = [
        OrderLine(
            product_id=product,
            amount=1 + i % 3,
            price=pairs[i % 2][0],
            discount=pairs[i % 2][1],
        )
        for product, pairs in pricing.items()
        for i in range(30)
    ]
    menu_df = table(
        spark, "menu_products", [(product, "Tea", 1.0, 999.0) for product in pricing]
    )
    assert_same_rows(
        fit_price_response(make_sales_df(spark, lines), menu_df, 30),
        [(n, 30, None, None, None) for n in pricing],
    )


def test_similar_shops_have_high_top_three_recall(spark, data_dir):
    product_mix_sql = """SELECT shop_id, product_id, sum(amount)::DOUBLE FROM sales
               WHERE shop_id <> '' AND product_id IS NOT NULL AND amount > 0 GROUP BY ALL"""
    shops, matrix = to_dense_matrix(query(data_dir, product_mix_sql))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(len(shops))
    hits = 0
    for shop, peer, similarity, _ in rows(peers.approx_similar_shops(spark, data_dir)):
        assert similarity == pytest.approx(
            cosines[shops.index(shop), shops.index(peer)], rel=1e-9
        )
        hits += similarity >= np.sort(cosines[shops.index(shop)])[-3] - 1e-12
    assert hits >= 0.9 * np.minimum((cosines > 1e-9).sum(axis=1), 3).sum()


def test_recommendations_recover_held_out_top_sellers(spark, typical):
    sales_df = read_sales_history(spark, typical)
    menu_df = read_table(spark, typical, "menu_products")
    sales_df = sales_df.where("shop_id NOT LIKE '0%'")
    held_out = query(
        typical,
        """SELECT shop_id, product_id FROM sales JOIN menu_products USING (product_id)
           WHERE shop_id SIMILAR TO '[1-9].*' AND amount > 0 GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY sum(amount) DESC, product_id)
                   IN (10, 15, 20, 25)""",
    )
    join_keys = ["shop_id", "product_id"]
    train_df = sales_df.join(
        spark.createDataFrame(held_out, join_keys), join_keys, "left_anti"
    )
    recommended = set(
        rows(
            peers.recommend_products(train_df, menu_df, 10).select(
                "shop_id", "product_id"
            )
        )
    )

    sold = rows(
        train_df.where("amount > 0")
        .join(menu_df, "product_id", "left_semi")
        .select("shop_id", "product_id")
    )
    stocked = set(sold)
    popular = [
        product for product, _ in Counter(product for _, product in sold).most_common()
    ]
    baseline = {
        (shop, product)
        for shop in {shop for shop, _ in held_out}
        for product in [
            product for product in popular if (shop, product) not in stocked
        ][:10]
    }
    assert not recommended & stocked and {product for _, product in recommended} <= set(
        popular
    )
    assert len(recommended & set(held_out)) > max(
        1.2 * len(baseline & set(held_out)), 0.6 * len(held_out)
    )


def test_recommendations_are_ranked_and_exclude_products_already_sold(spark):
    products_by_shop = {
        "1": [1, 2],
        "001": [3],
        "2": [1, 2, 3, 4, 4, 5, 77, None],
        "3": [9],
    }
    lines = [
        OrderLine(product_id=product, input_file=f"Shop-{shop}-")
        for shop, sold in products_by_shop.items()
        for product in sold
    ]
    menu_df = table(
        spark, "menu_products", [(product, "Tea", 1.0, 2.0) for product in range(10)]
    )
    result_df = peers.recommend_products(make_sales_df(spark, lines), menu_df, 5)
    assert_same_rows(
        result_df,
        [("1", 1, 4, "Tea", 2 / 7, 6 / 7, 1), ("1", 2, 5, "Tea", 1 / 7, 3 / 7, 1)],
    )


def test_segments_converge_and_are_numbered_by_lowest_shop_id(spark, data_dir):
    hourly_orders_sql = """SELECT shop, hour(order_hour), count(DISTINCT order_id) AS n FROM sales WHERE well_formed GROUP BY 1, 2
                QUALIFY sum(n) OVER (PARTITION BY shop) >= 30"""
    shops, matrix = to_dense_matrix(query(data_dir, hourly_orders_sql))
    actual_shops, n_orders, segments, distances = map(
        np.array, zip(*sorted(rows(shop_segments(spark, data_dir))), strict=True)
    )
    assert (list(actual_shops), list(n_orders)) == (shops, list(matrix.sum(axis=1)))
    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4]
    profiles = matrix / matrix.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[segments - 1], axis=1)
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    )


def test_revenue_forecast_covers_december_shops_and_reports_actuals(spark, data_dir):
    daily_rows = query(
        data_dir,
        "SELECT shop_id, order_day, coalesce(sum(revenue), 0) FROM sales GROUP BY ALL",
    )
    revenue_by_shop_day = {
        (shop, day): revenue for shop, day, revenue in daily_rows if day
    }
    shops = {shop for shop, day in revenue_by_shop_day if f"{day:%Y%m}" == "202112"}
    days = [NEW_YEAR + timedelta(offset) for offset in range(28)]
    result = shop_revenue_forecast(spark, data_dir).toArrow()
    expected = [
        (shop, day, revenue_by_shop_day.get((shop, day), 0.0))
        for shop in shops
        for day in days
    ]
    assert_same_rows(result.drop_columns("forecast_revenue"), expected)
    assert all(
        0 <= forecast < np.inf for forecast in result["forecast_revenue"].to_pylist()
    )


def test_revenue_forecast_beats_seasonal_naive_baseline(spark, typical):
    last_week_sql = """SELECT shop_id, isodow(order_day), coalesce(sum(revenue), 0) FROM sales
                   WHERE order_day BETWEEN '2021-12-25' AND '2021-12-31' GROUP BY ALL"""
    last_week_revenue = {
        (shop, weekday): revenue
        for shop, weekday, revenue in query(typical, last_week_sql)
    }
    shops, days, forecasts, actuals = zip(
        *rows(shop_revenue_forecast(spark, typical)), strict=True
    )
    baseline = [
        last_week_revenue.get((shop, day.isoweekday()), 0)
        for shop, day in zip(shops, days, strict=True)
    ]
    assert squared_error(forecasts, actuals) < 0.8 * min(
        squared_error(baseline, actuals), np.square(actuals).sum()
    )


def test_revenue_forecast_learns_weekly_seasonality_and_trend(spark):
    def expected_revenue(shop, day):
        return (1000 + (day - NEW_YEAR).days * shop) * [1, 1, 1, 1, 2, 3, 0][
            day.weekday()
        ]

    days = [NEW_YEAR - timedelta(offset) for offset in range(1, 351)]
    lines = [
        OrderLine(
            f"{day:%Y%m%d}",
            price=expected_revenue(shop, day),
            input_file=f"Shop-{shop}-",
        )
        for shop in (0, 2)
        for day in days
    ]
    for shop, day, forecast, _ in rows(
        forecast_revenue(make_sales_df(spark, lines), NEW_YEAR, 14)
    ):
        assert forecast == pytest.approx(expected_revenue(int(shop), day), rel=0.03)


def test_revenue_forecast_drops_after_shop_closes(spark):
    lines = [
        OrderLine(f"{NEW_YEAR - timedelta(offset):%Y%m%d}", price=1000.0)
        for offset in range(10, 300)
    ]
    assert all(
        forecast < 200
        for _, _, forecast, _ in rows(
            forecast_revenue(make_sales_df(spark, lines), NEW_YEAR, 7)
        )
    )


def test_days_without_sales_count_as_zero_without_materializing_rows(spark):
    rng = random.Random(10)
    days = [f"{NEW_YEAR - timedelta(offset):%Y%m%d}" for offset in range(1, 300)]
    sales_lines = [
        OrderLine(day, amount=rng.randint(1, 9))
        for day in days
        if rng.random() < 0.6 or day == days[-1]
    ]
    sparse_df, dense_df = (
        make_sales_df(spark, lines)
        for lines in (
            sales_lines,
            sales_lines + [OrderLine(day, amount=0) for day in days],
        )
    )
    assert_same_rows(
        forecast_revenue(sparse_df, NEW_YEAR, 7),
        rows(forecast_revenue(dense_df, NEW_YEAR, 7)),
    )
    date_outlier_df = make_sales_df(spark, [*sales_lines, OrderLine("00010101")])
    assert (
        aggregate_weekday_history(daily_revenue(date_outlier_df), NEW_YEAR).count() == 7
    )
    assert all(
        100 < forecast < 600
        for _, _, forecast, _ in rows(forecast_revenue(date_outlier_df, NEW_YEAR, 7))
    )


def test_demand_forecast_covers_recent_pairs_and_beats_naive_baseline(spark, data_dir):
    pairs = query(
        data_dir,
        """SELECT shop_id, product_id,
                  sum(if(order_day BETWEEN '2022-01-01' AND '2022-01-07', amount, 0))::BIGINT AS actual,
                  sum(if(order_day BETWEEN '2021-12-25' AND '2021-12-31', amount, 0))::BIGINT AS last_week
           FROM sales WHERE product_id IS NOT NULL AND amount > 0 GROUP BY 1, 2
           HAVING bool_or(order_day BETWEEN '2021-11-01' AND '2021-12-31')""",
    )
    result = sorted(rows(shop_product_demand_forecast(spark, data_dir)))
    assert [(shop, product, actual) for shop, product, _, actual in result] == sorted(
        pair[:3] for pair in pairs
    )
    forecasts, (_, _, actuals, baseline) = [row[2] for row in result], zip(
        *sorted(pairs), strict=True
    )
    assert all(0 <= forecast < np.inf for forecast in forecasts)
    assert squared_error(forecasts, actuals) < min(
        squared_error(baseline, actuals), np.square(actuals).sum()
    )


@pytest.mark.parametrize(
    "forecast",
    [forecast_week, lambda sales_df, start: forecast_revenue(sales_df, start, 28)],
)
def test_forecast_does_not_leak_future_data(spark, awkward, forecast):
    sales_df = read_sales_history(spark, awkward)
    with_future_df, past_only_df = (
        forecast(df, NEW_YEAR) for df in (sales_df, sales_df.where("order_id < '2022'"))
    )
    assert_same_rows(
        with_future_df.select(with_future_df.columns[:3]),
        rows(past_only_df.select(past_only_df.columns[:3])),
    )


@pytest.mark.parametrize(
    "forecast",
    [forecast_week, lambda sales_df, start: forecast_revenue(sales_df, start, 7)],
)
def test_forecast_is_robust_to_single_day_outlier(spark, forecast):
    steady_lines = [
        OrderLine(f"{NEW_YEAR - timedelta(offset):%Y%m%d}", amount=10)
        for offset in range(1, 200)
    ]
    baseline_total, total_with_outlier = (
        sum(row[2] for row in rows(forecast(make_sales_df(spark, lines), NEW_YEAR)))
        for lines in (
            steady_lines,
            steady_lines + [OrderLine("20211220", amount=10)] * 5000,
        )
    )
    assert total_with_outlier == pytest.approx(baseline_total, rel=0.1)


def validate_and_count_hits(spark, data_dir):
    """Validate every suggestion and return the hit counts of the model and the popularity baseline."""
    baskets = dict(
        query(
            data_dir,
            "SELECT order_id, list(product_id ORDER BY product_id) FROM basket_items GROUP BY 1",
        )
    )
    popularity = Counter(
        product
        for order_id, items in baskets.items()
        if order_id < "2022"
        for product in items
    )
    popular = [product for product, _ in popularity.most_common()]
    actual = rows(completion.basket_completion_model(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(
        key for key, items in baskets.items() if key >= "2022" and items[1:]
    )
    hits = baseline_hits = 0
    for order_id, held_out, suggestions, hit in actual:
        items, suggested = baskets[order_id], set(map(int, suggestions.split(",")))
        candidates = [
            product
            for product in popular
            if product == held_out or product not in items
        ]
        assert held_out == items[int(order_id[-3:]) % len(items)] and hit == (
            held_out in suggested
        )
        assert len(suggested) == 5 and suggested <= set(candidates)
        hits = hits + hit
        baseline_hits = baseline_hits + (held_out in candidates[:5])
    return hits, baseline_hits


def test_suggestions_beat_popularity_baseline(spark, typical):
    hits, baseline_hits = validate_and_count_hits(spark, typical)
    assert hits >= 1.5 * baseline_hits


def test_suggestions_are_valid_on_edge_case_data(spark, awkward, no_shortcuts):
    assert all(validate_and_count_hits(spark, awkward))


def test_suggestions_fall_back_to_popularity_and_handle_too_few_candidates(spark):
    def make_baskets_df(*baskets):
        return spark.createDataFrame(
            [(basket,) for basket in baskets], "items array<bigint>"
        )

    model = completion.train(make_baskets_df(*[[1]] * 90, *[[2, 3]] * 60, [3]))
    expected = [([2], [3, 1]), ([99], [1, 3]), ([1, 3], [2]), ([1, 2, 3], [])]
    assert_same_rows(
        completion.suggest(
            make_baskets_df(*(basket for basket, _ in expected)), model, 2
        ),
        expected,
    )
    assert rows(
        completion.suggest(make_baskets_df([2]), completion.train(make_baskets_df()), 2)
    ) == [([2], [])]


def test_synthetic_categories_are_recovered(spark, no_shortcuts):
    rng = random.Random(8)
    true_groups = [range(first, first + 15) for first in (100, 200, 300)]
    orders = [
        rng.sample(rng.choice(true_groups), 3)
        + rng.sample(rng.choice(true_groups), n % 5 == 0)
        for n in range(900)
    ]
    orders += [
        [7],
        [None, 100],
        [product for group in true_groups for product in group],
    ]
    lines = [
        OrderLine(f"{i:016d}", product)
        for i, order in enumerate(orders)
        for product in order
    ]
    products_by_category = defaultdict(set)
    for row in learn_categories(table(spark, "order_lines", lines)).collect():
        products_by_category[row.category_id].add(row.product_id)
    assert products_by_category.pop(None) == {7}
    assert sorted(map(sorted, products_by_category.values())) == [
        list(group) for group in true_groups
    ]
    assert all(
        category in members for category, members in products_by_category.items()
    )


def test_categories_generalize_to_later_orders(spark, typical):
    categories_df = learn_categories(
        read_table(spark, typical, "order_lines").where("order_id < '2022'")
    )
    categories = dict(rows(categories_df.select("product_id", "category_id")))
    held_out_pairs_sql = """SELECT a.product_id, b.product_id AS other FROM basket_items a JOIN basket_items b USING (order_id)
               WHERE order_id >= '2022' AND a.product_id <> b.product_id"""
    pairs = [
        (categories[a], categories[b])
        for a, b in query(typical, held_out_pairs_sql)
        if categories.get(a) and categories.get(b)
    ]
    chance_match_rate = sum(
        (count / len(pairs)) ** 2 for count in Counter(a for a, _ in pairs).values()
    )
    assert np.mean([a == b for a, b in pairs]) > 2 * chance_match_rate


def test_every_ordered_product_gets_one_category_row(spark, awkward):
    result_df = product_categories_from_baskets(spark, awkward).select(
        "product_id", "n_orders"
    )
    assert_same_rows(
        result_df,
        query(awkward, "SELECT product_id, count(*) FROM basket_items GROUP BY 1"),
    )


def test_injected_anomalies_are_flagged_with_correct_reasons(spark, no_shortcuts):
    rng = random.Random(9)
    normal_lines = [
        OrderLine(
            f"202101{day:02d}{hour:02d}001{sequence_no:03d}",
            product,
            "Tea",
            rng.randint(1, 3),
            100.0 * product + sequence_no,
            5.0,
        )
        for day in range(1, 29)
        for hour in range(8, 18)
        for sequence_no in range(8)
        for product in rng.sample(range(1, 9), rng.randint(1, 3))
    ]
    # These anomalies are synthetic.
    anomalies = {
        "many_lines": [OrderLine("2021020109001000")] * 30,
        "many_units": [OrderLine("2021020109001001", amount=2**31 - 1)],
        "returns": [OrderLine("2021020109001002", amount=-(2**31))],
        "price": [OrderLine("2021020109001003", price=1.0)],
        "discount": [OrderLine("2021020109001004", discount=100.0)],
        "missing_values": [OrderLine("2021020109001005", None, None, None, None, None)],
        "malformed_id": [OrderLine("VOID")],
        "hour": [OrderLine("2021020103001000")],
    }
    scored_df = score_orders(
        make_sales_df(
            spark,
            normal_lines + [line for lines in anomalies.values() for line in lines],
        )
    )
    flagged_df = scored_df.where("needs_review").select("order_id", "main_reason")
    assert_same_rows(
        flagged_df, [(lines[0].order_id, reason) for reason, lines in anomalies.items()]
    )


def test_every_order_is_scored_and_few_need_review(spark, data_dir):
    scored_df = unusual_order_scores(spark, data_dir)
    expected = query(
        data_dir,
        "SELECT order_id, count(*) FROM sales WHERE order_id IS NOT NULL GROUP BY 1",
    )
    assert_same_rows(
        scored_df.where("score >= 0 AND score < 1000").select("order_id", "n_lines"),
        expected,
    )
    assert 0 < scored_df.agg(F.expr("avg(int(needs_review))")).first()[0] < 0.05


def test_price_and_discount_violations_are_flagged_without_explicit_rules(
    spark, typical
):
    invalid_orders_sql = """SELECT DISTINCT order_id FROM sales JOIN menu_products USING (product_id)
               WHERE well_formed AND (price > 5 * max_price OR price < min_price / 5
                                      OR discount NOT BETWEEN 0 AND 99)"""
    flagged = set(
        rows(
            unusual_order_scores(spark, typical)
            .where("needs_review")
            .select("order_id")
        )
    )
    assert (
        np.mean([order in flagged for order in query(typical, invalid_orders_sql)])
        > 0.95
    )
