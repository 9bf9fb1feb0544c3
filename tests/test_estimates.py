"""Check that sketch and sample estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tests.support import OrderLine, assert_same_rows, query, rows, make_sales_df
from tillroll.plans.estimates import sketches
from tillroll.plans.estimates.sampling import sample_orders, sampled_revenue_estimate
from tillroll.sources.tables import read_table


def test_approx_order_counts_are_within_error_bounds(spark, data_dir):
    exact_counts = query(
        data_dir,
        """SELECT product_id, level, period, count(DISTINCT order_id)
           FROM (SELECT *, unnest(['month', 'year', 'all']) AS level,
                        unnest([order_ym, order_year, 'all']) AS period FROM sales)
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        tuple(key): estimate
        for *key, estimate in rows(sketches.approx_orders_per_product(spark, data_dir))
    }
    errors = [
        (abs(estimates[tuple(key)] - count), count) for *key, count in exact_counts
    ]
    assert len(estimates) == len(exact_counts)
    assert all(error <= max(0.2 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.98 * len(
        errors
    )


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    sales_df = spark.range(300_000).selectExpr(
        "string(id) AS order_id", "1L AS product_id", "'202101' AS order_ym"
    )
    sketches_df = sketches.build_monthly_order_sketches(sales_df)
    assert len(sketches_df.first().sketch) < 9000
    assert [
        row.approx_orders
        for row in sketches.estimate_order_counts(
            sketches_df.union(sketches_df)
        ).collect()
    ] == pytest.approx([300_000] * 3, rel=0.04)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values_by_shop = defaultdict(list)
    orders_sql = "SELECT shop, sum(revenue) FROM sales WHERE well_formed AND revenue IS NOT NULL GROUP BY shop, order_id"
    for shop, value in sorted(query(data_dir, orders_sql), key=lambda order: order[1]):
        values_by_shop[shop].append(value)
        values_by_shop[None].append(value)
    actual = rows(sketches.approx_order_value_quantiles(spark, data_dir))
    assert {shop: n for shop, n, *_ in actual} == {
        shop: len(sorted_values) for shop, sorted_values in values_by_shop.items()
    }
    for shop, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                values_by_shop[shop][min_rank - 1] - 1e-6
                <= estimate
                <= values_by_shop[shop][max_rank - 1] + 1e-6
            )


def test_finds_all_frequent_baskets_and_excludes_rare_ones(spark, data_dir):
    baskets_sql = """SELECT string_agg(product_id, ',' ORDER BY product_id) FROM basket_items
                 GROUP BY order_id HAVING count(*) > 1"""
    exact_counts = Counter(basket for (basket,) in query(data_dir, baskets_sql))
    actual = rows(sketches.approx_frequent_baskets(spark, data_dir))
    n = exact_counts.total()
    assert {basket for basket, count in exact_counts.items() if count >= 0.001 * n} <= {
        basket for basket, _, _ in actual
    }
    for basket, estimate, n_orders in actual:
        assert (
            n_orders == n
            and exact_counts[basket] >= 0.0005 * n
            and abs(estimate - exact_counts[basket]) <= 0.0005 * n
        )


def test_finds_basket_at_threshold_when_rare_baskets_exceed_sketch_capacity(spark):
    pairs = (
        [(9, 10)] * 200 + [(3, 4)] * 99 + [(1, 100 + index) for index in range(19_701)]
    )
    lines = [
        OrderLine(f"{index:016d}", product)
        for index, pair in enumerate(pairs)
        for product in pair
    ]
    ((basket, estimate, n_orders),) = rows(
        sketches.find_frequent_baskets(make_sales_df(spark, lines), 0.01)
    )
    assert (basket, n_orders) == ("9,10", 20_000) and abs(estimate - 200) <= 50


def test_sample_contains_complete_orders_and_estimates_total_revenue(
    spark, data_dir, tmp_path
):
    actual = {
        month: metrics
        for month, *metrics in rows(
            sampled_revenue_estimate(spark, data_dir, output=str(tmp_path))
        )
    }
    sampled_line_counts = dict(
        rows(spark.read.parquet(str(tmp_path)).groupBy("order_id").count())
    )
    order_values_by_month = defaultdict(dict)
    orders_sql = "SELECT order_id, count(*), coalesce(sum(revenue), 0) FROM sales WHERE identifies_order GROUP BY 1"
    for order_id, n_lines, value in query(data_dir, orders_sql):
        assert sampled_line_counts.get(order_id, n_lines) == n_lines
        order_values_by_month[order_id[:6]][order_id] = value

    assert actual.keys() == order_values_by_month.keys()
    for month, values in order_values_by_month.items():
        sampled_values = [
            value
            for order_id, value in values.items()
            if order_id in sampled_line_counts
        ]
        assert actual[month] == [
            len(values),
            len(sampled_values),
            pytest.approx(10 * sum(sampled_values)),
        ]
        assert (
            abs(len(sampled_values) - len(values) / 10)
            <= 1.8 * math.sqrt(len(values)) + 1
        )
        assert abs(10 * sum(sampled_values) - sum(values.values())) <= 18 * math.hypot(
            *values.values()
        )


def test_sample_is_independent_of_row_order(spark, awkward):
    lines_df = read_table(spark, awkward, "order_lines")
    assert_same_rows(
        sample_orders(lines_df.repartition(5), 0.1), rows(sample_orders(lines_df, 0.1))
    )
