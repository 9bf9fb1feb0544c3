SELECT period_level, grouping(shop_id) = 0 AS by_shop, grouping(product_id) = 0 AS by_product,
       period, shop_id, product_id,
       count(*) AS n_lines, sum(amount)::BIGINT AS total_amount, sum(revenue) AS total_revenue
FROM (
    SELECT *, unnest(['all', 'year', 'month']) AS period_level, unnest([NULL, order_year, order_ym]) AS period
    FROM sales
)
GROUP BY period_level, period, CUBE (shop_id, product_id)
