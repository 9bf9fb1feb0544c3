WITH daily AS (
    SELECT shop_id, product_id, order_day, sum(amount)::DOUBLE AS units,
           coalesce(
               order_day - lag(order_day) OVER (PARTITION BY shop_id, product_id ORDER BY order_day), 1
           )::DOUBLE AS gap
    FROM sales
    WHERE product_id IS NOT NULL AND amount > 0 AND order_day IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, smoothed_size / smoothed_interval AS daily_demand
FROM (
    SELECT shop_id, product_id, count(*) AS n_days, max(order_day) AS last_day,
           list_reduce(list(units ORDER BY order_day), lambda so_far, x: 0.9 * so_far + 0.1 * x) AS smoothed_size,
           list_reduce(list(gap ORDER BY order_day), lambda so_far, x: 0.9 * so_far + 0.1 * x) AS smoothed_interval
    FROM daily
    GROUP BY 1, 2
)
