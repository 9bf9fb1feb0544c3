SELECT *, row_number() OVER (PARTITION BY shop_id, weekday ORDER BY n_orders DESC, hour_of_day) = 1 AS is_peak
FROM (
    SELECT shop_id, isodow(order_hour)::INT AS weekday, hour(order_hour)::INT AS hour_of_day,
           count(DISTINCT order_id) AS n_orders, sum(amount)::BIGINT AS total_amount, sum(revenue) AS total_revenue
    FROM sales
    WHERE order_hour IS NOT NULL
    GROUP BY 1, 2, 3
)
