SELECT shop_id, order_hour, count(DISTINCT order_id) AS n_orders,
       sum(amount)::BIGINT AS total_amount, sum(revenue) AS total_revenue,
       count(*) FILTER (epoch_us(arrived_at) > epoch_us(order_hour + INTERVAL 2 HOUR)) AS n_late_lines
FROM sales
WHERE order_hour IS NOT NULL
GROUP BY 1, 2
