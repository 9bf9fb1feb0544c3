SELECT order_ym, shop_id, product_id, product_name,
       count(*) AS n_lines, sum(amount)::BIGINT AS total_amount, sum(revenue) AS total_revenue,
       max(arrived_at) AS last_arrived_at
FROM sales
GROUP BY ALL
