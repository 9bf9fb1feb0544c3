SELECT order_ym, shop_id, sum(revenue) AS total_revenue
FROM sales
WHERE order_id IS NOT NULL
GROUP BY ALL
