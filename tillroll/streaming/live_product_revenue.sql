SELECT product_id, product_name, sum(revenue) AS total_revenue
FROM sales
WHERE order_year = '2021'
GROUP BY ALL
