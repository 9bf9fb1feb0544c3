SELECT product_id, product_name, sum(revenue) AS total_revenue
FROM file_sales
WHERE origin = 'shop' AND order_year = '2021'
GROUP BY ALL
