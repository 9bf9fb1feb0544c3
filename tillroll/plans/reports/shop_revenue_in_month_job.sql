SELECT shop_id, sum(revenue) AS total_revenue
FROM file_sales
WHERE origin = 'shop' AND order_ym = '202101'
GROUP BY ALL
