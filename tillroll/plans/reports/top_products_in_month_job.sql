SELECT product_id, product_name, sum(amount)::BIGINT AS total_amount
FROM file_sales
WHERE origin = 'shop' AND order_ym = '202101'
GROUP BY ALL
ORDER BY total_amount DESC, product_id, product_name
LIMIT 5
