(SELECT 'top_k_products' AS table_name, product_id, product_name, NULL::VARCHAR AS shop_id,
        sum(amount)::BIGINT AS total_amount, NULL::DOUBLE AS total_revenue
 FROM sales GROUP BY 2, 3 ORDER BY 5 DESC, 2, 3 LIMIT 10)
UNION ALL
(SELECT 'top_k_products_202101', product_id, product_name, NULL, sum(amount)::BIGINT, NULL
 FROM sales WHERE order_ym = '202101' GROUP BY 2, 3 ORDER BY 5 DESC, 2, 3 LIMIT 5)
UNION ALL
SELECT 'revenue_per_product_2021', product_id, product_name, NULL, NULL, sum(revenue)
FROM sales WHERE order_year = '2021' GROUP BY 2, 3
UNION ALL
SELECT 'revenue_per_shop_202101', NULL, NULL, shop_id, NULL, sum(revenue)
FROM sales WHERE order_ym = '202101' GROUP BY 4
