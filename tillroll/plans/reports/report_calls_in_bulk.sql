SELECT call_id,
       if(mode = 'd', NULL, product_id) AS product_id,
       if(mode = 'd', NULL, product_name) AS product_name,
       if(mode = 'd', shop_id, NULL) AS shop_id,
       NULL::BIGINT AS total_amount,
       sum(revenue) AS total_revenue
FROM checked_calls JOIN sales ON period = if(mode = 'c', order_year, order_ym)
WHERE outcome = 'ok' AND mode IN ('c', 'd')
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT call_id, product_id, product_name, NULL, sum(amount)::BIGINT, NULL
FROM checked_calls JOIN sales ON mode = 'a' OR period = order_ym
WHERE outcome = 'ok' AND mode IN ('a', 'b')
GROUP BY call_id, k, product_id, product_name
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY sum(amount) DESC, product_id, product_name)
    <= TRY_CAST(k AS INT)
