SELECT order_ym,
       row_number() OVER (
           PARTITION BY order_ym ORDER BY sum(amount) DESC, product_id, product_name
       )::INT AS product_rank,
       product_id, product_name, sum(amount)::BIGINT AS total_amount
FROM sales
WHERE order_id IS NOT NULL
GROUP BY order_ym, product_id, product_name
QUALIFY product_rank <= 5
