WITH ranked AS (
    SELECT order_month, order_ym, product_id, product_name, sum(amount)::BIGINT AS total_amount,
           row_number() OVER (
               PARTITION BY order_ym ORDER BY sum(amount) DESC, product_id, product_name
           )::INT AS product_rank
    FROM sales
    WHERE order_month IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT now.order_ym, now.product_rank, now.product_id, now.product_name, now.total_amount,
       earlier.product_rank AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS earlier
    ON earlier.order_month = now.order_month - INTERVAL 1 MONTH
    AND earlier.product_id IS NOT DISTINCT FROM now.product_id
    AND earlier.product_name IS NOT DISTINCT FROM now.product_name
WHERE now.product_rank <= 5
