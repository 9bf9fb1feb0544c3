WITH marked AS (
    SELECT *,
           order_id IS NULL
           OR row_number() OVER (PARTITION BY order_id, product_id, product_name, amount, price, discount) = 1 AS kept
    FROM sales
)
SELECT product_id, count(*) FILTER (kept) AS n_lines, count(*) FILTER (NOT kept) AS n_dropped,
       (sum(amount) FILTER (kept))::BIGINT AS total_amount
FROM marked
GROUP BY product_id
