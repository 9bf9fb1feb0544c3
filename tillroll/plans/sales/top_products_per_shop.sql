WITH totals AS (
    SELECT shop_id, product_id, product_name, sum(amount)::BIGINT AS total_amount,
           sum(sum(amount)) OVER (PARTITION BY product_id, product_name) AS chain_amount
    FROM sales
    WHERE order_year = '2021'
    GROUP BY 1, 2, 3
)
SELECT shop_id,
       row_number() OVER (
           PARTITION BY shop_id ORDER BY total_amount DESC, product_id, product_name
       )::INT AS product_rank,
       product_id, product_name, total_amount,
       dense_rank() OVER (ORDER BY chain_amount DESC, product_id, product_name)::INT AS chain_rank
FROM totals
QUALIFY product_rank <= 10
