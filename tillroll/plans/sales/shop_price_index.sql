WITH priced AS (
    SELECT *, sum(amount * price) OVER chain / sum(amount) OVER chain AS chain_price
    FROM sales
    WHERE product_id IS NOT NULL AND amount > 0 AND price > 0 AND order_month IS NOT NULL
    WINDOW chain AS (PARTITION BY order_ym, product_id)
)
SELECT shop_id, order_ym, count(DISTINCT product_id) AS n_products,
       sum(amount * price) / sum(amount * chain_price) AS price_index
FROM priced
GROUP BY ALL
