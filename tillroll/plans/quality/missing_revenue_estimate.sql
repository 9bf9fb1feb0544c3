WITH filled AS (
    SELECT *, coalesce(
        price, if(product_id IS NULL, NULL, median(price) OVER (PARTITION BY product_id, order_ym))
    ) AS likely
    FROM sales
)
SELECT shop_id, order_ym, count(*) AS n_gaps, count(likely) AS n_filled,
       sum(amount * likely * (1 - coalesce(discount, 0) / 100)) AS estimated_revenue
FROM filled
WHERE amount IS NOT NULL AND (price IS NULL OR discount IS NULL)
GROUP BY ALL
