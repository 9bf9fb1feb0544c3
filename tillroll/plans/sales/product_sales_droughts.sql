WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY shop_id ORDER BY order_day) AS day_no,
           count(DISTINCT order_day) OVER (PARTITION BY shop_id) AS n_trading_days
    FROM sales
    WHERE order_day IS NOT NULL
),
selling AS (
    SELECT DISTINCT shop_id, product_id, order_day, day_no, n_trading_days
    FROM numbered
    WHERE product_id IS NOT NULL AND amount > 0
)
SELECT shop_id, product_id, lag(order_day) OVER by_day AS last_sold, order_day AS next_sold,
       day_no - lag(day_no) OVER by_day - 1 AS n_dry_days
FROM selling
WINDOW by_day AS (PARTITION BY shop_id, product_id ORDER BY order_day)
QUALIFY n_dry_days >= 7 AND 4 * count(*) OVER (PARTITION BY shop_id, product_id) >= n_trading_days
