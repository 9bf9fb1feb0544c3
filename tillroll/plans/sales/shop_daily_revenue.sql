WITH calendar AS (
    SELECT shop_id, unnest(generate_series(DATE '2020-12-01', DATE '2021-12-31', INTERVAL 1 DAY))::DATE AS order_day
    FROM (SELECT DISTINCT shop_id FROM sales WHERE year(order_day) = 2021)
),
daily AS (
    SELECT shop_id, order_day, coalesce(sum(revenue), 0) AS revenue
    FROM calendar LEFT JOIN sales USING (shop_id, order_day)
    GROUP BY 1, 2
)
SELECT *,
       avg(revenue) OVER (PARTITION BY shop_id ORDER BY order_day ROWS 6 PRECEDING) AS avg_7d,
       sum(revenue) OVER (PARTITION BY shop_id, date_trunc('month', order_day) ORDER BY order_day) AS month_to_date
FROM daily
QUALIFY year(order_day) = 2021
