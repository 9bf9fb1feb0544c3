WITH daily AS (
    SELECT shop_id, order_day, sum(revenue) AS revenue
    FROM sales
    WHERE order_day IS NOT NULL AND revenue IS NOT NULL
    GROUP BY 1, 2
),
centred AS (
    SELECT *, median(revenue) OVER (PARTITION BY shop_id, isodow(order_day)) AS usual_revenue FROM daily
)
SELECT *, 0.6745 * (revenue - usual_revenue) / nullif(median(abs(revenue - usual_revenue)) OVER alike, 0) AS score
FROM centred
WINDOW alike AS (PARTITION BY shop_id, isodow(order_day))
QUALIFY count(*) OVER alike >= 8 AND abs(score) > 3.5
