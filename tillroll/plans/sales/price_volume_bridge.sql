WITH monthly AS (
    SELECT order_ym, product_id, sum(amount) AS units, sum(amount * price) AS gross,
           sum(amount * price * discount / 100) AS given
    FROM sales
    WHERE product_id IS NOT NULL AND amount > 0 AND revenue IS NOT NULL
    GROUP BY 1, 2
)
SELECT product_id,
       coalesce(a.gross - a.given, 0) AS revenue_before,
       coalesce(b.gross - b.given, 0) AS revenue_after,
       coalesce((b.units - a.units) * a.gross / a.units, b.gross, -a.gross) AS volume_effect,
       coalesce(b.gross - b.units * a.gross / a.units, 0) AS price_effect,
       coalesce(a.given, 0) - coalesce(b.given, 0) AS discount_effect
FROM (FROM monthly WHERE order_ym = '202101') AS a
FULL JOIN (FROM monthly WHERE order_ym = '202102') AS b USING (product_id)
