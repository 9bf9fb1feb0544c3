WITH accepted AS (
    SELECT call_id, mode, TRY_CAST(k AS INT) AS k, period,
           CASE mode WHEN 'a' THEN 'top_k_products_' || checked_calls.k
                     WHEN 'b' THEN 'top_k_products_month_' || period
                     WHEN 'c' THEN 'revenue_per_product_' || period
                     ELSE 'revenue_per_shop_' || period END AS output_folder
    FROM checked_calls
    WHERE outcome = 'ok'
)
SELECT call_id, outcome, accepted.* EXCLUDE (call_id)
FROM checked_calls LEFT JOIN accepted USING (call_id)
