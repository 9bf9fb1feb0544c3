WITH daily AS (
    SELECT product_id, order_day, product_name
    FROM sales
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND order_day IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_id, order_day ORDER BY count(*) DESC, product_name) = 1
),
changes AS (
    SELECT *,
           product_name IS DISTINCT FROM lag(product_name) OVER (PARTITION BY product_id ORDER BY order_day) AS renamed
    FROM daily
),
numbered AS (
    SELECT *, (sum(renamed::INT) OVER (PARTITION BY product_id ORDER BY order_day))::INT AS version FROM changes
)
SELECT product_id, version, product_name, min(order_day) AS valid_from,
       lead(min(order_day)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, count(*) AS n_days
FROM numbered
GROUP BY 1, 2, 3
