WITH marked AS (
    SELECT *, order_id IS NOT NULL AND row_number() OVER copies > 1 AS is_copy
    FROM sales
    WINDOW copies AS (
        PARTITION BY order_id, product_id, product_name, amount, price, discount ORDER BY arrived_at, input_file
    )
)
SELECT order_ym, shop_id, count(*) AS n_lines, count(*) FILTER (is_copy) AS n_copied_lines,
       sum(revenue) AS reported_revenue, sum(revenue * is_copy::INT) AS copied_revenue
FROM marked
GROUP BY ALL
