SELECT *, if(order_id IS NULL, 1, count(*) OVER copies) AS n_copies
FROM order_lines
WINDOW copies AS (
    PARTITION BY order_id, product_id, product_name, amount,
                 if(isfinite(price), price, NULL), if(isfinite(discount), discount, NULL)
)
QUALIFY order_id IS NULL
    OR row_number() OVER (copies ORDER BY arrived_at, input_file, price NULLS FIRST, discount NULLS FIRST) = 1
