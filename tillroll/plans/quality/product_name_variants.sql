WITH spellings AS (
    SELECT product_id, product_name,
           trim(regexp_replace(lower(nfc_normalize(product_name)), ' +', ' ', 'g'), ' ') AS clean_name,
           count(*) AS n_lines, sum(amount)::BIGINT AS total_amount
    FROM order_lines
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT product_id, product_name, clean_name,
       first_value(product_name) OVER (alike ORDER BY n_lines DESC, product_name) AS usual_name, n_lines, total_amount
FROM spellings
WINDOW alike AS (PARTITION BY product_id, clean_name)
QUALIFY count(*) OVER alike > 1
