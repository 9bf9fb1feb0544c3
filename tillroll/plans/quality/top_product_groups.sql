WITH RECURSIVE spellings AS (
    SELECT DISTINCT product_id,
           trim(regexp_replace(lower(nfc_normalize(product_name)), ' +', ' ', 'g'), ' ') AS clean_name
    FROM order_lines
    WHERE product_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.product_id AS here, b.product_id AS there
    FROM spellings AS a JOIN spellings AS b USING (clean_name)
),
reachable AS (
    SELECT product_id, product_id AS here FROM spellings
    UNION
    SELECT product_id, there FROM reachable JOIN links USING (here)
),
grouped AS (
    SELECT *, count(product_name) OVER (PARTITION BY group_id, product_name) AS n_named_alike
    FROM order_lines JOIN (SELECT product_id, min(here) AS group_id FROM reachable GROUP BY 1) USING (product_id)
)
SELECT group_id, first(product_name ORDER BY n_named_alike DESC, product_name) AS usual_name,
       count(DISTINCT product_id) AS group_size, sum(amount)::BIGINT AS group_amount
FROM grouped
GROUP BY group_id
ORDER BY group_amount DESC, group_id
LIMIT 10
