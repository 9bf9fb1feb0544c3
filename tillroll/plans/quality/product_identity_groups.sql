WITH RECURSIVE spellings AS (
    SELECT DISTINCT product_id, product_name FROM order_lines WHERE product_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.product_id AS here, b.product_id AS there
    FROM spellings AS a JOIN spellings AS b USING (product_name)
),
reachable AS (
    SELECT product_id, product_id AS here FROM spellings
    UNION
    SELECT product_id, there FROM reachable JOIN links USING (here)
)
SELECT product_id, min(here) AS group_id, count(*) AS group_size, sum(amount)::BIGINT AS group_amount
FROM reachable JOIN (SELECT product_id AS here, sum(amount) AS amount FROM order_lines GROUP BY 1) USING (here)
GROUP BY product_id
