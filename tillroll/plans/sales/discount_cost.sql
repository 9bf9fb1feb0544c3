WITH priced AS (
    SELECT * FROM sales WHERE product_id IS NOT NULL AND amount > 0 AND revenue IS NOT NULL
)
SELECT product_id, discount, count(*) AS n_lines, sum(amount)::BIGINT AS total_amount,
       sum(amount * price) AS gross_revenue, sum(amount * price * discount / 100) AS discount_given,
       avg(amount) / any_value(plain_units) AS unit_lift
FROM priced
LEFT JOIN (SELECT product_id, avg(amount) AS plain_units FROM priced WHERE discount = 0 GROUP BY 1) USING (product_id)
GROUP BY 1, 2
