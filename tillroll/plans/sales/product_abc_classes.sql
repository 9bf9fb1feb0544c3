WITH totals AS (
    SELECT product_id, sum(amount * price::DECIMAL(22, 6) * (100 - discount::DECIMAL(9, 4))) AS hundredfold
    FROM sales
    WHERE order_year = '2021' AND product_id IS NOT NULL
    GROUP BY 1
    HAVING hundredfold > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first::INT AS product_rank,
           sum(hundredfold) OVER best_first AS so_far, sum(hundredfold) OVER () AS overall
    FROM totals
    WINDOW best_first AS (ORDER BY hundredfold DESC, product_id)
)
SELECT product_id, hundredfold::DOUBLE / 100 AS total_revenue, product_rank,
       so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - hundredfold < 0.8 * overall THEN 'A'
            WHEN so_far - hundredfold < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
