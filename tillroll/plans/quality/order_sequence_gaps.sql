WITH missing AS (
    SELECT shop, order_hour, unnest(range(max(sequence_no)))::INT AS number FROM sales WHERE well_formed GROUP BY 1, 2
    EXCEPT
    SELECT shop, order_hour, sequence_no FROM sales
)
SELECT shop, order_hour, min(number) AS first_missing, max(number) AS last_missing, count(*)::INT AS n_missing
FROM (SELECT *, number - row_number() OVER (PARTITION BY shop, order_hour ORDER BY number) AS run FROM missing)
GROUP BY shop, order_hour, run
