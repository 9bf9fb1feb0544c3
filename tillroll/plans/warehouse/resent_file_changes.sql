SELECT input_file, order_id, product_id,
       CASE WHEN bool_and(resent) THEN 'added' WHEN NOT bool_or(resent) THEN 'removed' ELSE 'changed' END AS change,
       count(*) FILTER (NOT resent) AS old_lines,
       count(*) FILTER (resent) AS new_lines,
       (sum(amount) FILTER (NOT resent))::BIGINT AS old_amount,
       (sum(amount) FILTER (resent))::BIGINT AS new_amount,
       sum(revenue) FILTER (NOT resent) AS old_revenue,
       sum(revenue) FILTER (resent) AS new_revenue
FROM (
    SELECT *, struct_pack(product_name, amount, price, discount) AS content
    FROM (FROM corrections UNION ALL FROM sales WHERE input_file IN (SELECT input_file FROM resent_lines))
)
GROUP BY 1, 2, 3
HAVING list_sort(list(content) FILTER (resent)) IS DISTINCT FROM list_sort(list(content) FILTER (NOT resent))
