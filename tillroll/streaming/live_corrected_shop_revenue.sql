SELECT order_ym, shop_id, count(*) AS n_lines, sum(revenue) AS total_revenue
FROM (FROM corrections UNION ALL FROM sales WHERE input_file NOT IN (SELECT input_file FROM resent_lines))
GROUP BY ALL
