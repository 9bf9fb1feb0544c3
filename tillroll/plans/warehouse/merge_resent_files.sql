SELECT * FROM order_lines WHERE input_file NOT IN (SELECT input_file FROM resent_lines)
UNION ALL
SELECT * FROM resent_lines QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY input_file)
