SELECT nullif(order_year, '') AS order_year, nullif(order_ym, '') AS order_ym,
       count(*) AS n_lines, count(DISTINCT input_file) AS n_files, count(DISTINCT shop_id) AS n_shops,
       sum(amount)::BIGINT AS total_amount, sum(revenue) AS total_revenue
FROM sales
GROUP BY 1, 2
