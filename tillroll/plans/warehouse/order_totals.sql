SELECT order_id, if(well_formed, order_hour, NULL) AS order_hour, shop, sequence_no,
       count(*) AS n_lines, count(DISTINCT product_id) AS n_products, count(DISTINCT input_file) AS n_files,
       sum(amount)::BIGINT AS total_amount, sum(revenue) AS total_revenue
FROM sales
WHERE order_id IS NOT NULL
GROUP BY 1, 2, 3, 4
