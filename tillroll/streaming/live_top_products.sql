SELECT row_number() OVER (ORDER BY sum(amount) DESC, product_id, product_name)::INT AS product_rank,
       product_id, product_name, sum(amount)::BIGINT AS total_amount
FROM order_lines
GROUP BY product_id, product_name
QUALIFY product_rank <= 10
