SELECT shop_id, order_ym,
       count(*) AS n_lines,
       count(*) FILTER (product_id IS NULL OR product_name IS NULL) AS n_no_product,
       count(*) FILTER (revenue IS NULL) AS n_no_revenue,
       count(*) FILTER (amount < 0) AS n_returns,
       count(*) FILTER (amount = 0) AS n_zero_amount,
       count(*) FILTER (price <= 0) AS n_bad_price,
       count(*) FILTER (discount NOT BETWEEN 0 AND 100) AS n_bad_discount
FROM sales
GROUP BY ALL
