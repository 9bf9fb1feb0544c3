SELECT shop_id, product_id, min_price IS NOT NULL AS on_menu, count(*) AS n_lines,
       count(*) FILTER (price < min_price) AS n_below, count(*) FILTER (price > max_price) AS n_above,
       min(price) AS lowest_price, max(price) AS highest_price
FROM sales LEFT JOIN menu_products USING (product_id)
WHERE product_id IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2, 3
HAVING NOT on_menu OR n_below + n_above > 0
