WITH sold AS (
    SELECT DISTINCT order_ym, shop_id, product_id FROM sales
    WHERE order_month IS NOT NULL AND amount > 0 AND shop_id <> ''
)
SELECT order_ym, shop_id, product_id, product_name, n_shops_selling, n_shops_open
FROM (SELECT DISTINCT order_ym, shop_id FROM sold)
JOIN (SELECT order_ym, count(DISTINCT shop_id) AS n_shops_open FROM sold GROUP BY 1) USING (order_ym)
JOIN (SELECT order_ym, product_id, count(*) AS n_shops_selling FROM sold GROUP BY 1, 2) USING (order_ym)
JOIN menu_products USING (product_id)
ANTI JOIN sold USING (order_ym, shop_id, product_id)
WHERE n_shops_selling >= n_shops_open / 2
