WITH baskets AS (
    SELECT order_id, shop, order_ym, count(DISTINCT product_id) AS n_products, sum(revenue) AS value
    FROM sales
    WHERE well_formed
    GROUP BY 1, 2, 3
)
SELECT shop, order_ym, count(*) AS n_orders, avg(n_products) AS avg_products,
       avg(value) AS avg_value, median(value) AS median_value
FROM baskets
GROUP BY ALL
