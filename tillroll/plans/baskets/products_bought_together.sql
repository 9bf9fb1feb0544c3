WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_holding, count(DISTINCT order_id) OVER () AS n_baskets
    FROM basket_items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
       count(*) / a.n_baskets AS support,
       count(*) / a.n_holding AS confidence_ab,
       count(*) / b.n_holding AS confidence_ba,
       count(*) * a.n_baskets / (a.n_holding * b.n_holding) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, a.n_baskets, a.n_holding, b.n_holding
HAVING count(*) >= 5
