WITH RECURSIVE threshold AS (
    SELECT greatest(5, 0.001 * count(DISTINCT order_id)) AS min_orders FROM basket_items
),
occurrences AS (
    SELECT order_id, [product_id] AS members FROM basket_items
    UNION ALL
    SELECT order_id, list_append(members, product_id)
    FROM occurrences JOIN basket_items USING (order_id)
    WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= (FROM threshold)
),
frequent AS (
    SELECT members, count(*) AS n_orders FROM occurrences GROUP BY 1
),
rules AS (
    SELECT whole.*, whole.n_orders / rest.n_orders AS confidence
    FROM (SELECT *, unnest(members) AS member FROM frequent) AS whole
    JOIN frequent AS rest ON rest.members = [other FOR other IN whole.members IF other <> whole.member]
)
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size, n_orders,
       member AS best_consequent, confidence
FROM rules
QUALIFY row_number() OVER (PARTITION BY members ORDER BY confidence DESC, member) = 1
