WITH headers AS (
    SELECT origin, file_name, [lower(trim(f, ' ')) FOR f IN fields] AS titles
    FROM file_lines
    WHERE origin = 'drifted' AND line_no = 1 AND file_name LIKE '%.csv'
),
accepted AS (
    SELECT fields[list_position(titles, 'orderid')] AS order_id,
           TRY_CAST(trunc(numbers[list_position(titles, 'productid')]) AS INT) AS product_id,
           nullif(fields[list_position(titles, 'productname')], '') AS product_name,
           TRY_CAST(trunc(numbers[list_position(titles, 'amount')]) AS INT) AS amount,
           amount * numbers[list_position(titles, 'price')]
                  * (1 - numbers[list_position(titles, 'discount')] / 100) AS revenue,
           regexp_extract(file_name, 'Shop-([0-9]+)-', 1) AS shop_id
    FROM data_lines JOIN headers USING (origin, file_name)
    WHERE list_has_all(titles, ['orderid', 'productid', 'productname', 'amount', 'price', 'discount'])
)
(SELECT 'a' AS mode, product_id, product_name, NULL::VARCHAR AS shop_id,
        sum(amount)::BIGINT AS total_amount, NULL::DOUBLE AS total_revenue
 FROM accepted GROUP BY 2, 3 ORDER BY 5 DESC, 2, 3 LIMIT 10)
UNION ALL
(SELECT 'b', product_id, product_name, NULL, sum(amount)::BIGINT, NULL
 FROM accepted WHERE order_id LIKE '202101%' GROUP BY 2, 3 ORDER BY 5 DESC, 2, 3 LIMIT 5)
UNION ALL
SELECT 'c', product_id, product_name, NULL, NULL, sum(revenue)
FROM accepted WHERE order_id LIKE '2021%' GROUP BY 2, 3
UNION ALL
SELECT 'd', NULL, NULL, shop_id, NULL, sum(revenue)
FROM accepted WHERE order_id LIKE '202101%' GROUP BY 4
