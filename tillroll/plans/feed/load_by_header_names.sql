WITH headers AS (
    SELECT origin, file_name, [lower(trim(f, ' ')) FOR f IN fields] AS titles
    FROM file_lines
    WHERE origin = 'drifted' AND line_no = 1
)
SELECT file_name,
       nullif(fields[list_position(titles, 'orderid')], '') AS order_id,
       TRY_CAST(trunc(numbers[list_position(titles, 'productid')]) AS INT) AS product_id,
       nullif(fields[list_position(titles, 'productname')], '') AS product_name,
       TRY_CAST(trunc(numbers[list_position(titles, 'amount')]) AS INT) AS amount,
       numbers[list_position(titles, 'price')] AS price,
       numbers[list_position(titles, 'discount')] AS discount,
       amount * price * (1 - discount / 100) AS revenue
FROM data_lines JOIN headers USING (origin, file_name)
WHERE list_has_all(titles, ['orderid', 'productid', 'productname', 'amount', 'price', 'discount'])
