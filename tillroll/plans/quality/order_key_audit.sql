SELECT input_file, order_id,
       CASE WHEN NOT well_formed THEN 'bad_id'
            WHEN named.shop = '' THEN 'bad_file_name'
            WHEN ltrim(named.shop, '0') <> ltrim(shop::VARCHAR, '0') THEN 'other_shop'
            WHEN named.day || lpad(named.hour, 2, '0') <> left(order_id, 10) THEN 'other_hour' END AS problem,
       shop AS order_shop, if(well_formed, order_hour, NULL) AS order_hour, count(*) AS n_lines
FROM (
    SELECT *, regexp_extract(input_file, 'Shop-([0-9]+)-([0-9]{8})-([0-9]{1,2})', ['shop', 'day', 'hour']) AS named
    FROM sales
)
WHERE problem IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
