-- The views that the SQL definitions of all jobs may use.
WITH all_lines AS (
    SELECT * REPLACE (if(isfinite(price), price, NULL) AS price, if(isfinite(discount), discount, NULL) AS discount),
           left(order_id, 6) AS order_ym,
           left(order_id, 4) AS order_year,
           regexp_extract(input_file, 'Shop-([0-9]+)-', 1) AS shop_id,
           if(isfinite(price) AND isfinite(discount), amount * price * (1 - discount / 100), NULL) AS revenue,
           regexp_extract(if(order_id LIKE '0000%', '', order_id), '^[0-9]*') AS digits
    FROM (SELECT *, false AS resent FROM order_lines UNION ALL BY NAME SELECT *, true AS resent FROM resent_lines)
),
dated_lines AS (
    SELECT *,
           if(length(digits) >= 6, try_strptime(left(digits, 6) || '01', '%Y%m%d'), NULL)::DATE AS order_month,
           if(length(digits) >= 8, try_strptime(left(digits, 8), '%Y%m%d'), NULL)::DATE AS order_day,
           if(length(digits) >= 10 AND digits[9:10] < '24',
              try_strptime(left(digits, 10), '%Y%m%d%H'), NULL) AS order_hour,
           regexp_full_match(order_id, '[0-9]{16,}') AS identifies_order
    FROM all_lines
),
decoded_lines AS (
    SELECT *,
           coalesce(identifies_order AND length(digits) <= 22 AND order_hour IS NOT NULL, false) AS well_formed,
           if(well_formed, TRY_CAST(digits[11:-4] AS INT), NULL) AS shop,
           if(well_formed, TRY_CAST(right(digits, 3) AS INT), NULL) AS sequence_no
    FROM dated_lines
),
sales AS (
    SELECT * FROM decoded_lines WHERE NOT resent
),
corrections AS (
    SELECT * FROM decoded_lines WHERE resent QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY input_file)
),
basket_items AS (
    SELECT DISTINCT order_id, product_id FROM sales WHERE identifies_order AND amount > 0 AND product_id IS NOT NULL
),
checked_names AS (
    SELECT *,
           string_split(replace(file_name, '.csv', ''), '-') AS parts,
           CASE WHEN NOT regexp_full_match(parts[2], '[0-9]{1,9}') THEN 'shop'
                WHEN NOT regexp_full_match(parts[3], '[0-9]{8}') OR parts[3] LIKE '0000%'
                     OR try_strptime(parts[3], '%Y%m%d') IS NULL THEN 'date'
                WHEN parts[4] IS NULL OR NOT regexp_full_match(parts[4], '[0-9]{1,2}')
                     OR TRY_CAST(parts[4] AS INT) > 23 THEN 'hour' END AS reason
    FROM archive_listing
    WHERE file_name LIKE 'Shop-%-%.csv'
),
feed_files AS (
    SELECT file_name, modified_at, TRY_CAST(parts[2] AS INT) AS shop,
           try_strptime(parts[3], '%Y%m%d') + to_hours(TRY_CAST(parts[4] AS INT)) AS file_hour
    FROM checked_names
    WHERE reason IS NULL
),
files AS (
    SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM (
        SELECT 'shop' AS origin, file_name, content FROM shop_files
        UNION ALL SELECT 'drifted', file_name, content FROM drifted_files
        UNION ALL SELECT 'first delivery', file_name, first(content ORDER BY arrived_at, delivery_id)
                  FROM file_deliveries GROUP BY file_name
        UNION ALL SELECT 'last delivery', file_name, last(content ORDER BY arrived_at, delivery_id)
                  FROM file_deliveries GROUP BY file_name
    )
),
file_lines AS (
    SELECT *,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
           [if(regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(TRY_CAST(f AS DOUBLE)), TRY_CAST(f AS DOUBLE), NULL) FOR f IN fields] AS numbers
    FROM (SELECT origin, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
),
data_lines AS (
    SELECT * FROM file_lines WHERE line_no > 1 AND trim(line, ' ') <> ''
),
file_sales AS (
    SELECT origin, file_name,
           nullif(fields[1], '') AS order_id,
           TRY_CAST(trunc(numbers[2]) AS INT) AS product_id,
           nullif(fields[3], '') AS product_name,
           TRY_CAST(trunc(numbers[4]) AS INT) AS amount,
           numbers[5] AS price,
           numbers[6] AS discount,
           regexp_extract(file_name, 'Shop-([0-9]+)-', 1) AS shop_id,
           amount * price * (1 - discount / 100) AS revenue,
           left(order_id, 4) AS order_year,
           left(order_id, 6) AS order_ym
    FROM data_lines
    WHERE file_name LIKE '%.csv'
),
checked_calls AS (
    SELECT call_id,
           args[1] AS mode,
           if(mode IN ('a', 'b'), args[2], NULL) AS k,
           CASE WHEN mode IN ('b', 'd') THEN replace(args[-1], '-', '') WHEN mode = 'c' THEN args[2] END AS period,
           CASE WHEN len(args) = 0 OR list_count(args) < len(args) OR mode NOT IN ('a', 'b', 'c', 'd')
                     OR len(args) <> if(mode = 'b', 3, 2) THEN 'usage'
                WHEN NOT regexp_full_match(k, '[0-9]{1,9}') THEN 'bad_k'
                WHEN mode <> 'c' AND length(period) <> 6 THEN 'bad_month'
                ELSE 'ok' END AS outcome
    FROM report_calls
)
