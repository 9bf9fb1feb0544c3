SELECT file_name, line_no,
       CASE WHEN len(fields) <> 6 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{16,}') THEN 'order_id'
            WHEN (numbers[2] = TRY_CAST(numbers[2] AS INT)) IS NOT TRUE THEN 'product_id'
            WHEN trim(fields[3], ' ') = '' THEN 'product_name'
            WHEN (numbers[4] = TRY_CAST(numbers[4] AS INT)) IS NOT TRUE THEN 'amount'
            WHEN numbers[5] IS NULL OR numbers[5] < 0 THEN 'price'
            WHEN numbers[6] IS NULL OR numbers[6] NOT BETWEEN 0 AND 100 THEN 'discount' END AS reason,
       line AS raw_line
FROM data_lines
WHERE origin = 'shop' AND file_name LIKE '%.csv' AND reason IS NOT NULL
