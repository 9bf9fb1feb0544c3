WITH contents AS (
    SELECT file_name, list(line ORDER BY line) AS lines
    FROM data_lines
    WHERE origin = 'shop' AND file_name LIKE '%.csv'
    GROUP BY file_name
)
SELECT file_name,
       first_value(file_name) OVER (PARTITION BY lines ORDER BY modified_at, file_name) AS original_name,
       len(lines) AS n_lines
FROM contents JOIN shop_files USING (file_name)
QUALIFY file_name <> original_name
