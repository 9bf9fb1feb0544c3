SELECT file_name,
       CASE WHEN file_name NOT LIKE '%.csv' THEN 'skipped'
            WHEN size_bytes = 0 THEN 'empty'
            WHEN NOT finished THEN 'cut_off'
            WHEN count(line) = 0 THEN 'header_only'
            ELSE 'ok' END AS status,
       size_bytes,
       count(line) AS n_lines,
       count(*) FILTER (len(fields) < 6) AS n_short,
       count(*) FILTER (len(fields) > 6) AS n_long
FROM (
    SELECT 'shop' AS origin, file_name, strlen(content) AS size_bytes, suffix(content, chr(10)) AS finished
    FROM shop_files
)
LEFT JOIN data_lines USING (origin, file_name)
GROUP BY file_name, size_bytes, finished
