WITH counted AS (
    SELECT file_name, size_bytes, count(input_file) AS n_lines
    FROM archive_listing LEFT JOIN order_lines ON file_name = string_split(input_file, '/')[-1]
    WHERE file_name LIKE '%.csv'
    GROUP BY ALL
)
SELECT file_name,
       CASE WHEN size_bytes > 53 AND n_lines = 0 THEN 'not_loaded'
            WHEN size_bytes <= 53 AND n_lines > 0 THEN 'archive_empty' END AS problem,
       size_bytes, n_lines
FROM counted
WHERE problem IS NOT NULL
