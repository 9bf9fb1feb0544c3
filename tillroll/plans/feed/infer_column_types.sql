WITH cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1)::INT AS column_no, trim(unnest(fields), ' ') AS text
    FROM file_lines
    WHERE origin = 'drifted'
        AND file_name IN (SELECT file_name FROM drifted_files WHERE content NOT IN ('', chr(65279)))
)
SELECT header.file_name, header.column_no, header.text AS column_name, count(cell.text) AS n_values,
       CASE WHEN count(cell.text) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell.text, '[+-]?[0-9]+') AND TRY_CAST(cell.text AS INT) IS NOT NULL)
                THEN 'int'
            WHEN bool_and(regexp_full_match(cell.text, '[+-]?[0-9]+') AND TRY_CAST(cell.text AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell.text, 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells AS header
LEFT JOIN (SELECT * FROM cells WHERE line_no > 1 AND text <> '') AS cell USING (file_name, column_no)
WHERE header.line_no = 1
GROUP BY 1, 2, 3
