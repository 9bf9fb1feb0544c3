WITH delivered AS (
    SELECT file_name, delivery_id, content AS new_content, count(*) OVER (PARTITION BY file_name) AS n_deliveries
    FROM file_deliveries
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, delivery_id DESC) = 1
)
SELECT file_name, delivery_id, coalesce(n_deliveries, 0) AS n_deliveries,
       CASE WHEN new_content IS NULL THEN 'kept'
            WHEN content IS NULL THEN 'added'
            WHEN content = new_content THEN 'unchanged'
            ELSE 'replaced' END AS action,
       strlen(coalesce(new_content, content)) AS size_bytes,
       sha256(coalesce(new_content, content)) AS content_sha256
FROM shop_files FULL JOIN delivered USING (file_name)
