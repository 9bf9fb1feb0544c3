SELECT *, n_missing = 0 AS complete
FROM (
    SELECT file_hour, count(*) AS n_files, count(DISTINCT shop) AS n_shops,
           (SELECT count(DISTINCT shop) FROM feed_files) - count(DISTINCT shop) AS n_missing
    FROM feed_files
    GROUP BY file_hour
)
