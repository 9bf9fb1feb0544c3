WITH owed AS (
    SELECT shop,
           unnest((SELECT generate_series(min(file_hour), max(file_hour), INTERVAL 1 HOUR) FROM feed_files)) AS hour
    FROM (SELECT DISTINCT shop FROM feed_files)
),
missing AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY shop ORDER BY hour)) AS run
    FROM (SELECT * FROM owed EXCEPT SELECT shop, file_hour FROM feed_files)
)
SELECT shop, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours
FROM missing
GROUP BY shop, run
