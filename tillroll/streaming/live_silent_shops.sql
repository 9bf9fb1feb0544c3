SELECT *, hours_behind >= 2 AS silent
FROM (
    SELECT shop, count(*) AS n_files, max(file_hour) AS last_hour,
           date_diff('hour', max(file_hour), max(max(file_hour)) OVER ()) AS hours_behind
    FROM feed_files
    GROUP BY shop
)
