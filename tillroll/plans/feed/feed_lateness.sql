WITH delays AS (
    SELECT shop, (epoch_us(modified_at) - epoch_us(file_hour + INTERVAL 1 HOUR)) / 1e6 AS delay FROM feed_files
)
SELECT shop,
       count(*) AS n_files,
       count(*) FILTER (delay > 3600) AS n_late,
       count(*) FILTER (delay < 0) AS n_early,
       list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS median_delay,
       list(delay ORDER BY delay)[ceil(0.95 * count(*))::BIGINT] AS p95_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY shop
