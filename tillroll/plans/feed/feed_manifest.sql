SELECT file_name, shop, file_hour,
       row_number() OVER feed_order AS feed_position,
       ceil(row_number() OVER feed_order / 60)::BIGINT AS batch_no
FROM feed_files
WINDOW feed_order AS (ORDER BY file_hour, shop, file_name)
