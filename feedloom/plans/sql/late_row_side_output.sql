-- uses: feed_distinct posts_all raw_posts
SELECT post_id, day, event_time, received_at, CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM raw_posts WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) > CAST(6 * 3600 AS BIGINT) * 1000000
