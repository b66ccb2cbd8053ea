-- uses: feed_distinct posts_all dated_posts
SELECT day, count(*) AS posts, count(*) FILTER (WHERE delay > 3600) AS late_posts,
  count(*) FILTER (WHERE epoch_us(received_at) >= (CAST(day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000) AS after_day_end,
  CAST(max(delay) AS BIGINT) AS max_delay_seconds
FROM (SELECT day, received_at, floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS delay FROM dated_posts)
GROUP BY day
