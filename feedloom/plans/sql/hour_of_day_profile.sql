-- uses: feed_distinct posts_all raw_posts
SELECT time_zone, hour, posts, posts / sum(posts) OVER (PARTITION BY time_zone) AS share FROM (
  SELECT time_zone, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS posts
  FROM raw_posts WHERE day IS NOT NULL GROUP BY 1, 2
)
