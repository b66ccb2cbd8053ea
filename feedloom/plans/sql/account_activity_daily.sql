-- uses: feed_distinct posts_all raw_posts
SELECT day, screen_name, count(*) AS posts, count(DISTINCT post_id) AS distinct_posts,
  CAST(sum(retweets) AS BIGINT) AS retweet_sum, max(followers) AS max_followers
FROM raw_posts WHERE day IS NOT NULL GROUP BY day, screen_name
