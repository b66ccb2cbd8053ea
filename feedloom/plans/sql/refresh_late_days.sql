-- uses: feed_distinct posts_all raw_posts
SELECT day, count(*) AS raw_rows FROM raw_posts
WHERE day IN (SELECT DISTINCT day FROM raw_posts WHERE received_at >= TIMESTAMPTZ '2024-03-20 00:00:00+00' AND day IS NOT NULL)
GROUP BY day
