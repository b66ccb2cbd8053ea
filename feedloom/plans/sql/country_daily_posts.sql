-- uses: feed_distinct posts_all raw_posts
SELECT day, nullif(upper(country), '') AS country, count(*) AS posts, count(DISTINCT screen_name) AS distinct_accounts
FROM raw_posts WHERE day IS NOT NULL GROUP BY 1, 2
