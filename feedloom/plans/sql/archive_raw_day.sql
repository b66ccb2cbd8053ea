-- uses: feed_distinct posts_all raw_posts
SELECT day, count(*) AS source_rows, count(*) AS copied_rows FROM raw_posts
WHERE day = (SELECT min(day) FROM raw_posts) GROUP BY day
