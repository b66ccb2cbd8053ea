-- uses: feed_distinct posts_all raw_posts
SELECT post_id, count(*) AS copies, count(DISTINCT day) AS days, min(received_at) AS first_received, min(screen_name) AS screen_name
FROM raw_posts GROUP BY post_id HAVING count(*) > 1
