-- uses: feed_distinct posts_all raw_posts
SELECT a.day, a.screen_name, a.posts, a.posts / t.total AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, screen_name) AS r FROM (
    SELECT day, screen_name, count(*) AS posts FROM raw_posts WHERE day IS NOT NULL AND screen_name IS NOT NULL GROUP BY 1, 2
  )
) a JOIN (SELECT day, count(*) AS total FROM raw_posts WHERE day IS NOT NULL GROUP BY 1) t ON a.day = t.day
WHERE a.r = 1
