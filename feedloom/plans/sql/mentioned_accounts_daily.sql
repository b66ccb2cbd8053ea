-- uses: feed_distinct posts_all raw_posts
SELECT day, mentioned, count(*) AS mentions, count(DISTINCT post_id) AS posts FROM (
  SELECT day, post_id, unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS mentioned
  FROM raw_posts WHERE day IS NOT NULL
) GROUP BY 1, 2
