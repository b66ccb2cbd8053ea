-- uses: feed_distinct posts_all raw_posts tags
SELECT day, hashtag, posts, prev7_avg, CASE WHEN prev7_avg <> 0 THEN posts / prev7_avg END AS growth FROM (
  SELECT d.day, d.hashtag, d.posts,
    coalesce((SELECT sum(p.posts) FROM (SELECT day, lower(hashtag) AS hashtag, count(DISTINCT post_id) AS posts FROM tags GROUP BY 1, 2) p WHERE p.hashtag = d.hashtag
              AND p.day >= d.day - 7 AND p.day < d.day), 0) / 7.0 AS prev7_avg
  FROM (SELECT day, lower(hashtag) AS hashtag, count(DISTINCT post_id) AS posts FROM tags GROUP BY 1, 2) d
)
