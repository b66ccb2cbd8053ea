-- uses: feed_distinct posts_all dated_posts
SELECT day, lang, posts, posts / sum(posts) OVER (PARTITION BY day) AS share FROM (
  SELECT day, lang, count(*) AS posts FROM dated_posts GROUP BY 1, 2
)
