-- uses: feed_distinct posts_all raw_posts
SELECT day, count(*) AS posts, count(*) FILTER (WHERE rt) AS retweets, count(*) FILTER (WHERE rt) / count(*) AS share,
  CAST(sum(retweets) FILTER (WHERE rt) AS BIGINT) AS retweet_sum_rt,
  CAST(sum(retweets) FILTER (WHERE NOT rt) AS BIGINT) AS retweet_sum_other
FROM (SELECT *, coalesce(regexp_matches(text, '(^|[ 	])RT:?([ 	]|\z)'), false) AS rt FROM raw_posts WHERE day IS NOT NULL)
GROUP BY day
