-- uses: feed_distinct posts_all raw_posts tags
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, post_count, retweet_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY post_count DESC, hashtag) AS rank
  FROM (SELECT day, hashtag, count(DISTINCT post_id) AS post_count, CAST(sum(retweets) AS BIGINT) AS retweet_sum
        FROM tags GROUP BY day, hashtag)
) WHERE rank <= 10
