-- uses: feed_distinct posts_all raw_posts sentences patterns
SELECT CAST(rank AS INTEGER) AS rank, "second", "last", post_count, retweet_sum FROM (
  SELECT *, row_number() OVER (ORDER BY post_count DESC, "second", "last") AS rank FROM (
    SELECT "second", "last", count(DISTINCT post_id) AS post_count, CAST(sum(retweets) AS BIGINT) AS retweet_sum
    FROM patterns WHERE "first" = 'the' GROUP BY 1, 2
  )
) WHERE rank <= 10
