-- uses: feed_distinct posts_all raw_posts sentences words word_counts
SELECT day, CAST(rank AS INTEGER) AS rank, word, retweet_sum, post_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY retweet_sum DESC, post_count DESC, word) AS rank
  FROM word_counts WHERE retweet_sum IS NOT NULL
) WHERE rank <= 20
