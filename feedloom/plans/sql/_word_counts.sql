word_counts AS (
  SELECT day, word, count(DISTINCT post_id) AS post_count, CAST(sum(retweets) AS BIGINT) AS retweet_sum
  FROM words GROUP BY day, word
)
