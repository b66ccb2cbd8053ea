-- uses: feed_distinct posts_all raw_posts tags
SELECT day, hashtag, count(DISTINCT post_id) AS post_count,
  array_to_string(list_sort(list(DISTINCT post_id)), ' ') AS post_ids,
  CAST(sum(retweets) AS BIGINT) AS retweet_sum FROM tags GROUP BY day, hashtag
