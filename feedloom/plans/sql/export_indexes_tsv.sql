-- uses: feed_distinct posts_all raw_posts tags
SELECT day, concat_ws(chr(9), replace(replace(hashtag, chr(9), ' '), chr(10), ' '), CAST(post_count AS VARCHAR), post_ids,
  coalesce(CAST(retweet_sum AS VARCHAR), '')) AS line
FROM (SELECT day, hashtag, count(DISTINCT post_id) AS post_count,
  array_to_string(list_sort(list(DISTINCT post_id)), ' ') AS post_ids,
  CAST(sum(retweets) AS BIGINT) AS retweet_sum FROM tags GROUP BY day, hashtag)
