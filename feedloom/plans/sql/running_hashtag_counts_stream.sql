-- uses: feed_distinct posts_all raw_posts tags
SELECT day, hashtag, count(DISTINCT post_id) AS post_count, CAST(sum(retweets) AS BIGINT) AS retweet_sum FROM tags GROUP BY 1, 2
