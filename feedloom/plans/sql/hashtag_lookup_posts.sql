-- uses: feed_distinct posts_all raw_posts
SELECT day, post_id, screen_name, retweets, text FROM raw_posts
WHERE day IS NOT NULL AND hashtags IS NOT NULL
  AND list_contains(list_transform(regexp_split_to_array(hashtags, '[ ",()*]+'), lambda x: lower(x)), 'morrowfest')
