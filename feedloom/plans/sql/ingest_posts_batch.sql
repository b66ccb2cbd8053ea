-- uses: feed_distinct posts_all raw_posts
SELECT post_id, screen_name, time_zone, followers, friends, time_of_day, country, hashtags, retweets, text, event_time, day
FROM raw_posts
