-- uses: feed_distinct posts_all
SELECT line_id, screen_name, lang, time_zone, followers_count, friends_count, country, hashtags, retweet_count, text
FROM posts_all
