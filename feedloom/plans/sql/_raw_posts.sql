raw_posts AS (
  SELECT line_id, received_at, post_id, screen_name, time_zone, followers, friends, time_of_day,
    country, hashtags, retweets, text, event_time, day, clean
  FROM posts_all WHERE profile_lang = 'en'
)
