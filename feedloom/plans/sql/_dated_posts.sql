dated_posts AS (
  SELECT line_id, received_at, user_screen_name AS screen_name, profile_lang AS lang, raw_text AS text, event_time, day
  FROM posts_all WHERE event_time IS NOT NULL
)
