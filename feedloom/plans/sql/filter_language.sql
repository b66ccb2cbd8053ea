-- uses:
SELECT line_id, received_at, "user".screen_name AS screen_name, "user".lang AS lang, text
FROM feed_posts WHERE "user".lang = 'en'
