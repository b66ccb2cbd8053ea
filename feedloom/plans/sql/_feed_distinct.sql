feed_distinct AS (
  SELECT * FROM feed_posts
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1
)
