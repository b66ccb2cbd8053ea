lines_distinct AS (
  SELECT * FROM feed_lines
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1
)
