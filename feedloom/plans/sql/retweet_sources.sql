-- uses: feed_distinct posts_all
WITH posts AS (
  SELECT line_id, user_screen_name AS account, event_time, coalesce(clean, '') AS clean, text,
    regexp_extract(text, '(?s)(?:^|[ \t])RT:?[ \t]+@([A-Za-z0-9_]+)(.*)', 1) AS name,
    regexp_extract(text, '(?s)(?:^|[ \t])RT:?[ \t]+@([A-Za-z0-9_]+)(.*)', 2) AS rest
  FROM posts_all WHERE user_screen_name IS NOT NULL AND event_time IS NOT NULL
), retweets AS (
  SELECT line_id, name, event_time, trim(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(rest,
        '(^|[ \t])(RT:?([ \t]+|\z))+', ' ', 'g'),
        '</?[A-Za-z!][^>]*>|&#?[A-Za-z0-9]+;', ' ', 'g'),
        '(?i)(https?://|www\.)[^ \t\r\n]*', ' ', 'g'),
        '@[A-Za-z0-9_]+', ' ', 'g'),
        '#[\p{L}\p{N}_]+', ' ', 'g'),
        '[\t\r]', ' ', 'g'),
        '\.+', '.', 'g'),
        '[^A-Za-z0-9 .]', '', 'g'),
        ' +', ' ', 'g')) AS repeated
  FROM posts WHERE name <> ''
), candidates AS (
  SELECT r.line_id, r.name, p.line_id AS source_line_id, r.repeated <> '' AND starts_with(p.clean, r.repeated) AS same_text,
    CAST(epoch(r.event_time) - epoch(p.event_time) AS BIGINT) AS delay_seconds
  FROM retweets r LEFT JOIN posts p ON p.account = r.name AND p.event_time < r.event_time
)
SELECT line_id, name, source_line_id, CASE WHEN source_line_id IS NOT NULL THEN same_text END AS same_text, delay_seconds
FROM candidates
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY same_text DESC, delay_seconds, source_line_id DESC) = 1
