-- uses: lines_distinct line_kinds feed_from_lines posts_all
SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
  profile_lang AS lang, count(*) AS posts
FROM posts_all WHERE event_time IS NOT NULL GROUP BY 1, 2
