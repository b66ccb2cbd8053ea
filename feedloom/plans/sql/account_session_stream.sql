-- uses: feed_distinct posts_all raw_posts
SELECT screen_name, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS posts FROM (
  SELECT *, sum(new_session) OVER (PARTITION BY screen_name ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no FROM (
    SELECT screen_name, event_time,
      CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY screen_name ORDER BY event_time)) <= 1800000000
        THEN 0 ELSE 1 END AS new_session
    FROM raw_posts WHERE event_time IS NOT NULL AND screen_name IS NOT NULL
  )
) GROUP BY screen_name, session_no
