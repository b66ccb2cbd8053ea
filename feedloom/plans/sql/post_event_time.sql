-- uses: feed_distinct
SELECT line_id, created_at, event_time, day, time_of_day FROM (
  SELECT line_id, created_at,
    CASE WHEN event_us IS NOT NULL THEN make_timestamp(event_us) END AS event_time,
    CASE WHEN event_us IS NOT NULL
      THEN CAST(DATE '1970-01-01' + CAST(floor(event_us / 86400000000) AS INTEGER) AS DATE) END AS day,
    CASE WHEN event_us IS NOT NULL THEN strftime(make_timestamp(event_us), '%H%M%S') END AS time_of_day
  FROM (
    SELECT line_id, created_at,
      CASE WHEN regexp_full_match(created_at,
          '[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
        THEN epoch_us(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) END AS event_us
    FROM feed_distinct WHERE created_at IS NOT NULL
  )
)
