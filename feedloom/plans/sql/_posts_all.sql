posts_all AS (
  SELECT *,
    md5(concat_ws(chr(9), coalesce(screen_name, ''), coalesce(time_zone, ''),
      coalesce(CAST(followers_count AS VARCHAR), ''), coalesce(CAST(friends_count AS VARCHAR), ''),
      coalesce(time_of_day, ''), coalesce(country, ''), coalesce(hashtags, ''),
      coalesce(retweet_count, ''), coalesce(text, ''))) AS post_id,
    TRY_CAST(followers_count AS INTEGER) AS followers,
    TRY_CAST(friends_count AS INTEGER) AS friends,
    TRY_CAST(retweet_count AS INTEGER) AS retweets,
    nullif(trim(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(text,
        '(^|[ \t])(RT:?([ \t]+|\z))+', ' ', 'g'),
        '</?[A-Za-z!][^>]*>|&#?[A-Za-z0-9]+;', ' ', 'g'),
        '(?i)(https?://|www\.)[^ \t\r\n]*', ' ', 'g'),
        '@[A-Za-z0-9_]+', ' ', 'g'),
        '#[\p{L}\p{N}_]+', ' ', 'g'),
        '[\t\r]', ' ', 'g'),
        '\.+', '.', 'g'),
        '[^A-Za-z0-9 .]', '', 'g'),
        ' +', ' ', 'g')), '') AS clean
  FROM (
    SELECT *,
      CASE WHEN event_us IS NOT NULL THEN make_timestamp(event_us) END AS event_time,
      CASE WHEN event_us IS NOT NULL
        THEN CAST(DATE '1970-01-01' + CAST(floor(event_us / 86400000000) AS INTEGER) AS DATE) END AS day,
      CASE WHEN event_us IS NOT NULL THEN strftime(make_timestamp(event_us), '%H%M%S') END AS time_of_day
    FROM (
      SELECT line_id, received_at, created_at,
        "user".lang AS profile_lang,
        "user".screen_name AS user_screen_name,
        text AS raw_text,
        replace("user".screen_name, chr(10), ' ') AS screen_name,
        replace("user".lang, chr(10), ' ') AS lang,
        replace(replace("user".time_zone, chr(10), ' '), chr(9), ' ') AS time_zone,
        "user".followers_count AS followers_count,
        "user".friends_count AS friends_count,
        replace(place.country_code, chr(10), ' ') AS country,
        CASE WHEN len(kept) > 0
          THEN array_to_string(list_transform(kept, lambda t: replace(t, chr(10), ' ')), ' ') END AS hashtags,
        retweet_count,
        replace(text, chr(10), ' ') AS text,
        CASE WHEN regexp_full_match(created_at,
            '[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
          THEN epoch_us(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) END AS event_us
      FROM (
        SELECT *,
          CASE WHEN first_null IS NULL OR first_null = 0 THEN texts ELSE texts[1:first_null - 1] END AS kept
        FROM (
          SELECT *,
            list_transform(entities.hashtags, lambda h: h.text) AS texts,
            list_position(list_transform(entities.hashtags, lambda h: h.text IS NULL), true) AS first_null
          FROM feed_distinct WHERE text IS NOT NULL
        )
      )
    )
  )
)
