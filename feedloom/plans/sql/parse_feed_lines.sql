-- uses: lines_distinct line_kinds
SELECT line_id, received_at, kind = 'post' AS is_post,
  json_extract_string(line, '$.created_at') AS created_at,
  json_extract_string(line, '$.text') AS text,
  json_extract_string(line, '$.retweet_count') AS retweet_count,
  json_extract_string(line, '$.user.screen_name') AS screen_name,
  json_extract_string(line, '$.user.lang') AS lang,
  json_extract_string(line, '$.user.time_zone') AS time_zone,
  CASE WHEN json_type(line, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
    THEN CAST(json_extract(line, '$.user.followers_count') AS BIGINT) END AS followers_count,
  CASE WHEN json_type(line, '$.user.friends_count') IN ('BIGINT', 'UBIGINT')
    THEN CAST(json_extract(line, '$.user.friends_count') AS BIGINT) END AS friends_count,
  json_extract_string(line, '$.place.country_code') AS country_code,
  CASE WHEN json_type(line, '$.entities.hashtags') = 'ARRAY'
    THEN list_transform(json_extract(line, '$.entities.hashtags[*]'), lambda h: json_extract_string(h, '$.text')) END AS hashtags
FROM line_kinds WHERE kind IN ('post', 'notice')
