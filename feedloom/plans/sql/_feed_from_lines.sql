feed_distinct AS (
  SELECT line_id, received_at,
    json_extract_string(line, '$.created_at') AS created_at,
    json_extract_string(line, '$.text') AS text,
    json_extract_string(line, '$.retweet_count') AS retweet_count,
    {'screen_name': json_extract_string(line, '$.user.screen_name'),
     'lang': json_extract_string(line, '$.user.lang'),
     'time_zone': json_extract_string(line, '$.user.time_zone'),
     'followers_count': CASE WHEN json_type(line, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
        THEN CAST(json_extract(line, '$.user.followers_count') AS BIGINT) END,
     'friends_count': CASE WHEN json_type(line, '$.user.friends_count') IN ('BIGINT', 'UBIGINT')
        THEN CAST(json_extract(line, '$.user.friends_count') AS BIGINT) END} AS "user",
    {'country_code': json_extract_string(line, '$.place.country_code')} AS place,
    {'hashtags': CASE WHEN json_type(line, '$.entities.hashtags') = 'ARRAY'
        THEN list_transform(json_extract(line, '$.entities.hashtags[*]'), lambda h: {'text': json_extract_string(h, '$.text')}) END} AS entities,
    CASE WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.id') AS BIGINT) END AS provider_id
  FROM line_kinds WHERE kind = 'post'
)
