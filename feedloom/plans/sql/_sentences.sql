sentences AS (
  SELECT day, post_id, sentence, lower(hashtags) AS hashtags, retweets
  FROM (
    SELECT *, unnest(list_filter(list_transform(string_split(lower(clean), '.'), lambda s: trim(s)), lambda s: s <> '')) AS sentence
    FROM raw_posts WHERE day IS NOT NULL AND clean IS NOT NULL
  )
)
