tags AS (
  SELECT day, post_id, retweets, unnest(list_filter(regexp_split_to_array(hashtags, '[ ",()*]+'), lambda t: t <> '')) AS hashtag
  FROM raw_posts WHERE day IS NOT NULL AND hashtags IS NOT NULL
)
