-- uses: feed_distinct posts_all
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS tag_no, unnest(t) AS hashtag
FROM (
  SELECT line_id, list_filter(regexp_split_to_array(hashtags, '[ ",()*]+'), lambda x: x <> '') AS t
  FROM posts_all WHERE hashtags IS NOT NULL
)
