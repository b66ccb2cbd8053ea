words AS (
  SELECT day, post_id, retweets, unnest(list_filter(string_split(sentence, ' '), lambda w: w <> '')) AS word
  FROM sentences
)
