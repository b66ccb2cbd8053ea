patterns AS (
  SELECT day, post_id, retweets, p['first'] AS "first", p['second'] AS "second", p['last'] AS "last"
  FROM (
    SELECT day, post_id, retweets,
      unnest(list_transform(range(1, len(w) - 1), lambda i: {'first': w[i], 'second': w[i + 1], 'last': w[i + 2]})) AS p
    FROM (SELECT *, list_filter(string_split(sentence, ' '), lambda x: x <> '') AS w FROM sentences)
  )
)
