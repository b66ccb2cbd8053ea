-- uses: feed_distinct posts_all raw_posts
WITH phrases AS (SELECT phrase, string_split(phrase, ' ') AS p FROM (SELECT unnest(['data', 'the the', 'big news', 'starts soon', 'the is live', 'the a starts soon']) AS phrase)),
wordings AS (SELECT DISTINCT day, post_id, text, lower(clean) AS clean FROM raw_posts WHERE day IS NOT NULL AND clean IS NOT NULL),
split AS (
  SELECT day, post_id, text, list_filter(string_split(sentence, ' '), lambda x: x <> '') AS w
  FROM (SELECT *, unnest(string_split(clean, '.')) AS sentence FROM wordings)
), counted AS (
  SELECT phrase, day, post_id, text, sum(len(list_filter(range(1, len(w) + 1), lambda i: w[i:i + len(p) - 1] = p))) AS n
  FROM split, phrases GROUP BY ALL
)
SELECT phrase, day, post_id, CAST(max(n) AS BIGINT) AS occurrences FROM counted WHERE n > 0 GROUP BY phrase, day, post_id
