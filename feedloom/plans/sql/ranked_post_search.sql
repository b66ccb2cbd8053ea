-- uses: feed_distinct posts_all raw_posts sentences words
WITH held AS (
  SELECT post_id, word, max(f) AS f FROM (
    -- Copies of a post are one post: its words are divided by the number of its rows.
    SELECT w.post_id, w.word, count(*) / (SELECT count(*) FROM raw_posts r WHERE r.post_id = w.post_id AND r.day IS NOT NULL) AS f
    FROM words w GROUP BY w.post_id, w.word
  ) GROUP BY ALL
), posts AS (SELECT post_id, sum(f) AS d FROM held GROUP BY post_id),
size AS (SELECT count(*) AS n, avg(d) AS a FROM posts),
holding AS (SELECT word, count(*) AS h FROM held GROUP BY word),
queries AS (
  SELECT DISTINCT term_id, unnest(list_filter(regexp_split_to_array(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(term, chr(10), ' '),
        '(^|[ \t])(RT:?([ \t]+|\z))+', ' ', 'g'),
        '</?[A-Za-z!][^>]*>|&#?[A-Za-z0-9]+;', ' ', 'g'),
        '(?i)(https?://|www\.)[^ \t\r\n]*', ' ', 'g'),
        '@[A-Za-z0-9_]+', ' ', 'g'),
        '#[\p{L}\p{N}_]+', ' ', 'g'),
        '[\t\r]', ' ', 'g'),
        '\.+', '.', 'g'),
        '[^A-Za-z0-9 .]', '', 'g'),
        ' +', ' ', 'g')), '[ .]+'), lambda w: w <> '')) AS word
  FROM tracked_terms WHERE active
)
SELECT term_id, CAST(rank AS INTEGER) AS rank, post_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY term_id ORDER BY score DESC, post_id) AS rank FROM (
    SELECT term_id, post_id, round(sum(ln(1 + (n - h + 0.5) / (h + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * d / a))), 6) AS score
    FROM queries JOIN held USING (word) JOIN posts USING (post_id) JOIN holding USING (word), size GROUP BY term_id, post_id
  )
) WHERE rank <= 20
