-- uses: feed_distinct posts_all raw_posts sentences words tags
SELECT hashtag, CAST(rank AS INTEGER) AS rank, word, posts, score FROM (
  SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY score DESC, word) AS rank FROM (
    SELECT hashtag, word, o AS posts, round(2 * (o * ln(o * n / (t * w))
      + CASE WHEN t > o THEN (t - o) * ln((t - o) * n / (t * (n - w))) ELSE 0 END
      + CASE WHEN w > o THEN (w - o) * ln((w - o) * n / ((n - t) * w)) ELSE 0 END
      + CASE WHEN n - t - w + o > 0 THEN (n - t - w + o) * ln((n - t - w + o) * n / ((n - t) * (n - w))) ELSE 0 END), 4) AS score
    FROM (
      SELECT p.hashtag, p.word, p.o, CAST(a.t AS DOUBLE) AS t, CAST(b.w AS DOUBLE) AS w,
        (SELECT CAST(count(DISTINCT post_id) AS DOUBLE) FROM raw_posts WHERE day IS NOT NULL) AS n
      FROM (SELECT lower(hashtag) AS hashtag, word, count(DISTINCT tags.post_id) AS o FROM tags JOIN words USING (post_id) GROUP BY ALL) p
      JOIN (SELECT lower(hashtag) AS hashtag, count(DISTINCT post_id) AS t FROM tags GROUP BY ALL) a USING (hashtag)
      JOIN (SELECT word, count(DISTINCT post_id) AS w FROM words GROUP BY ALL) b USING (word)
    ) WHERE o * n > t * w
  )
) WHERE rank <= 10
