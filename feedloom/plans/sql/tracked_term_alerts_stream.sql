-- uses: feed_distinct posts_all dated_posts active_terms
SELECT window_start, term_id, term, posts FROM (
  SELECT make_timestamp(CAST(floor(epoch_us(p.event_time) / 600000000) AS BIGINT) * 600000000) AS window_start,
    t.term_id, t.term, count(*) AS posts
  FROM dated_posts p JOIN active_terms t ON contains(lower(p.text), t.needle)
  GROUP BY 1, 2, 3
) WHERE posts >= 20
