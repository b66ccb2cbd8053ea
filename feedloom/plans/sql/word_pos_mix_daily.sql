-- uses: feed_distinct posts_all raw_posts sentences words word_counts lexicon_flags
SELECT day, pos, count(*) AS words, sum(post_count) AS post_count_sum FROM (
  SELECT c.day, c.post_count, unnest(list_filter([
      CASE WHEN f.adj THEN 'adj' END, CASE WHEN f.adv THEN 'adv' END,
      CASE WHEN f.verb THEN 'verb' END, CASE WHEN f.noun THEN 'noun' END,
      CASE WHEN NOT (coalesce(f.adj, false) OR coalesce(f.adv, false) OR coalesce(f.verb, false) OR coalesce(f.noun, false))
        THEN 'none' END], lambda x: x IS NOT NULL)) AS pos
  FROM word_counts c LEFT JOIN lexicon_flags f ON c.word = f.word
) GROUP BY day, pos
