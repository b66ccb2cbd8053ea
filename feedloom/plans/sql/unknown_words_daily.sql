-- uses: feed_distinct posts_all raw_posts sentences words word_counts lexicon_flags
SELECT day, CAST(rank AS INTEGER) AS rank, word, post_count FROM (
  SELECT c.*, row_number() OVER (PARTITION BY day ORDER BY post_count DESC, c.word) AS rank
  FROM word_counts c LEFT JOIN lexicon_flags f ON c.word = f.word
  WHERE NOT (coalesce(f.adj, false) OR coalesce(f.adv, false) OR coalesce(f.verb, false) OR coalesce(f.noun, false))
) WHERE rank <= 50
