-- uses: feed_distinct posts_all raw_posts sentences words word_counts lexicon_flags
SELECT day, CAST(rank AS INTEGER) AS rank, c.word, coalesce(f.noun, false) AS noun, post_count, retweet_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY post_count DESC, word) AS rank FROM word_counts
) c LEFT JOIN lexicon_flags f ON c.word = f.word WHERE rank <= 20
