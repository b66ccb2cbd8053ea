-- uses: feed_distinct posts_all raw_posts sentences words patterns tags
SELECT 'post_sentences' AS table_name, day, count(*) AS "rows" FROM sentences WHERE day BETWEEN DATE '2024-03-05' AND DATE '2024-03-11' GROUP BY day
UNION ALL SELECT 'word_index', day, count(DISTINCT word) FROM words WHERE day BETWEEN DATE '2024-03-05' AND DATE '2024-03-11' GROUP BY day
UNION ALL SELECT 'pattern_index', day, count(*) FROM (SELECT DISTINCT day, "first", "second", "last" FROM patterns WHERE day BETWEEN DATE '2024-03-05' AND DATE '2024-03-11') GROUP BY day
UNION ALL SELECT 'hashtag_index', day, count(DISTINCT hashtag) FROM tags WHERE day BETWEEN DATE '2024-03-05' AND DATE '2024-03-11' GROUP BY day
