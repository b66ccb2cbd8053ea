-- uses: feed_distinct posts_all raw_posts sentences words
SELECT DISTINCT word, day, post_id FROM words WHERE word IN ('data', 'news', 'big')
