-- uses: feed_distinct posts_all
SELECT line_id, post_id FROM posts_all
