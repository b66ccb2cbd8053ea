-- uses: feed_distinct posts_all raw_posts tags
SELECT a.day, a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.post_id) AS post_count
FROM (SELECT DISTINCT day, post_id, lower(hashtag) AS tag FROM tags) a
JOIN (SELECT DISTINCT day, post_id, lower(hashtag) AS tag FROM tags) b
  ON a.day = b.day AND a.post_id = b.post_id AND a.tag < b.tag
GROUP BY 1, 2, 3
