-- uses: feed_distinct posts_all raw_posts tags
WITH spell AS (SELECT lower(hashtag) AS folded, hashtag, count(DISTINCT post_id) AS n FROM tags GROUP BY 1, 2),
forms AS (SELECT folded, list_sort(list(hashtag)) AS variants, arg_min(hashtag, (-n, hashtag)) AS top_variant
          FROM spell GROUP BY folded HAVING count(*) >= 2)
SELECT f.folded, f.variants, (SELECT count(DISTINCT post_id) FROM tags t WHERE lower(t.hashtag) = f.folded) AS posts, f.top_variant
FROM forms f
