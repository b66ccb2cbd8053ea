-- uses: feed_distinct posts_all dated_posts active_terms
SELECT p.day, t.term_id, t.term, count(*) AS posts, count(DISTINCT p.screen_name) AS accounts
FROM dated_posts p JOIN active_terms t ON contains(lower(p.text), t.needle)
GROUP BY 1, 2, 3
