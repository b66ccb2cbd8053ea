-- uses: feed_distinct active_terms
SELECT p.line_id, p.text, list_sort(list(DISTINCT t.term_id)) AS term_ids
FROM feed_distinct p JOIN active_terms t ON contains(lower(p.text), t.needle)
WHERE p.text IS NOT NULL
GROUP BY p.line_id, p.text
