-- uses: lines_distinct line_kinds feed_from_lines
SELECT provider_id AS post_key, arg_min(line_id, (received_at, line_id)) AS line_id, min(received_at) AS received_at
FROM feed_distinct WHERE provider_id IS NOT NULL GROUP BY provider_id
