-- uses: lines_distinct line_kinds feed_from_lines posts_all raw_posts
SELECT r.line_id, f.provider_id AS post_key, r.post_id, r.day, r.screen_name, r.text
FROM raw_posts r JOIN feed_distinct f USING (line_id)
WHERE f.provider_id IS NULL OR f.provider_id NOT IN (
  SELECT CAST(json_extract(line, '$.delete.status.id') AS BIGINT) FROM line_kinds
  WHERE kind = 'notice' AND json_type(line, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
)
