line_kinds AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(line, ''), '\s*') THEN 'blank'
      WHEN NOT json_valid(line) THEN 'malformed'
      WHEN json_type(line) <> 'OBJECT' THEN 'malformed'
      WHEN json_extract_string(line, '$.text') IS NULL THEN 'notice'
      ELSE 'post' END AS kind
  FROM lines_distinct
)
