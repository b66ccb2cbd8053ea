active_terms AS (
  SELECT term_id, term, lower(regexp_replace(term, '^\s+|\s+$', '', 'g')) AS needle
  FROM tracked_terms WHERE active AND length(regexp_replace(term, '^\s+|\s+$', '', 'g')) > 0
)
