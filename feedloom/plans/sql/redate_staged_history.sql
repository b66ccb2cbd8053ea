-- uses:
WITH lines AS (
  SELECT file_path, line_no, nullif(string_split(line, chr(9))[1], '') AS post_id,
    CAST(strptime(regexp_extract(file_path, 'yymmdd=(\d{8})', 1), '%Y%m%d') AS DATE) AS filed_day,
    CASE WHEN regexp_full_match(string_split(line, chr(9))[6], '[0-9]{1,6}')
      AND regexp_full_match(lpad(string_split(line, chr(9))[6], 6, '0'), '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
      THEN lpad(string_split(line, chr(9))[6], 6, '0') END AS hms
  FROM staged_files
), timed AS (
  SELECT file_path, line_no,
    CAST(hms[1:2] AS INTEGER) * 3600 + CAST(hms[3:4] AS INTEGER) * 60 + CAST(hms[5:6] AS INTEGER) AS t
  FROM lines WHERE hms IS NOT NULL
), steps AS (
  SELECT *, t - lead(t) OVER (PARTITION BY file_path ORDER BY line_no) AS ahead FROM timed
), shifts AS (
  SELECT file_path, line_no, sum(CASE WHEN ahead > 43200 THEN -1 WHEN ahead < -43200 THEN 1 ELSE 0 END)
    OVER (PARTITION BY file_path ORDER BY line_no DESC) AS shift
  FROM steps
)
SELECT l.file_path, l.line_no, l.post_id, l.filed_day, CAST(l.filed_day + CAST(coalesce(s.shift, 0) AS INTEGER) AS DATE) AS day
FROM lines l ASOF LEFT JOIN shifts s ON l.file_path = s.file_path AND l.line_no <= s.line_no
