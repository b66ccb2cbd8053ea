-- uses: lines_distinct line_kinds
SELECT day, count(*) AS lines,
  count(*) FILTER (WHERE kind = 'post') AS posts,
  count(*) FILTER (WHERE kind = 'blank') AS blank,
  count(*) FILTER (WHERE kind = 'malformed') AS malformed,
  count(*) FILTER (WHERE kind = 'notice') AS notice,
  count(DISTINCT connection_id) AS connections,
  count(*) FILTER (WHERE kind = 'post' AND line_id > first_id) AS resent
FROM (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS DATE) AS day,
    min(line_id) FILTER (WHERE kind = 'post') OVER (PARTITION BY line) AS first_id
  FROM line_kinds
) GROUP BY day
